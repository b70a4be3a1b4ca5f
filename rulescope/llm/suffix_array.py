"""Suffix array and permuted longest common prefix (PLCP) array construction.

Suffix arrays are built by induced sorting with SA-IS (Nong, Zhang and Chan, 2009). The induction
scans are vectorized: all entries up to the first pending slot are processed as one batch.
"""

import numpy as np

from rulescope.llm.arrays import (
    read_uint64_words,
    lengths_to_offsets,
    ragged_range,
    segment_sums,
)

_PENDING = -1
_NO_BUCKET = -1
# Smaller batches, such as those within a run of one symbol, are faster to scan sequentially.
_MIN_VECTORIZED_ENTRIES = 48
_SEQUENTIAL_SCAN_ENTRIES = 256
_WORDS_PER_COMPARISON = 1 << 14


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. ``data`` must be under 2**31 bytes."""
    return _sort_suffixes(np.append(data.astype(np.int16) + 1, np.int16(0)))[1:]


def compute_permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its lexicographic predecessor, in text order.

    Only irreducible values are computed by comparison (Kärkkäinen, Manzini and Puglisi, 2009). If
    both suffixes are preceded by the same byte, the match ends at the same offset as the match for
    the previous text position.
    """
    size = len(data)
    current = suffix_array[1:]
    previous = suffix_array[:-1]
    preceding_bytes = data[suffix_array - 1]
    is_irreducible = (
        (preceding_bytes[1:] != preceding_bytes[:-1]) | (current == 0) | (previous == 0)
    )
    current = current[is_irreducible]
    previous = previous[is_irreducible]
    match_ends = np.arange(size, dtype=np.int32)
    match_ends[current] += _common_prefix_lengths(data, current, previous)
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix array of non-negative integers terminated by a unique 0 sentinel."""
    bucket_sizes = np.bincount(symbols)
    if bucket_sizes.max() == 1:
        return np.argsort(symbols).astype(np.int32)
    is_s_type = _classify(symbols)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms).astype(np.int32)

    substring_order = _induced_sort(symbols, is_s_type, bucket_sizes, lms_positions)
    reduced_string = _rank_lms_substrings(
        symbols, lms_positions, substring_order[is_lms[substring_order]]
    )
    return _induced_sort(
        symbols, is_s_type, bucket_sizes, lms_positions[_sort_suffixes(reduced_string)]
    )


def _classify(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (those smaller than the next). The last one is S-type."""
    run_ends = np.flatnonzero(symbols[:-1] != symbols[1:])
    is_s_type_run = symbols[run_ends] < symbols[run_ends + 1]
    return np.append(np.repeat(is_s_type_run, np.diff(run_ends, prepend=-1)), True)


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the rank of each leftmost S-type (LMS) substring, in text order."""
    lms_indices = np.empty(len(symbols), np.int32)
    lms_indices[lms_positions] = np.arange(len(lms_positions))
    lms_indices = lms_indices[sorted_lms]
    lengths = (np.diff(lms_positions, append=lms_positions[-1]) + 1)[lms_indices]

    differs = lengths[1:] != lengths[:-1]
    same_length = np.flatnonzero(~differs)
    pair_lengths = lengths[same_length]
    left, right = (
        symbols[ragged_range(sorted_lms[same_length + offset], pair_lengths)]
        for offset in (0, 1)
    )
    differs[same_length] = (
        segment_sums(left != right, lengths_to_offsets(pair_lengths)) > 0
    )

    ranks = lengths_to_offsets(differs)
    reduced_string = np.empty(
        len(lms_positions), np.int16 if ranks[-1] < 2**15 else np.int32
    )
    reduced_string[lms_indices] = ranks
    return reduced_string


def _induced_sort(
    symbols: np.ndarray,
    is_s_type: np.ndarray,
    bucket_sizes: np.ndarray,
    lms_positions: np.ndarray,
) -> np.ndarray:
    """Place LMS suffixes at their bucket tails, then induce the L-type and S-type suffixes."""
    bucket_offsets = lengths_to_offsets(bucket_sizes)
    l_type_counts = np.bincount(symbols[~is_s_type], minlength=len(bucket_sizes))
    sub_bucket_sizes = np.column_stack(
        [l_type_counts, bucket_sizes - l_type_counts]
    ).ravel()
    is_l_type_slot = np.repeat(
        np.tile([True, False], len(bucket_sizes)), sub_bucket_sizes
    )

    # Position 0 has no predecessor and induces nothing, so it can also mark an unused slot.
    suffix_array = np.zeros(len(symbols), np.int32)
    lms_counts = np.bincount(symbols[lms_positions], minlength=len(bucket_sizes))
    lms_by_bucket = lms_positions[np.argsort(symbols[lms_positions], kind="stable")]
    suffix_array[ragged_range(bucket_offsets[1:] - lms_counts, lms_counts)] = (
        lms_by_bucket
    )

    np.putmask(suffix_array, is_l_type_slot, _PENDING)
    _scan(
        suffix_array,
        _preceding_buckets(symbols, ~is_s_type),
        bucket_offsets[:-1].copy(),
    )
    np.putmask(suffix_array, ~is_l_type_slot, _PENDING)
    suffix_array[0] = len(symbols) - 1
    reversed_array = suffix_array[::-1].copy()
    _scan(
        reversed_array,
        _preceding_buckets(symbols, is_s_type),
        len(symbols) - bucket_offsets[1:],
    )
    return reversed_array[::-1]


def _preceding_buckets(symbols: np.ndarray, should_induce: np.ndarray) -> np.ndarray:
    """Return the bucket of each position's predecessor, or ``_NO_BUCKET`` if it is not induced."""
    buckets = np.full_like(symbols, _NO_BUCKET)
    buckets[1:] = np.where(should_induce[:-1], symbols[:-1], _NO_BUCKET)
    return buckets


def _scan(suffix_array: np.ndarray, buckets: np.ndarray, heads: np.ndarray) -> None:
    """Scan ``suffix_array``, writing each entry's predecessor at the head of its bucket."""
    cursor, batch_size = 0, 0
    while cursor < len(suffix_array):
        lookahead = suffix_array[
            cursor : cursor + 2 * batch_size + _SEQUENTIAL_SCAN_ENTRIES
        ]
        min_index = int(lookahead.argmin())
        batch_size = min_index if lookahead[min_index] == _PENDING else len(lookahead)
        if batch_size < _MIN_VECTORIZED_ENTRIES:
            _scan_sequential(suffix_array.data, buckets.data, heads.data, cursor)
            cursor += _SEQUENTIAL_SCAN_ENTRIES
            continue
        target_buckets = buckets.take(lookahead[:batch_size])
        source_indices = (target_buckets != _NO_BUCKET).nonzero()[0]
        source_indices = source_indices[
            target_buckets[source_indices].argsort(kind="stable")
        ]
        target_buckets = target_buckets[source_indices].astype(np.intp)
        offsets = np.arange(len(target_buckets))
        offsets[1:] -= np.maximum.accumulate(
            offsets[1:] * (target_buckets[1:] != target_buckets[:-1])
        )
        suffix_array[heads[target_buckets] + offsets] = lookahead[source_indices] - 1
        np.add.at(heads, target_buckets, 1)
        cursor += batch_size


def _scan_sequential(
    suffix_array: memoryview, buckets: memoryview, heads: memoryview, start: int
) -> None:
    for position in suffix_array[start : start + _SEQUENTIAL_SCAN_ENTRIES]:
        bucket = buckets[position]
        if bucket != _NO_BUCKET:
            suffix_array[heads[bucket]] = position - 1
            heads[bucket] += 1


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each suffix pair's LCP length in bytes. The stride grows as fewer pairs remain."""
    size, words = len(data), read_uint64_words(data)
    max_lcp = size - np.maximum(left, right)
    lcp = np.zeros(len(left), np.int32)
    active = np.arange(len(left))
    while len(active):
        stride = max(1, min(_WORDS_PER_COMPARISON // len(active), size // 8))
        offsets = lcp[active, None] + 8 * np.arange(stride)
        left_words, right_words = (
            words[np.minimum(starts[active, None] + offsets, size)]
            for starts in (left, right)
        )
        mismatches = (left_words ^ right_words).view(np.uint8) != 0
        first_mismatch = mismatches.argmax(axis=1)
        has_mismatch = (first_mismatch > 0) | mismatches[:, 0]
        lcp[active] += np.where(has_mismatch, first_mismatch, 8 * stride)
        active = active[~has_mismatch & (lcp[active] < max_lcp[active])]
    return np.minimum(lcp, max_lcp)
