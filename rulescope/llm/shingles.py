"""Word shingle sets for a batch of texts, stored as sorted ragged arrays."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rulescope.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    ragged_range,
    find_runs,
    splitmix64,
)
from rulescope.llm.texts import Words, tuple_ids

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class RaggedSets(NamedTuple):
    """A batch of sets, stored as a flat array of members and the size of each set."""

    members: np.ndarray
    sizes: np.ndarray


def hash_shingles(texts: pa.Array, width: int) -> RaggedSets:
    """Return each text's distinct shingles as 64-bit hashes that are stable across tasks."""
    words, columns, shingle_counts = _shingle_columns(texts, width)
    word_hashes = np.append(np.uint64(0), words.entry_hashes())
    hashes = np.zeros(shingle_counts.sum(), np.uint64)
    for column in columns:
        hashes = hashes * _HASH_MULTIPLIER + word_hashes[column]
    return _deduplicate_members(splitmix64(hashes), shingle_counts)


def encode_shingles(texts: pa.Array, width: int) -> RaggedSets:
    """Return each text's distinct shingles as collision-free, 0-based IDs local to this batch."""
    _, columns, shingle_counts = _shingle_columns(texts, width)
    return _deduplicate_members(tuple_ids(columns), shingle_counts)


def _shingle_columns(
    texts: pa.Array, width: int
) -> tuple[Words, list[np.ndarray], np.ndarray]:
    """Return the words, one word ID column per shingle position, and the shingle count per text.

    Word IDs are offset by 1 so that 0 can pad texts with fewer than ``width`` words.
    """
    words = Words.of(pc.ascii_lower(texts))
    shingle_counts = np.where(
        words.counts > 0, np.maximum(words.counts - width + 1, 1), 0
    )
    padded_offsets = lengths_to_offsets(np.maximum(words.counts, width))
    padded_ids = np.zeros(padded_offsets[-1], np.intp)
    padded_ids[ragged_range(padded_offsets[:-1], words.counts)] = words.ids + 1
    starts = ragged_range(padded_offsets[:-1], shingle_counts)
    return (
        words,
        [padded_ids[starts + offset] for offset in range(width)],
        shingle_counts,
    )


def _deduplicate_members(members: np.ndarray, counts: np.ndarray) -> RaggedSets:
    offsets = lengths_to_offsets(counts).tolist()
    for start, stop in zip(offsets, offsets[1:]):
        members[start:stop].sort()
    set_ids = lengths_to_segment_ids(counts)
    run_starts, _ = find_runs(set_ids, members)
    return RaggedSets(
        members[run_starts], np.bincount(set_ids[run_starts], minlength=len(counts))
    )
