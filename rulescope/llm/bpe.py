"""Byte-level BPE encoding and decoding from a file of merge ranks, as column functions.

The distinct pre-tokens of a batch are stored in one linked list of symbols, with separators between
them. Mergeable pairs go into a bucket queue keyed by rank, where a hierarchical bitmap finds the
lowest non-empty bucket by find-first-set. A merge updates only its two neighbours, so the cost is
roughly linear in the length of a pre-token rather than quadratic.
"""

import base64
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from rulescope.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    iter_batch_slices,
    segment_sums,
)
from rulescope.llm.pair_ranks import (
    NO_MERGE,
    NO_SYMBOL,
    SPLIT_PATTERN,
    PairRanks,
    drop_overlapping_pairs,
)
from rulescope.llm.texts import Words, map_texts

_SLICE_BYTES = 4 << 20
_DECODE_BATCH_SIZE = 1 << 18
_WORD_BITS = 64


class RankQueue:
    """A bucket priority queue of positions, keyed by rank and indexed by a hierarchical bitmap.

    A set bit marks a non-empty bucket at the lowest level, and a non-zero child word at any other.
    """

    def __init__(self, num_ranks: int):
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels = [[0] * (num_ranks // _WORD_BITS + 1)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * (len(self._levels[-1]) // _WORD_BITS + 1))

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank, skipping ``NO_MERGE`` ranks."""
        entries = np.sort(
            ((ranks.astype(np.int64) << 32) | positions)[ranks != NO_MERGE]
        )
        if not len(entries):
            return
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self._buckets:
                self._open(rank)
            self._buckets[rank].append(positions[start:stop])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest-ranked bucket and return its rank and sorted positions."""
        rank = 0
        for level in reversed(self._levels):
            rank = rank * _WORD_BITS + (level[rank] & -level[rank]).bit_length() - 1
        word_idx = rank
        for level in self._levels:
            word_idx, bit = divmod(word_idx, _WORD_BITS)
            level[word_idx] ^= 1 << bit
            if level[word_idx]:
                break
        return rank, np.sort(np.concatenate(self._buckets.pop(rank))).astype(np.intp)

    def _open(self, rank: int) -> None:
        self._buckets[rank], word_idx = [], rank
        for level in self._levels:
            word_idx, bit = divmod(word_idx, _WORD_BITS)
            level[word_idx] |= 1 << bit


class ByteBpe:
    """A byte-level BPE tokenizer, defined by token ranks (also the ids) and a split pattern."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._split = regex.compile(pattern)
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = PairRanks(
            [
                (ranks[token[:split]], ranks[token[split:]], rank)
                for token, rank in ranks.items()
                for split in range(1, len(token))
                if token[:split] in ranks and token[split:] in ranks
            ]
        )

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "ByteBpe":
        """Load a file with one base64 token and rank per line. Only the driver needs the file."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text of any length as token ids. Null or empty text gives an empty array.

        Each pattern match is encoded independently, and there are no special tokens. Among pairs of
        equal rank, the leftmost merges first.
        """
        return map_texts(text, self.encode_batch, "array<int>", _SLICE_BYTES)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes, or to null if the array is null or has a null or unknown id."""

        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for row_slice in iter_batch_slices(
                    _list_lengths(batch), _DECODE_BATCH_SIZE
                ):
                    yield self.decode_batch(batch[row_slice])

        return F.arrow_udf(decode_ids, "binary")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one worker, returning a struct of ``ids`` and ``decoded`` bytes."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self.encode_batch(texts)
            return pa.StructArray.from_arrays(
                [ids, self.decode_batch(ids)], ["ids", "decoded"]
            )

        return map_texts(
            text, encode_and_decode, "ids array<int>, decoded binary", _SLICE_BYTES
        )

    def decode_batch(self, ids: pa.ListArray) -> pa.Array:
        """Decode one Arrow batch. This is the executor-side implementation of ``decode``."""
        flat = ids.flatten().fill_null(NO_SYMBOL).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat, mask=(flat < 0) | (flat >= len(self._tokens)))
        )
        offsets = pa.array(lengths_to_offsets(_list_lengths(ids)), pa.int32())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        """Encode one Arrow batch for ``encode``, merging each distinct pre-token only once."""
        pre_tokens = Words.cut_by(texts, self._split.findall)
        symbols, starts = self._initial_symbols(pre_tokens.vocabulary.cast(pa.binary()))
        self._merge(symbols)
        is_token = symbols != NO_SYMBOL
        lengths = segment_sums(is_token, np.append(starts, len(symbols)))
        encodings = pa.LargeListArray.from_arrays(
            lengths_to_offsets(lengths), symbols[is_token]
        )
        offsets = pa.array(lengths_to_offsets(pre_tokens.total(lengths)), pa.int32())
        return pa.ListArray.from_arrays(
            offsets, encodings.take(pre_tokens.ids).flatten()
        )

    def _initial_symbols(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial symbols and the start offset of each pre-token.

        A pre-token that is in the vocabulary gets a single symbol; any other gets one per byte.
        """
        data, offsets = flatten_bytes(pre_tokens)
        token_ids = (
            pc.index_in(pre_tokens, self._tokens).fill_null(NO_SYMBOL).to_numpy()
        )
        in_vocabulary = token_ids != NO_SYMBOL
        symbols = self._byte_ids[data]
        symbols[np.repeat(in_vocabulary, np.diff(offsets))] = NO_SYMBOL
        symbols[offsets[:-1][in_vocabulary]] = token_ids[in_vocabulary]
        return np.insert(symbols, offsets, NO_SYMBOL), offsets[:-1] + np.arange(
            len(pre_tokens)
        )

    def _merge(self, symbols: np.ndarray) -> None:
        """Apply merges in place until none remain, setting vacated positions to ``NO_SYMBOL``."""
        positions = np.arange(len(symbols), dtype=np.int32)
        prev_pos, next_pos = positions - 1, positions + 1
        # Current rank of the pair starting at each position. Queue entries that differ are stale.
        pair_ranks = self._pairs.of(symbols[:-1], symbols[1:])
        queue = RankQueue(len(self._tokens))
        queue.push(pair_ranks, positions[:-1])

        while queue:
            rank, candidates = queue.pop()
            candidates = candidates[pair_ranks[candidates] == rank]
            if not len(candidates):
                continue
            first = drop_overlapping_pairs(candidates, next_pos[candidates])
            before, second = prev_pos[first], next_pos[first]
            after = next_pos[second]
            merged_ids = np.full(len(first), rank)
            follows_merge = np.append(False, after[:-1] == first[1:])
            left_ranks = self._pairs.of(
                np.where(follows_merge, rank, symbols[before]), merged_ids
            )
            right_ranks = self._pairs.of(merged_ids, symbols[after])

            # With trained ranks, a merge never creates a lower-ranked pair. With other ranks it
            # can: that pair must merge next, so the merges to its right are requeued.
            inversions = (np.minimum(left_ranks, right_ranks)[:-1] < rank).nonzero()[0]
            num_merges = inversions[0] + 1 if len(inversions) else len(first)
            if num_merges < len(first):
                deferred = candidates[candidates > first[num_merges - 1]]
                queue.push(pair_ranks[deferred], deferred)
            before = np.where(follows_merge, prev_pos[before], before)[:num_merges]
            first = first[:num_merges]
            second = second[:num_merges]
            after = after[:num_merges]

            symbols[first], symbols[second], pair_ranks[second] = (
                rank,
                NO_SYMBOL,
                NO_MERGE,
            )
            next_pos[first], prev_pos[after] = after, first
            pair_ranks[first] = right_ranks[:num_merges]
            pair_ranks[before] = left_ranks[:num_merges]
            changed = np.concatenate([before[~follows_merge[:num_merges]], first])
            queue.push(pair_ranks[changed], changed)


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()
