"""Vectorized BPE token counting over the distinct pre-tokens of a batch.

Pre-tokens are concatenated into one array. In each iteration, every pre-token merges all
occurrences of its lowest-ranked pair. Pre-tokens with no merges left are dropped from the array,
and their final length is their token count. Per-document token IDs are never materialized.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from rulescope.llm.arrays import flatten_bytes, lengths_to_offsets, iter_batch_slices
from rulescope.llm.pair_ranks import (
    NO_MERGE,
    NO_SYMBOL,
    PairRanks,
    drop_overlapping_pairs,
)
from rulescope.llm.texts import Words, map_texts
from rulescope.llm.tokenizer_file import BpeModel, PreTokenizer, read_tokenizer

_SLICE_BYTES = 8 << 20
_MERGE_BATCH_SIZE = 1 << 16
_JUST_MERGED = -1


class TokenCounter:
    """Counts the tokens that a byte-level BPE tokenizer would produce."""

    def __init__(self, pre_tokenizer: PreTokenizer, model: BpeModel):
        self._pre_tokenizer = pre_tokenizer
        self._inner_ids = np.array(model.inner_byte_ids, np.int32)
        self._final_ids = np.array(model.final_byte_ids, np.int32)
        self._merged_ids = np.array([merged for _, _, merged in model.merges], np.int32)
        self._pairs = PairRanks(
            [(left, right, rank) for rank, (left, right, _) in enumerate(model.merges)]
        )

    @classmethod
    def from_file(cls, path: str | Path) -> "TokenCounter":
        """Load a ``tokenizers`` JSON file. Executors do not need access to the file."""
        return cls(*read_tokenizer(path))

    def count(self, text: Column | str) -> Column:
        """Return the token count for a text of any length, or 0 if it is null or empty.

        No special tokens are added, and no padding or truncation is applied. A special token that
        appears in the text counts as one token.
        """
        return map_texts(text, self.count_batch, "bigint", _SLICE_BYTES)

    def count_batch(self, texts: pa.Array) -> pa.Array:
        """Count the tokens of each text in an Arrow batch. ``count`` runs this in each task."""
        pre_tokens = Words.cut_by(texts, self._pre_tokenizer.cut)
        lengths = pc.binary_length(pre_tokens.vocabulary).to_numpy()
        non_special_ids = np.flatnonzero(lengths)
        counts = np.ones(len(lengths), np.int64)
        for batch in iter_batch_slices(lengths[non_special_ids], _MERGE_BATCH_SIZE):
            batch_ids = non_special_ids[batch]
            counts[batch_ids] = self._surviving_symbols(
                pre_tokens.vocabulary.take(batch_ids)
            )
        return pa.array(pre_tokens.total(counts))

    def _surviving_symbols(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the number of symbols in each pre-token after all merges are applied."""
        data, offsets = flatten_bytes(pre_tokens)
        symbols = self._inner_ids[data]
        symbols[offsets[1:] - 1] = self._final_ids[data[offsets[1:] - 1]]
        # Append a separator to each pre-token so that no pair crosses a pre-token boundary.
        symbols = np.insert(symbols, offsets[1:], NO_SYMBOL)
        lengths = np.diff(offsets) + 1
        ranks = self._pairs.of(symbols, np.roll(symbols, -1))
        counts = lengths - 1
        active = np.arange(len(lengths))

        while len(active):
            starts = lengths_to_offsets(lengths)[:-1]
            min_ranks = np.minimum.reduceat(ranks, starts)
            can_merge = min_ranks != NO_MERGE
            keep_mask = np.repeat(can_merge, lengths)
            positions = np.flatnonzero(
                keep_mask & (ranks == np.repeat(min_ranks, lengths))
            )
            positions = drop_overlapping_pairs(positions, positions + 1)
            symbols[positions], ranks[positions], keep_mask[positions + 1] = (
                self._merged_ids[ranks[positions]],
                _JUST_MERGED,
                False,
            )

            active = active[can_merge]
            lengths = np.add.reduceat(keep_mask, starts)[can_merge]
            counts[active] = lengths - 1
            symbols = symbols.compress(keep_mask)
            ranks = ranks.compress(keep_mask)
            positions = np.flatnonzero(ranks == _JUST_MERGED)
            changed_pairs = np.concatenate([positions - 1, positions])
            ranks[changed_pairs] = self._pairs.of(
                symbols[changed_pairs], symbols[changed_pairs + 1]
            )
        return counts
