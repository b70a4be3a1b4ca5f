"""Utilities for processing text in size-bounded slices and splitting it into words within tasks."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from rulescope.llm.arrays import (
    dense_ids,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ragged_range,
    iter_batch_slices,
    segment_sums,
)

SLICE_BYTES = 1 << 20


def sanitize_text(text: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield slices of about ``slice_bytes`` each, without splitting any individual text."""
    for row_slice in iter_batch_slices(pc.binary_length(texts).to_numpy(), slice_bytes):
        yield texts[row_slice]


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of ``sanitize_text(text)`` in an Arrow UDF, without a shuffle."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, iter_text_slices(texts, slice_bytes))

    return F.arrow_udf(map_batches, result_type)(sanitize_text(text))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: ``ids`` into a ``vocabulary``, and the word ``counts`` per text."""

    vocabulary: pa.Array
    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace: space, tab, line feed, vertical tab, form feed or CR."""
        return cls.of_pieces(pc.ascii_split_whitespace(texts))

    @classmethod
    def of_pieces(cls, token_lists: pa.ListArray) -> "Words":
        """Encode texts that are already split into tokens, dropping blank tokens."""
        tokens = token_lists.flatten()
        is_non_blank = pc.and_not(
            pc.not_equal(pc.binary_length(tokens), 0), pc.ascii_is_space(tokens)
        )
        offsets = lengths_to_offsets(pc.list_value_length(token_lists).to_numpy())
        counts = segment_sums(is_non_blank.to_numpy(zero_copy_only=False), offsets)
        encoded = pc.dictionary_encode(tokens.filter(is_non_blank))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)

    @classmethod
    def cut_by(cls, texts: pa.Array, tokenize: Callable[[str], list[str]]) -> "Words":
        """Split each text with ``tokenize``, keeping every token it returns."""
        list_type = pa.list_(pa.string())
        chunks = [
            pa.array(map(tokenize, batch.to_pylist()), list_type)
            for batch in iter_text_slices(texts, 1 << 16)
        ]
        token_lists = pa.chunked_array(chunks, list_type).combine_chunks()
        encoded = pc.dictionary_encode(token_lists.flatten())
        counts = pc.list_value_length(token_lists).to_numpy()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)

    def total(self, vocab_values: np.ndarray) -> np.ndarray:
        """Look up each word's value in ``vocab_values`` and return the sum per text."""
        return segment_sums(vocab_values[self.ids], lengths_to_offsets(self.counts))

    def entry_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry, stable across tasks."""
        entries = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries)
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and ID of each sliding window of ``width`` words.

        Two windows share an ID if and only if they have the same words and are in the same text.
        """
        window_counts = np.maximum(self.counts - width + 1, 0)
        starts = ragged_range(lengths_to_offsets(self.counts)[:-1], window_counts)
        columns = [
            lengths_to_segment_ids(window_counts),
            *(self.ids[starts + offset] for offset in range(width)),
        ]
        return starts, tuple_ids(columns)


def tuple_ids(columns: list[np.ndarray]) -> np.ndarray:
    """Assign a dense, 0-based ID to each distinct row. Values must be small non-negative ints."""
    ids = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        radix = int(column.max(initial=0)) + 1
        if (int(ids.max(initial=0)) + 1) * radix >= 2**63:
            ids = dense_ids(ids)
        ids = ids * radix + column
    return dense_ids(ids)
