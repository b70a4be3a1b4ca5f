"""Exact text statistics used by the quality rules and the quality ranker."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from rulescope.llm.arrays import flatten_bytes, lengths_to_offsets, segment_sums
from rulescope.llm.texts import Words, map_texts

REPEAT_WINDOW_WORDS = 5

# Maps each character-count signal to the leading bytes of the characters it counts.
_CHARACTER_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "n_digits": b"0123456789",
    "n_sentence_marks": b".!?",
}
_WHITE_SPACE = b" \t\n\v\f\r"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

SIGNALS = (
    "n_words",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "word_chars",
    *_CHARACTER_CLASSES,
)


def compute_text_signals(text: Column | str) -> Column:
    """Return a struct of counts over the full, untruncated text, all 0 if it is null or blank.

    - ``n_words``, ``n_distinct_words``: total and distinct words, split on ASCII whitespace;
    - ``n_repeat_words``: words covered by a repeated 5-gram, including its first occurrence;
    - ``n_lines``, ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line;
    - ``word_chars``: code points in words;
    - ``n_symbols``, ``n_capitals``, ``n_digits``, ``n_sentence_marks``: characters in ``#*$%&|<>``,
      A-Z, 0-9 and ``.!?``, respectively.
    """
    return map_texts(
        text, _count_signals, ", ".join(f"{name} bigint" for name in SIGNALS)
    )


def _count_signals(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    lines = Words.of_pieces(pc.split_pattern(texts, "\n"))
    counts = [
        words.counts,
        _count_distinct_words(words),
        _count_repeated_words(words),
        lines.counts,
        lines.counts - _count_distinct_words(lines),
        *_count_characters(texts),
    ]
    return pa.StructArray.from_arrays(counts, SIGNALS)


def _count_distinct_words(words: Words) -> np.ndarray:
    # IDs are assigned in order of first occurrence, so each new word increments the running max.
    _, ids = words.windows(1)
    is_new = np.diff(np.maximum.accumulate(ids), prepend=-1)
    return segment_sums(is_new, lengths_to_offsets(words.counts))


def _count_repeated_words(words: Words) -> np.ndarray:
    starts, window_ids = words.windows(REPEAT_WINDOW_WORDS)
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    is_covered = np.zeros(len(words.ids), bool)
    for offset in range(REPEAT_WINDOW_WORDS):
        is_covered[repeated_starts + offset] = True
    return segment_sums(is_covered, lengths_to_offsets(words.counts))


def _count_characters(texts: pa.Array) -> list[np.ndarray]:
    """Return per-text counts of non-whitespace characters, followed by each character class."""
    ignored_code, other_code, first_class_code = range(3)
    byte_to_class = np.full(256, other_code, np.uint8)
    byte_to_class[list(_WHITE_SPACE + _CONTINUATION_BYTES)] = ignored_code
    class_codes = range(first_class_code, first_class_code + len(_CHARACTER_CLASSES))
    for code, class_bytes in zip(class_codes, _CHARACTER_CLASSES.values()):
        byte_to_class[list(class_bytes)] = code
    data, offsets = flatten_bytes(texts)
    classes = np.frombuffer(data.tobytes().translate(byte_to_class.tobytes()), np.uint8)
    masks = [classes != ignored_code, *(classes == code for code in class_codes)]
    return [segment_sums(mask, offsets) for mask in masks]
