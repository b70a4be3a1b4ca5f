"""Tokenization and sentence splitting shared by enrichment, search and question answering."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_FEATURES = 1 << 18

_TOKEN = r"[\p{L}\p{N}]+"
# Single spaces are already normalized; skipping them saves one replacement per word.
_IRREGULAR_SPACE = r"[ \t\n\r\f]{2,}|[\t\n\r\f]"
# Matches a sentence and its terminal punctuation. The capture group excludes the leading space.
_SENTENCE = r"(?=[^.!?]) ?([^.!?]*[.!?]*)"


def normalize_spaces(text: Column | str) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    return F.regexp_replace(text, _IRREGULAR_SPACE, " ")


def collapse_whitespace(text: Column | str) -> Column:
    """Apply ``normalize_spaces`` and trim leading and trailing spaces."""
    return F.trim(normalize_spaces(text))


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text and collapse whitespace for phrase matching."""
    return collapse_whitespace(F.lower(text))


def tokenize(text: Column | str) -> Column:
    """Split text into lowercase tokens of Unicode letters and numbers, preserving order."""
    return F.regexp_extract_all(F.lower(text), F.lit(_TOKEN), 0)


def distinct_tokens(text: Column | str) -> Column:
    """Return the distinct tokens in the text."""
    return F.array_distinct(tokenize(text))


def hashed_tokens(text: Column | str) -> Column:
    """Hash tokens into ``TOKEN_FEATURES`` buckets to bound the model size for any corpus."""
    return F.transform(
        tokenize(text), lambda token: F.pmod(F.hash(token), F.lit(TOKEN_FEATURES))
    )


def has_token(text: Column | str) -> Column:
    """Check whether the text contains a token. This is cheaper than tokenizing it."""
    return F.rlike(text, F.lit(_TOKEN))


def split_sentences(text: Column | str) -> Column:
    """Split text after each run of '.', '!' and '?'. The last sentence may be unterminated."""
    return F.regexp_extract_all(collapse_whitespace(text), F.lit(_SENTENCE), 1)


def extract_first_group(text: Column | str, pattern: str) -> Column:
    """Return the first capture group of the first ``pattern`` match, or null if there is none."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0)


def contains_any_phrase(normalized_text: Column, phrases: Iterable[str]) -> Column:
    """Check for any phrase at ASCII alphanumeric boundaries: 'count' does not match 'county'."""
    alternatives = "|".join(re.escape(phrase) for phrase in phrases)
    return normalized_text.rlike(f"(?<![a-z0-9])(?:{alternatives})(?![a-z0-9])")


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return F.try_validate_utf8(content.cast("string"))
