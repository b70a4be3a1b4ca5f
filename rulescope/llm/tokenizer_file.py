"""Parser for byte-level BPE tokenizers in the JSON format of the ``tokenizers`` library.

Unsupported settings that would affect tokenization raise an error instead of being ignored.
"""

import json
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import regex

from rulescope.llm.pair_ranks import SPLIT_PATTERN

_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


@dataclass(frozen=True)
class PreTokenizer:
    """Splits text on special tokens, then normalizes each part and extracts its pre-tokens."""

    specials: tuple[str, ...]
    normalizers: tuple[Callable[[str], str], ...]
    matches: Callable[[str], list[str]]

    def cut(self, text: str) -> list[str]:
        """Split text into pre-tokens, with an empty string in place of each special token."""
        parts = [text]
        if any(special_token in text for special_token in self.specials):
            longest_first = sorted(self.specials, key=len, reverse=True)
            parts = regex.split("|".join(map(regex.escape, longest_first)), text)
        pre_tokens = []
        for part in parts:
            for normalize in self.normalizers:
                part = normalize(part)
            pre_tokens += self.matches(part)
            pre_tokens.append("")
        pre_tokens.pop()
        return pre_tokens


@dataclass(frozen=True)
class BpeModel:
    """Byte token IDs and merge rules of a BPE model.

    Each byte has one ID for use within a pre-token and one for its final position. ``merges`` holds
    (left, right, merged) token IDs in rank order.
    """

    inner_byte_ids: list[int]
    final_byte_ids: list[int]
    merges: list[tuple[int, int, int]]


def read_tokenizer(path: str | Path) -> tuple[PreTokenizer, BpeModel]:
    """Load the pre-tokenizer and BPE model from a tokenizer JSON file."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    normalizers = tuple(
        map(_parse_normalizer, _flatten_steps(config["normalizer"], "normalizers"))
    )
    for token in config["added_tokens"]:
        _reject_unsupported_options(
            token, _UNSUPPORTED_TOKEN_OPTIONS + (("normalized",) if normalizers else ())
        )
    special_tokens = tuple(token["content"] for token in config["added_tokens"])
    pattern = regex.compile(
        _parse_split_pattern(_flatten_steps(config["pre_tokenizer"], "pretokenizers"))
    )
    return PreTokenizer(special_tokens, normalizers, pattern.findall), _parse_model(
        config["model"]
    )


def _flatten_steps(step: dict | None, children_key: str) -> list[dict]:
    if step is None:
        return []
    if step["type"] != "Sequence":
        return [step]
    return [
        leaf
        for child in step[children_key]
        for leaf in _flatten_steps(child, children_key)
    ]


def _parse_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            # ``tokenizers`` lowercases per character, so it never applies the final-sigma rule.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": replacement}:
            return partial(regex.compile(pattern).sub, replacement.replace("\\", r"\\"))
    raise ValueError(f"Unsupported normalizer: {step}")


def _parse_split_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return SPLIT_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"Unsupported pre-tokenizer: {steps}")


def _parse_model(model: dict) -> BpeModel:
    _reject_unsupported_options(model, _UNSUPPORTED_MODEL_OPTIONS)
    vocab = model["vocab"]
    word_suffix = model.get("end_of_word_suffix") or ""
    pairs = [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]
    merges = [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
    rank_by_merged_id = {merged: rank for rank, (_, _, merged) in enumerate(merges)}
    for rank, (left, right, _) in enumerate(merges):
        if (
            max(rank_by_merged_id.get(left, -1), rank_by_merged_id.get(right, -1))
            >= rank
        ):
            raise ValueError(
                "Unsupported merge order: a merge precedes one that makes its part"
            )
    alphabet = _byte_alphabet()
    return BpeModel(
        [vocab[c] for c in alphabet], [vocab[c + word_suffix] for c in alphabet], merges
    )


def _byte_alphabet() -> list[str]:
    """Return the byte-to-Unicode mapping used by the vocabulary.

    Space and non-printable bytes map to consecutive code points from 256; others map to themselves.
    """
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
        for byte in range(256)
    ]


def _reject_unsupported_options(config: dict, options: tuple[str, ...]) -> None:
    for option in options:
        if config.get(option):
            raise ValueError(f"Unsupported tokenizer option: {option}")
