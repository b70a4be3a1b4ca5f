"""Deterministic language model stubs for dry-running a job before paying for real calls."""

import hashlib
import json
import re
from collections.abc import Sequence
from dataclasses import dataclass

from rulescope.enrichment.language_model import ENTITY_INSTRUCTION, SUMMARY_INSTRUCTION
from rulescope.enrichment.rules import ENTITY_PATTERNS, SUMMARY_SENTENCES
from rulescope.functions.dates import DATE_PATTERN
from rulescope.taxonomy import OTHER_TOPIC

# Keyword stems for each topic.
_TOPIC_STEMS = {
    "environment": "emission pollut water waste wildlife habitat ozone pesticid wetland",
    "finance": "capital lend loan bank deposit mortgage liquidity broker collateral",
    "healthcare": "patient clinic hospi vaccin pharma drug nurs medic prescription",
    "transportation": "aviation airline runway freight vessel rail highway cargo transit",
    "technology": "broadband spectrum wireless satellite encrypt cyber software telecom antenna",
    "labor": "wage overtime pension employ workplace payroll union layoff bargain",
}


@dataclass(frozen=True)
class DigestModel:
    """Stub model that returns each prompt's SHA-256, to verify that responses map to the right rows.

    It can simulate a hosted model's context limit by rejecting any batch with an oversized prompt.
    """

    max_prompt_length: int | None = None

    def __call__(self, prompts: Sequence[str]) -> list[str]:
        """Return the hex digest of each prompt in the batch."""
        if self.max_prompt_length and any(
            len(p) > self.max_prompt_length for p in prompts
        ):
            raise ValueError(
                f"A prompt is longer than {self.max_prompt_length} characters"
            )
        return [hashlib.sha256(prompt.encode()).hexdigest() for prompt in prompts]


def extractive_model(prompts: Sequence[str]) -> list[str]:
    """Answer the three enrichment prompts in the requested format, using text from the abstract."""

    def generate_response(prompt: str) -> str:
        abstract = " ".join(prompt.partition(": ")[2].split())
        abstract_lower = abstract.lower()
        if prompt.startswith(SUMMARY_INSTRUCTION):
            return " ".join(_split_sentences(abstract)[:SUMMARY_SENTENCES])
        if prompt.startswith(ENTITY_INSTRUCTION):
            matches = {
                name: re.search(pattern, abstract_lower)
                for name, pattern in ENTITY_PATTERNS.items()
            }
            return json.dumps(
                {name: match and match[1] for name, match in matches.items()}
            )
        scores = {
            topic: sum(map(abstract_lower.count, stems.split()))
            for topic, stems in _TOPIC_STEMS.items()
        }
        return max(scores, key=scores.get) if any(scores.values()) else OTHER_TOPIC

    return [generate_response(prompt) for prompt in prompts]


def quoting_model(content: bytes, prompts: Sequence[str]) -> list[str]:
    """Answer with a UTF-8 file's best-matching sentence, citing its section and bolding dates."""
    passages, section = [], "the opening"
    for sentence in _split_sentences(" ".join(content.decode().split())):
        heading = re.match(r"§ [0-9]+", sentence)
        section = heading[0] if heading else section
        passages.append((_extract_words(sentence), section, sentence))

    def generate_response(prompt: str) -> str:
        question_words = _extract_words(prompt.partition("Question: ")[2])
        words, section, sentence = max(
            passages, key=lambda passage: len(passage[0] & question_words)
        )
        if words.isdisjoint(question_words):
            return "The document does not address this question."
        highlighted = re.sub(DATE_PATTERN, r"**\g<0>**", sentence, flags=re.IGNORECASE)
        return f"See {section}: {highlighted}"

    return [generate_response(prompt) for prompt in prompts]


def _split_sentences(text: str) -> list[str]:
    return re.split(r"(?<=[.!?]) ", text)


def _extract_words(text: str) -> set[str]:
    return set(re.findall(r"\w+", text.lower()))
