"""A default data mixture for corpora with sources and languages but no topics or token counts."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulescope.llm.arrays import lengths_to_offsets
from rulescope.llm.tempering import TemperedMixture
from rulescope.llm.texts import Words, map_texts

TOPICS = 8
BUDGET = 0.6
# Downweight large sources the most and large languages less; preserve topic proportions.
EXPONENTS = {"source": 0.5, "lang": 0.7, "topic": 1.0}

_MIN_KEYWORD_LENGTH = 5


def with_keyword_topics(docs: DataFrame) -> DataFrame:
    """Add or replace ``n_tokens`` (the word count) and ``topic`` (0 to ``TOPICS`` - 1).

    The topic is a hash of the most frequent word with at least five letters, so it is only a rough
    proxy for real labels. It is null if the text is null or contains no such word.
    """
    profile = map_texts("text", _profile_texts, "n_tokens bigint, topic int")
    return docs.withColumns(
        {"n_tokens": profile["n_tokens"], "topic": profile["topic"]}
    )


def sample_balanced(
    docs: DataFrame,
    exponents: Mapping[str, float] = EXPONENTS,
    budget: float = BUDGET,
    seed: int = 0,
) -> DataFrame:
    """Apply ``TemperedMixture.draw`` to all rows returned by ``with_keyword_topics``.

    Each source, language and topic, including null, has its own sampling target. Empty input
    produces empty output.
    """
    profiled = with_keyword_topics(docs)
    return TemperedMixture.fit(profiled, exponents, budget).draw(profiled, seed)


def _profile_texts(texts: pa.Array) -> pa.Array:
    words = Words.of(pc.utf8_lower(texts))
    is_long = pc.greater_equal(pc.utf8_length(words.vocabulary), _MIN_KEYWORD_LENGTH)
    is_keyword = pc.and_(is_long, pc.utf8_is_alpha(words.vocabulary)).to_numpy(
        zero_copy_only=False
    )
    _, unigram_ids = words.windows(1)
    # Rank by frequency. The word hash in the low 32 bits breaks ties and determines the topic.
    scores = (
        np.bincount(unigram_ids)[unigram_ids] << 32
    ) | words.entry_hashes().astype(np.uint32)[words.ids]
    has_words = words.counts > 0
    max_scores = np.zeros(len(texts), np.int64)
    starts = lengths_to_offsets(words.counts)[:-1][has_words]
    max_scores[has_words] = np.maximum.reduceat(scores * is_keyword[words.ids], starts)
    topics = pa.array(
        max_scores.astype(np.uint32) % TOPICS, pa.int32(), mask=max_scores == 0
    )
    return pa.StructArray.from_arrays([words.counts, topics], ["n_tokens", "topic"])
