"""Offline enrichment using regex patterns and a keyword list instead of a language model.

These are deterministic baselines that require no external service, Python worker or shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulescope.functions import text
from rulescope.functions.dates import DATE_PATTERN, written_date
from rulescope.functions.expressions import collection_literal, let
from rulescope.operators.joins import join_lookup
from rulescope.storage.scratch import materialize
from rulescope.taxonomy import OTHER_TOPIC, TOPICS

# Fallback inputs for summarization and classification when a document has no abstract.
MISSING_SUMMARY_INPUT = "No abstract available"
MISSING_TOPIC_INPUT = "general"

SUMMARY_SENTENCES = 2

# The first capture group is the entity. Patterns expect lowercase text with collapsed whitespace.
ENTITY_PATTERNS = {
    "industry": r"in the ([a-z]+(?: [a-z]+)?) sector",
    "affected_parties": r"requirements for ([a-z]+(?: [a-z]+)?) in the",
    "compliance_deadline": rf"required by ({DATE_PATTERN})",
}

# Keyword lists up to this size are inlined in the query plan; larger ones are joined.
INLINE_TERM_LIMIT = 1_000


def with_summary(rows: DataFrame) -> DataFrame:
    """Add ``summary``: the first two sentences of the abstract."""
    sentences = text.split_sentences(
        F.coalesce("abstract", F.lit(MISSING_SUMMARY_INPUT))
    )
    return rows.withColumn(
        "summary", F.array_join(F.slice(sentences, 1, SUMMARY_SENTENCES), " ")
    )


def with_entities(rows: DataFrame) -> DataFrame:
    """Add ``industry``, ``affected_parties`` and ``compliance_deadline`` from the abstract."""
    entities = {
        name: text.extract_first_group("_folded", p)
        for name, p in ENTITY_PATTERNS.items()
    }
    return (
        rows.withColumn("_folded", text.normalize_text("abstract"))
        .withColumns(entities)
        .withColumn(
            "compliance_deadline", let(F.col("compliance_deadline"), written_date)
        )
        .drop("_folded")
    )


class WordListClassifier:
    """Assigns each abstract the topic with the most distinct keyword matches among its tokens."""

    def __init__(
        self,
        topic_terms: DataFrame,
        topics: Sequence[str] = TOPICS,
        inline_limit: int = INLINE_TERM_LIMIT,
    ):
        self._topics = [topic for topic in topics if topic != OTHER_TOPIC]
        self._terms = topic_terms.filter(F.col("topic").isin(self._topics)).select(
            "term", "topic"
        )
        term_rows = self._terms.take(inline_limit + 1)
        self._inline_terms = term_rows if len(term_rows) <= inline_limit else None

    def __call__(self, rows: DataFrame) -> DataFrame:
        """Add ``primary_topic`` and its keyword match count, ``matched_terms``."""
        input_text = F.coalesce("abstract", F.lit(MISSING_TOPIC_INPUT))
        if self._inline_terms is None:
            scored_df = self._score_by_join(rows, input_text)
        else:
            scored_df = rows.withColumn("_scores", self._score_inline(input_text))
        # Prepend a zero score for 'other'. Ties go to the first entry, so it wins if nothing matched.
        scores = F.array_prepend(F.coalesce("_scores", F.array()), 0)
        topics = collection_literal([OTHER_TOPIC, *self._topics], "array<string>")
        best_index = let(
            scores, lambda s: F.array_position(s, F.array_max(s)).cast("int")
        )
        return scored_df.select(
            *rows.columns,
            F.element_at(topics, best_index).alias("primary_topic"),
            F.array_max(scores).alias("matched_terms"),
        )

    def _score_inline(self, input_text: Column) -> Column:
        def build_term_array(*topics: str) -> Column:
            terms = {row.term for row in self._inline_terms if row.topic in topics}
            return collection_literal(sorted(terms), "array<string>")

        return let(
            F.array_intersect(
                text.tokenize(input_text), build_term_array(*self._topics)
            ),
            lambda matches: F.array(
                *[
                    F.size(F.array_intersect(build_term_array(topic), matches))
                    for topic in self._topics
                ]
            ),
        )

    def _score_by_join(self, rows: DataFrame, input_text: Column) -> DataFrame:
        keyed_df = materialize(rows.withColumn("_text_key", F.sha2(input_text, 256)))
        tokens_df = keyed_df.select(
            "_text_key", F.explode(text.distinct_tokens(input_text)).alias("term")
        )
        matches_df = join_lookup(tokens_df, self._terms, ["term"]).distinct()
        scores = F.array(
            *[F.count_if(F.col("topic") == topic) for topic in self._topics]
        )
        scores_df = matches_df.groupBy("_text_key").agg(
            scores.cast("array<int>").alias("_scores")
        )
        return join_lookup(keyed_df, scores_df, ["_text_key"], "left")


class RuleEnricher:
    """The default enricher. ``topic_terms`` is the keyword list, with ``term`` and ``topic`` columns."""

    def __init__(self, topic_terms: DataFrame, topics: Sequence[str] = TOPICS):
        self._classify = WordListClassifier(topic_terms, topics)

    def __call__(self, rows: DataFrame) -> DataFrame:
        """Add the summary, the three entities and the topic of each row's abstract."""
        return with_entities(with_summary(self._classify(rows).drop("matched_terms")))
