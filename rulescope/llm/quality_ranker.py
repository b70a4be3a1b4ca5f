"""Learn a quality score from pairwise document preferences and threshold it at a corpus quantile.

In the Bradley-Terry model each document has a strength, here linear in its text features. The
probability that one document is preferred to another is the sigmoid of their strength difference.
Preferences determine only the ranking; the cutoff is set by the fraction of the corpus to reject.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulescope.llm.signals import compute_text_signals
from rulescope.llm.training import (
    MAX_TRAINING_ROWS,
    get_consistent_labels,
    take_bounded_sample,
    fit_logistic,
    sigmoid,
    sample_labels,
    attach_texts,
)
from rulescope.operators.joins import join_large

QUALITY_THRESHOLD = 0.3
PAIRS_PER_DOCUMENT = 4
MAX_PREFERENCES = PAIRS_PER_DOCUMENT * MAX_TRAINING_ROWS

# Each feature is a (numerator, denominator) pair of signals from ``compute_text_signals``.
_RATIO_FEATURES = (
    ("n_symbols", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_sentence_marks", "word_chars"),
    ("n_words", "word_chars"),
    ("n_distinct_words", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_dup_lines", "n_lines"),
    ("n_lines", "n_words"),
)
_RIDGE = 1.0
# Strengths are quantized and clipped to bound the number of histogram bins.
_STEPS_PER_UNIT = 100
_STRENGTH_LIMIT = 200


def build_preference_pairs(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Build ``winner`` (label 1) and ``loser`` (label 0) pairs from up to ``max_rows`` labels.

    Both classes are shuffled. Each majority-class document is paired round-robin with a few
    minority-class documents, so the pair count is linear in the label count. The result is empty
    if either class is missing.
    """
    sample = sample_labels(docs, labels, max_rows).withColumn(
        "lot", F.xxhash64("doc_id")
    )
    shuffled = sample.toArrow().sort_by("lot")
    doc_ids = shuffled["doc_id"].to_numpy()
    is_positive = shuffled["label"].to_numpy() == 1
    positives = doc_ids[is_positive]
    negatives = doc_ids[~is_positive]
    pairs_per_doc = min(PAIRS_PER_DOCUMENT, len(positives), len(negatives))
    num_pairs = pairs_per_doc * max(len(positives), len(negatives))
    if len(positives) >= len(negatives):
        winners = np.repeat(positives, pairs_per_doc)
        losers = np.resize(negatives, num_pairs)
    else:
        winners = np.resize(positives, num_pairs)
        losers = np.repeat(negatives, pairs_per_doc)
    return docs.sparkSession.createDataFrame(
        pa.table({"winner": winners, "loser": losers})
    )


@dataclass(frozen=True)
class QualityRanker:
    """A linear ranking model with a strength cutoff below which documents are rejected."""

    weights: tuple[float, ...]
    offset: float
    cutoff: float = -_STRENGTH_LIMIT - 1.0

    @classmethod
    def fit(
        cls, docs: DataFrame, preferences: DataFrame, max_pairs: int = MAX_PREFERENCES
    ) -> "QualityRanker":
        """Fit on up to ``max_pairs`` (``winner``, ``loser``) pairs of ``doc_id`` values.
        Pairs with an unknown document are ignored. If none remain, all texts get the same score.
        """
        id_columns = [
            F.col(name).cast("bigint").alias(name) for name in ("winner", "loser")
        ]
        sample = take_bounded_sample(
            preferences.select(*id_columns).dropna(), max_pairs
        )
        sampled_ids = sample.select(
            F.explode(F.array("winner", "loser")).alias("doc_id")
        ).distinct()
        feature_table = (
            attach_texts(docs, sampled_ids)
            .select("doc_id", *_features("text"))
            .toArrow()
        )
        feature_table = feature_table.sort_by(
            [(name, "ascending") for name in feature_table.column_names]
        )
        doc_ids, *columns = (column.to_numpy() for column in feature_table.columns)
        pairs = np.column_stack(
            [column.to_numpy() for column in sample.toArrow().columns]
        )
        pairs = pairs[np.isin(pairs, doc_ids).all(axis=1)]
        if not len(pairs):
            return cls((0.0,) * len(columns), 0.0)

        features = np.column_stack(columns)
        scale = np.maximum(features.std(axis=0), 0.01)
        winners, losers = np.searchsorted(doc_ids, pairs[np.lexsort(pairs.T)]).T
        differences = (features[winners] - features[losers]) / scale
        targets = np.ones(len(pairs), bool)
        prior_weights = np.zeros(len(columns))
        weights = fit_logistic(differences, targets, prior_weights, _RIDGE) / scale
        return cls(tuple(weights.tolist()), -float(features.mean(axis=0) @ weights))

    def strength(self, text: Column | str) -> Column:
        """Return the full text's Bradley-Terry strength to two decimals, treating null as empty."""
        terms = (
            weight * feature for weight, feature in zip(self.weights, _features(text))
        )
        strength = sum(terms, F.lit(self.offset))
        clipped = F.greatest(
            F.lit(-_STRENGTH_LIMIT), F.least(strength, F.lit(_STRENGTH_LIMIT))
        )
        return F.rint(clipped * _STEPS_PER_UNIT) / _STEPS_PER_UNIT

    def score(self, text: Column | str) -> Column:
        """Map the strength to a score from 0 to 1, with the cutoff at ``QUALITY_THRESHOLD``."""
        return sigmoid(
            self.strength(text)
            - self.cutoff
            + math.log(QUALITY_THRESHOLD / (1 - QUALITY_THRESHOLD))
        )

    def keep_good(self, docs: DataFrame) -> DataFrame:
        """Filter to rows whose ``text`` meets the cutoff. Identical texts get the same result."""
        return docs.filter(self.score("text") >= QUALITY_THRESHOLD)

    def rejecting(
        self, fraction: float, histogram: "StrengthHistogram"
    ) -> "QualityRanker":
        """Return a copy of this ranker with its cutoff at the given corpus quantile."""
        return replace(self, cutoff=histogram.quantile(fraction))


@dataclass(frozen=True)
class StrengthHistogram:
    """Counts of all, positive and negative documents per distinct strength, in ascending order."""

    strengths: np.ndarray
    documents: np.ndarray
    good: np.ndarray
    bad: np.ndarray

    @classmethod
    def of(
        cls, ranker: QualityRanker, docs: DataFrame, labels: DataFrame
    ) -> "StrengthHistogram":
        """Build the histogram over all rows of ``docs``. ``labels`` may be empty."""
        scored = docs.select("doc_id", ranker.strength("text").alias("strength"))
        counts = (
            join_large(scored, get_consistent_labels(labels), ["doc_id"], "left")
            .groupBy("strength")
            .agg(
                F.count("*"),
                F.count_if(F.col("label") == 1),
                F.count_if(F.col("label") == 0),
            )
        )
        return cls(
            *(
                column.to_numpy()
                for column in counts.toArrow().sort_by("strength").columns
            )
        )

    def quantile(self, fraction: float) -> float:
        """Return the midpoint cutoff that rejects the most documents, up to ``fraction`` of them.

        Ties are never split, and the highest-scoring documents are always kept.
        """
        cutoff_index = int(np.searchsorted(self._shares_below(), fraction, "right")) - 1
        if cutoff_index <= 0:
            return QualityRanker.cutoff
        return float(self.strengths[cutoff_index - 1 : cutoff_index + 1].mean())

    def best_share(self) -> float:
        """Return the rejection rate minimizing misclassifications; break ties by widest margin."""
        if not self.bad.any():
            return 0.0
        errors = np.cumsum(self.good - self.bad) - (self.good - self.bad)
        margins = np.diff(self.strengths, prepend=self.strengths[0])
        return float(self._shares_below()[np.lexsort((-margins, errors))[0]])

    def _shares_below(self) -> np.ndarray:
        return (np.cumsum(self.documents) - self.documents) / max(
            self.documents.sum(), 1
        )


def train_quality_ranker(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> QualityRanker:
    """Fit a ranker on up to ``max_rows`` of the ``labels`` (``doc_id``; ``label`` 1 for good), and
    set its cutoff to the quantile of all ``docs`` that best matches the full label set.

    Null and conflicting labels are ignored. If either class is missing, nothing is rejected.
    """
    preferences = build_preference_pairs(docs, labels, max_rows)
    ranker = QualityRanker.fit(docs, preferences, PAIRS_PER_DOCUMENT * max_rows)
    histogram = StrengthHistogram.of(ranker, docs, labels)
    return ranker.rejecting(histogram.best_share(), histogram)


def _features(text: Column | str) -> list[Column]:
    """Build ratio features, their square roots (to amplify small ratios) and length features."""
    signals = compute_text_signals(text)
    ratios = [
        F.zeroifnull(F.try_divide(signals[numerator], signals[denominator]))
        for numerator, denominator in _RATIO_FEATURES
    ]
    length_features = [F.log1p(signals["n_words"]), 1 / F.sqrt(1 + signals["n_words"])]
    features = [*ratios, *map(F.sqrt, ratios), *length_features]
    return [feature.alias(f"feature_{index}") for index, feature in enumerate(features)]
