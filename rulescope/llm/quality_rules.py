"""Quality rules with cutoffs calibrated to bound the false rejection rate.

All rules share one sequence of strictness levels. In each stratum, the levels are tested from most
to least lenient with an exact binomial test on the documents labelled good, and the last level to
pass is used. Fixed-sequence testing needs no correction across levels, and a Bonferroni correction
covers the strata. This is "Learn then Test" (Angelopoulos et al., 2021).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulescope.llm.checkpoints import checkpoint_with_metrics
from rulescope.llm.signals import SIGNALS, compute_text_signals
from rulescope.llm.training import get_consistent_labels
from rulescope.operators.joins import join_large, join_lookup

LEVELS = 20
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

_TAIL_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class Rule:
    """A cutoff on the ratio of two signals, interpolated from ``lenient`` to ``strict``."""

    name: str
    count: str
    per: str
    lenient: float
    strict: float

    def cutoff(self, level: Column) -> Column:
        """Return the cutoff for a level from 1 to ``LEVELS``."""
        return self.lenient + (self.strict - self.lenient) * (level - 1) / (LEVELS - 1)

    def rejects(self, level: Column) -> Column:
        """Return whether a row's signals fail this rule at ``level``. Level 0 rejects nothing."""
        ratio = F.try_divide(self.count, self.per)
        cutoff = self.cutoff(level)
        violates_cutoff = (
            ratio > cutoff if self.strict < self.lenient else ratio < cutoff
        )
        return F.coalesce((level > 0) & violates_cutoff, F.lit(False))


DEFAULT_RULES = (
    Rule("many_symbols", "n_symbols", "n_words", lenient=2.0, strict=0.1),
    Rule("long_words", "word_chars", "n_words", lenient=30.0, strict=12.0),
    Rule("short_words", "word_chars", "n_words", lenient=1.2, strict=2.5),
    Rule("repeated_lines", "n_dup_lines", "n_lines", lenient=0.95, strict=0.5),
    Rule("many_capitals", "n_capitals", "word_chars", lenient=0.9, strict=0.4),
    Rule("many_digits", "n_digits", "word_chars", lenient=0.9, strict=0.4),
)


@dataclass(frozen=True)
class QualityRules:
    """With probability ``confidence``, no stratum exceeds ``max_false_rejection`` on good documents
    that pass the base checks, assuming the labelled ones are a random sample of them.
    """

    rules: Sequence[Rule] = DEFAULT_RULES
    max_false_rejection: float = 0.05
    confidence: float = 0.95

    def judge(
        self, docs: DataFrame, labels: DataFrame, stratum: Column | str
    ) -> DataFrame:
        """Calibrate on all ``labels`` (``doc_id``; ``label`` 1 for good) and evaluate every row.

        The result has ``doc_id``, ``stratum``, the ``compute_text_signals`` counts, ``base_failed``
        (fewer than ten words, including null text, or over 20% repeated words), the stratum's
        ``level``, the ``failed_rules`` at that level and ``kept``. Null is treated as its own
        stratum. A stratum with too few labels for the guarantee gets level 0, where only the base
        checks apply. Duplicate rows get the same result, other columns are ignored, and empty input
        returns no rows.
        """
        signals = compute_quality_signals(docs, stratum)
        return self.apply(signals, self.calibrate(signals, labels))

    def calibrate(self, signals: DataFrame, labels: DataFrame) -> DataFrame:
        """Return the ``level``, ``cutoffs`` and calibration sample size (``good``) per ``stratum``.

        Duplicate texts are counted once because they are not independent samples.
        """
        positive_labels = get_consistent_labels(labels).filter("label = 1")
        holdout = join_large(
            signals.filter("NOT base_failed"), positive_labels, ["doc_id"], "left_semi"
        )
        all_levels = F.sequence(F.lit(1), F.lit(LEVELS))
        levels_passed = F.size(
            F.filter(all_levels, lambda level: F.size(self._failed_rules(level)) == 0)
        )
        rejection_counts = [
            F.count_if(F.col("passed") < level) for level in range(1, LEVELS + 1)
        ]
        stratum_counts, metrics = checkpoint_with_metrics(
            holdout.select("stratum", "text_hash", levels_passed.alias("passed"))
            .distinct()
            .groupBy("stratum")
            .agg(
                F.count("*").alias("good"), F.array(*rejection_counts).alias("rejected")
            )
        )
        risk = self.max_false_rejection
        alpha = (1 - self.confidence) / max(metrics["count"], 1)

        def certify_levels(
            sample_sizes: pa.Array, rejection_counts: pa.Array
        ) -> pa.Array:
            tests = zip(sample_sizes.to_pylist(), rejection_counts.to_pylist())
            return pa.array(
                [find_certified_level(*test, risk, alpha) for test in tests], pa.int32()
            )

        levels = stratum_counts.withColumn(
            "level", F.arrow_udf(certify_levels, "int")("good", "rejected")
        )
        cutoffs = F.struct(
            *[rule.cutoff(F.col("level")).alias(rule.name) for rule in self.rules]
        )
        active_cutoffs = F.when(F.col("level") > 0, cutoffs).alias("cutoffs")
        return levels.select("stratum", "level", active_cutoffs, "good")

    def apply(self, signals: DataFrame, levels: DataFrame) -> DataFrame:
        """Evaluate document signals at the calibrated levels, which may be from an earlier run."""
        join_key = F.array("stratum").alias("key")
        with_levels = join_lookup(
            signals.select("*", join_key),
            levels.select(join_key, "level"),
            ["key"],
            "left",
        )
        level = F.zeroifnull("level")
        evaluated = with_levels.select(
            "doc_id",
            "stratum",
            *SIGNALS,
            "base_failed",
            level.alias("level"),
            self._failed_rules(level).alias("failed_rules"),
        )
        return evaluated.withColumn(
            "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
        )

    def _failed_rules(self, level: Column) -> Column:
        failures = [F.when(rule.rejects(level), rule.name) for rule in self.rules]
        return F.array_compact(F.array(*failures))


def compute_quality_signals(docs: DataFrame, stratum: Column | str) -> DataFrame:
    """Compute text signals in one scan and checkpoint only the columns the rules need."""
    signals = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce(stratum).cast("string").alias("stratum"),
        F.xxhash64("text").alias("text_hash"),
        compute_text_signals("text").alias("signals"),
    ).select("doc_id", "stratum", "text_hash", "signals.*")
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words
    )
    return checkpoint_with_metrics(signals.withColumn("base_failed", base_failed))[0]


def find_certified_level(
    sample_size: int, rejection_counts: Sequence[int], risk: float, error: float
) -> int:
    """Count the leading levels whose false rejection rate is significantly below ``risk``."""
    for level, count in enumerate(rejection_counts):
        if (
            count >= risk * sample_size
            or binomial_lower_tail(count, sample_size, risk) > error
        ):
            return level
    return len(rejection_counts)


def binomial_lower_tail(successes: int, trials: int, p: float) -> float:
    """Return the binomial CDF at ``successes``, which must not exceed the mean."""
    failures = trials - successes
    log_coeff = (
        math.lgamma(trials + 1) - math.lgamma(successes + 1) - math.lgamma(failures + 1)
    )
    total = term = math.exp(
        log_coeff + successes * math.log(p) + failures * math.log1p(-p)
    )
    while successes > 0 and term > 0:
        counts = np.arange(successes, max(successes - _TAIL_BATCH_SIZE, 0), -1)
        terms = term * np.cumprod(counts / (trials - counts + 1) * (1 - p) / p)
        total = total + terms.sum()
        term = terms[-1]
        successes = successes - len(counts)
    return float(total)
