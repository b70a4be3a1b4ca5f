"""Training utilities for the learned filters: label cleaning, sampling and logistic regression."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulescope.llm.checkpoints import checkpoint_with_metrics
from rulescope.llm.groups import hash_fraction
from rulescope.operators.joins import join_large

MAX_TRAINING_ROWS = 30_000

_SAMPLING_MARGIN_ROWS = 1_000
_MIN_STEP_SIZE = 1e-7


def get_consistent_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping documents with conflicting labels."""
    typed = labels.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("label").cast("int").alias("label"),
    )
    return (
        typed.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.when(F.min("label") == F.max("label"), F.min("label")).alias("label"))
        .dropna()
    )


def sample_labels(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` consistent labels for documents present in ``docs``."""
    ids = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"))
    return take_bounded_sample(
        join_large(get_consistent_labels(labels), ids, ["doc_id"], "left_semi"),
        max_rows,
    )


def take_bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a checkpointed sample of up to ``max_rows`` rows with the smallest hashes.

    The sample is deterministic regardless of row order or partitioning.
    """
    df, metrics = checkpoint_with_metrics(df)
    if metrics["count"] <= max_rows:
        return df
    row_hash = hash_fraction(*df.columns)
    candidates = df.filter(
        row_hash < (2 * max_rows + _SAMPLING_MARGIN_ROWS) / metrics["count"]
    )
    return checkpoint_with_metrics(
        candidates.orderBy(row_hash, *df.columns).limit(max_rows)
    )[0]


def attach_texts(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Add ``text`` to a bounded sample by ``doc_id``, broadcasting the sample to avoid a shuffle."""
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return texts.join(F.broadcast(sample), "doc_id")


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit logistic regression weights by Newton's method with backtracking line search.

    Minimizes the logistic loss plus the L2 penalty ``ridge / 2 * ||weights - prior||^2``.
    """
    signed_features = features * np.where(labels, 1.0, -1.0)[:, None]

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -signed_features @ weights).sum()
            + ridge / 2 * ((weights - prior) ** 2).sum()
        )

    weights = prior.astype(np.float64)
    while True:
        errors = np.exp(-np.logaddexp(0, signed_features @ weights))
        gradient = ridge * (weights - prior) - signed_features.T @ errors
        hessian = (
            signed_features.T * errors * (1 - errors)
        ) @ signed_features + ridge * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while np.abs(step).max() > _MIN_STEP_SIZE and loss(weights - step) >= loss(
            weights
        ):
            step /= 2
        if np.abs(step).max() <= _MIN_STEP_SIZE:
            return weights
        weights -= step


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))
