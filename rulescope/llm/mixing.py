"""Sample a corpus to match target token proportions across several dimensions at once.

Spark counts tokens per cell, a combination of source, language, topic or any other attributes.
Iterative proportional fitting (raking) then scales the cells to each dimension's targets in turn
until convergence, and each document is sampled with its cell's probability. Values without an
explicit target are pooled, so the cell table is bounded by the targets regardless of corpus size.
Documents are not shuffled, so a heavily skewed source is just a large count in that table.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulescope.llm.groups import hash_fraction

MAX_CELLS = 4_000_000

TOLERANCE = 1e-9
MAX_ITERATIONS = 2_000
# Keeps a cell's scaling factor finite when a target exceeds the available tokens.
MAX_SCALING_FACTOR = 1e12


@dataclass(frozen=True)
class Marginal:
    """Relative target weights for the values of a ``column``, compared as strings.

    ``rest`` is the combined weight of all other values, including null.
    """

    column: str
    weights: Mapping[str, float]
    rest: float = 0.0

    def __post_init__(self):
        if not all(
            0 <= weight < math.inf for weight in (*self.weights.values(), self.rest)
        ):
            raise ValueError(
                f"The weights of {self.column} must be finite and not negative"
            )

    def position(self) -> Column:
        """Return the 1-based index of a row's value among the targets, or 0 if it is unlisted."""
        values = F.lit(list(self.weights)).cast("array<string>")
        return F.zeroifnull(F.array_position(values, F.col(self.column).cast("string")))


@dataclass(frozen=True)
class Mixture:
    """Per-cell sampling probabilities and the maximum ``deviation`` from a target proportion.

    The deviation is close to 0 unless the targets conflict or exceed the available tokens.
    """

    marginals: Sequence[Marginal]
    cells: pa.Table
    deviation: float

    @classmethod
    def fit(
        cls, docs: DataFrame, marginals: Sequence[Marginal], budget: float
    ) -> "Mixture":
        """Rake the ``n_tokens`` of ``docs`` to the targets for a token fraction of ``budget``.

        Sampling is without replacement, so a cell's probability is capped at 1 and other cells
        cover the shortfall where possible. Targets for values with no tokens are ignored. Null and
        negative token counts are treated as 0.
        """
        shape = [len(marginal.weights) + 1 for marginal in marginals]
        if not marginals or math.prod(shape) > MAX_CELLS or not 0 < budget <= 1:
            raise ValueError(
                f"Give 1 to {MAX_CELLS} cells, and a budget above 0 and up to 1"
            )
        counts = docs.groupBy(_cell_key(marginals).alias("cell")).agg(
            F.sum(row_tokens())
        )
        cells, token_counts = (
            column.to_numpy() for column in counts.toArrow().sort_by("cell").columns
        )
        weights = [
            np.array([marginal.rest, *marginal.weights.values()])
            for marginal in marginals
        ]
        probabilities, deviation = rake(
            token_counts, np.unravel_index(cells, shape), weights, budget
        )
        return cls(
            marginals,
            pa.table({"cell": cells, "probability": probabilities}),
            deviation,
        )

    def draw(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Add or replace the ``probability`` and ``sampled`` columns.

        The random value depends only on ``doc_id`` and the seed, so it is stable across retries and
        shared by rows with the same id, including null. Rows in cells not seen during fitting have
        probability 0.
        """
        keyed_rows = docs.select(
            _cell_key(self.marginals).alias("cell"), F.struct("*").alias("row")
        )
        cells = F.broadcast(docs.sparkSession.createDataFrame(self.cells))
        return with_sample_flag(keyed_rows.join(cells, "cell", "left"), seed)


def with_sample_flag(df: DataFrame, seed: int) -> DataFrame:
    """Flatten the ``row`` struct, adding ``probability`` (0 if null) and the ``sampled`` flag."""
    probability = F.coalesce("probability", F.lit(0.0))
    is_sampled = hash_fraction(F.lit(f"mixture {seed}"), "row.doc_id") < probability
    row = (
        F.col("row")
        .withField("probability", probability)
        .withField("sampled", is_sampled)
    )
    return df.select(row.alias("row")).select("row.*")


def rake(
    token_counts: np.ndarray,
    value_indices: Sequence[np.ndarray],
    weights: Sequence[np.ndarray],
    budget: float,
) -> tuple[np.ndarray, float]:
    """Return cell probabilities and the maximum target deviation as a fraction of the budget.

    Per dimension, ``value_indices`` gives each cell's value and ``weights`` each value's target.
    """
    token_budget = budget * token_counts.sum()
    targets = []
    for indices, weight in zip(value_indices, weights):
        active_weights = weight * (np.bincount(indices, token_counts, len(weight)) > 0)
        targets.append(token_budget * active_weights / (active_weights.sum() or 1))

    factors = np.full(len(token_counts), float(budget))

    def compute_expected_tokens(indices: np.ndarray, num_values: int) -> np.ndarray:
        return np.bincount(indices, token_counts * np.minimum(factors, 1), num_values)

    for _ in range(MAX_ITERATIONS):
        previous_probs = np.minimum(factors, 1)
        for indices, target in zip(value_indices, targets):
            current = compute_expected_tokens(indices, len(target))
            correction = np.divide(
                target, current, out=np.ones(len(target)), where=current > 0
            )
            factors = np.minimum(factors * correction[indices], MAX_SCALING_FACTOR)
        # Skip cells with no tokens: they affect no target, and their factors may never converge.
        if (
            np.abs(np.minimum(factors, 1) - previous_probs)[token_counts > 0].max(
                initial=0
            )
            < TOLERANCE
        ):
            break
    deviations = [
        np.abs(compute_expected_tokens(indices, len(target)) - target).max()
        for indices, target in zip(value_indices, targets)
    ]
    return np.minimum(factors, 1), float(max(deviations) / (token_budget or 1))


def row_tokens() -> Column:
    """Return a row's ``n_tokens``, treating null and negative counts as 0."""
    return F.greatest(F.col("n_tokens").cast("bigint"), F.lit(0))


def _cell_key(marginals: Sequence[Marginal]) -> Column:
    cell = F.lit(0).cast("bigint")
    for marginal in marginals:
        cell = cell * (len(marginal.weights) + 1) + marginal.position()
    return cell
