"""Temperature-based data mixing over columns of any cardinality.

Each column value has its own target, proportional to its token count raised to an exponent, so the
table of cells (combinations of values) grows with the corpus. If the table fits within the
broadcast limit, raking (iterative proportional fitting) runs in memory and documents are not
shuffled. Otherwise the same iterations run as Spark jobs, and documents are matched to their cells
with a shuffle join.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulescope.llm.checkpoints import checkpoint_with_metrics
from rulescope.llm.groups import with_group_aggregates
from rulescope.llm.mixing import (
    MAX_SCALING_FACTOR,
    MAX_ITERATIONS,
    TOLERANCE,
    with_sample_flag,
    rake,
    row_tokens,
)
from rulescope.operators.joins import get_broadcast_limit, join_lookup
from rulescope.storage.scratch import materialize_with_size


@dataclass(frozen=True)
class TemperedMixture:
    """Per-cell sampling probabilities and the maximum ``deviation`` from any target share."""

    columns: Sequence[str]
    cells: DataFrame
    deviation: float

    @classmethod
    def fit(
        cls, docs: DataFrame, exponents: Mapping[str, float], budget: float
    ) -> "TemperedMixture":
        """Fit sampling probabilities by raking, as in ``Mixture.fit``.

        Each value's target weight is its total ``n_tokens`` raised to its column's exponent. An
        exponent of 1 preserves the distribution and 0 makes it uniform. Null is treated as a
        regular value.
        """
        if (
            not exponents
            or not all(map(math.isfinite, exponents.values()))
            or not 0 < budget <= 1
        ):
            raise ValueError("Give finite exponents, and a budget above 0 and up to 1")
        grouped = docs.groupBy(_cell_key(exponents).alias("cell"))
        counts, size_bytes = materialize_with_size(
            grouped.agg(F.sum(row_tokens()).alias("tokens"))
        )
        solver = (
            _rake_in_memory
            if size_bytes <= get_broadcast_limit(docs.sparkSession)
            else _rake_distributed
        )
        return cls(list(exponents), *solver(counts, exponents, budget))

    def draw(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Add or replace the ``probability`` and ``sampled`` columns, as in ``Mixture.draw``."""
        keyed_df = docs.select(
            _cell_key(self.columns).alias("cell"), F.struct("*").alias("row")
        )
        return with_sample_flag(
            join_lookup(keyed_df, self.cells, ["cell"], "left"), seed
        )


def _cell_key(columns: Iterable[str]) -> Column:
    """Build a composite join key. Wrapping the columns in a struct makes the join null-safe."""
    return F.struct(*[F.col(column).cast("string").alias(column) for column in columns])


def _rake_in_memory(
    counts: DataFrame, exponents: Mapping[str, float], budget: float
) -> tuple[DataFrame, float]:
    # Sort so that floating-point rounding is deterministic across runs.
    table = counts.coalesce(1).sortWithinPartitions("cell").toArrow()
    cells = table["cell"].combine_chunks()
    tokens = table["tokens"].to_numpy()
    value_ids_by_column, weights = [], []
    for column, exponent in exponents.items():
        value_ids = (
            cells.field(column)
            .dictionary_encode(null_encoding="encode")
            .indices.to_numpy()
        )
        totals = np.bincount(value_ids, tokens, 1)
        value_ids_by_column.append(value_ids)
        weights.append(
            np.power(totals, exponent, out=np.zeros(len(totals)), where=totals > 0)
        )
    probabilities, deviation = rake(tokens, value_ids_by_column, weights, budget)
    probability_table = pa.table({"cell": cells, "probability": probabilities})
    return counts.sparkSession.createDataFrame(probability_table), deviation


def _rake_distributed(
    counts: DataFrame, exponents: Mapping[str, float], budget: float
) -> tuple[DataFrame, float]:
    """Run the ``rake`` iterations in Spark without collecting cells or column values."""
    token_budget = budget * (counts.agg(F.sum("tokens")).first()[0] or 0)
    total_tokens = F.col("total")
    expected_tokens = F.col("drawn")
    probability = F.least("factor", F.lit(1.0))
    aggregations = {
        "total": (F.sum, "tokens"),
        "drawn": (F.sum, F.col("tokens") * probability),
    }

    def aggregate_marginals(
        cells_df: DataFrame, column: str, agg_expr: Column
    ) -> float:
        marginals_df = cells_df.groupBy(F.col("cell")[column].alias("value")).agg(
            *[
                agg_func(expr).alias(name)
                for name, (agg_func, expr) in aggregations.items()
            ]
        )
        return marginals_df.agg(agg_expr).first()[0] or 0.0

    cells_df, targets = counts.withColumn("factor", F.lit(float(budget))), {}
    for column, exponent in exponents.items():
        weight = F.when(total_tokens > 0, total_tokens**exponent).otherwise(0.0)
        targets[column] = (
            token_budget
            * weight
            / (aggregate_marginals(cells_df, column, F.sum(weight)) or 1)
        )

    max_change = F.max(
        F.when(F.col("tokens") > 0, F.abs(probability - F.col("before")))
    )
    for _ in range(MAX_ITERATIONS):
        cells_df = cells_df.withColumn("before", probability)
        for column, target in targets.items():
            keyed_df = cells_df.withColumn("value", F.struct(F.col("cell")[column]))
            aggregated_df = with_group_aggregates(
                keyed_df, ["value"], "cell", **aggregations
            )
            correction = F.when(
                expected_tokens > 0, target / expected_tokens
            ).otherwise(1.0)
            factor = F.least(
                F.col("factor") * correction, F.lit(MAX_SCALING_FACTOR)
            ).alias("factor")
            scaled_df = aggregated_df.select("cell", "tokens", "before", factor)
            checkpointed_df, metrics = checkpoint_with_metrics(
                scaled_df, change=max_change
            )
            cells_df = _reset_size_estimate(checkpointed_df)
        if (metrics["change"] or 0) < TOLERANCE:
            break
    deviations = [
        aggregate_marginals(cells_df, column, F.max(F.abs(expected_tokens - target)))
        for column, target in targets.items()
    ]
    return cells_df.select("cell", probability.alias("probability")), max(
        deviations
    ) / (token_budget or 1)


def _reset_size_estimate(df: DataFrame) -> DataFrame:
    """Rebuild the DataFrame from its RDD to reset Spark's size estimate.

    Checkpointing preserves the estimate, and each self-join squares it until query planning stalls.
    """
    spark = df.sparkSession
    jdf = spark._jsparkSession.createDataFrame(df._jdf.rdd(), df._jdf.schema())
    return DataFrame(jdf, spark)
