"""Metric views: named dimensions and metrics that callers can query on a table.

Distinct counts are not additive, so each breakdown is computed from the table at its own grain.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulescope.functions.expressions import zero_if_null
from rulescope.operators.rollup import GOLD_KEY
from rulescope.storage.scratch import create_local_dataframe


@dataclass(frozen=True)
class Between:
    """An inclusive range filter from ``low`` to ``high``."""

    low: object
    high: object


@dataclass(frozen=True)
class Breakdown:
    """A named grouping. ``only`` maps each filter column to a value, a list or a range."""

    name: str
    dimensions: Sequence[str] = ()
    only: Mapping[str, object] = field(default_factory=dict)

    def condition(self, columns: Sequence[str]) -> Column:
        """Combine the filters that apply to ``columns`` into a single predicate."""
        predicates = [
            (
                F.col(column).between(allowed.low, allowed.high)
                if isinstance(allowed, Between)
                else F.col(column).isin(allowed)
            )
            for column, allowed in self.only.items()
            if column in columns
        ]
        return reduce(and_, predicates, F.lit(True))


@dataclass(frozen=True)
class MetricView:
    """A table's dimensions, metrics (as SQL aggregate expressions) and declared key."""

    dimensions: Sequence[str]
    metrics: Mapping[str, str]
    key: Sequence[str]

    def summarize(
        self,
        df: DataFrame,
        breakdowns: Sequence[Breakdown],
        metrics: Sequence[str] = (),
    ) -> DataFrame:
        """Compute ``metrics`` (all by default) for every breakdown in a single scan of ``df``.

        Each result row is labelled with its ``breakdown``; dimensions outside it are null.
        """
        metrics = self.check(breakdowns, metrics)
        grouped = assign_groups(df, breakdowns, self.dimensions).groupBy(
            "breakdown", "group"
        )
        aggregated = grouped.agg(
            *[F.expr(self.metrics[name]).alias(name) for name in metrics]
        )
        return self.finish(aggregated.select("*", "group.*"), breakdowns, metrics)

    def check(
        self, breakdowns: Sequence[Breakdown], metrics: Sequence[str]
    ) -> list[str]:
        """Validate the breakdowns and metric names, and return the metrics to compute."""
        columns = {column for b in breakdowns for column in (*b.dimensions, *b.only)}
        for requested, known in (
            (columns, self.dimensions),
            (set(metrics), self.metrics),
        ):
            if unknown := sorted(requested.difference(known)):
                raise ValueError(
                    f"Unknown: {', '.join(unknown)}. Choose from {', '.join(known)}"
                )
        if not breakdowns or len({b.name for b in breakdowns}) < len(breakdowns):
            raise ValueError("Give at least one breakdown, and each a name of its own")
        return list(metrics or self.metrics)

    def finish(
        self,
        aggregated: DataFrame,
        breakdowns: Sequence[Breakdown],
        metrics: Sequence[str],
    ) -> DataFrame:
        """Order the columns and ensure each grand-total breakdown has a row, even on empty input."""
        dimensions = grouped_columns(breakdowns, self.dimensions)
        result = aggregated.select("breakdown", *dimensions, *metrics)
        totals = [
            (breakdown.name,) for breakdown in breakdowns if not breakdown.dimensions
        ]
        if not totals:
            return result
        placeholders = create_local_dataframe(
            aggregated.sparkSession, "breakdown string", totals
        )
        return (
            result.unionByName(placeholders, allowMissingColumns=True)
            .groupBy("breakdown", *dimensions)
            .agg(*[zero_if_null(F.sum(name)).alias(name) for name in metrics])
        )


def grouped_columns(
    breakdowns: Sequence[Breakdown], columns: Sequence[str]
) -> list[str]:
    """Return the ``columns`` that at least one breakdown groups by."""
    return [
        column for column in columns if any(column in b.dimensions for b in breakdowns)
    ]


def assign_groups(
    df: DataFrame,
    breakdowns: Sequence[Breakdown],
    columns: Sequence[str],
    group_col: str = "group",
) -> DataFrame:
    """Explode each row into one row per matching ``breakdown``, with its group key as a struct.

    Only dimensions and filters in ``columns`` apply, so the two sides of a join can be grouped
    independently. Aggregate the result immediately, before any shuffle.
    """
    dimensions = grouped_columns(breakdowns, columns)

    def build_group_struct(breakdown: Breakdown) -> Column:
        values = [
            F.when(F.lit(d in breakdown.dimensions), F.col(d)).alias(d)
            for d in dimensions
        ]
        label = F.when(breakdown.condition(columns), breakdown.name)
        return F.struct(label.alias("breakdown"), F.struct(*values).alias(group_col))

    exploded = df.select("*", F.inline(F.array(*map(build_group_struct, breakdowns))))
    return exploded.filter(F.col("breakdown").isNotNull())


REGULATION_VIEW = MetricView(
    dimensions=("publication_date", "regulation_type", "agency_name", "primary_topic"),
    metrics={
        "total_regulations": "sum(regulation_count)",
        "unique_agencies": "count(DISTINCT agency_name)",
    },
    key=GOLD_KEY,
)
EXPOSURE_VIEW = MetricView(
    dimensions=(
        "regulatory_category",
        "primary_exchange_code",
        "sec_industry_group",
        "company_name",
        "primary_ticker",
        "company_id",
        "regulation_title",
        "publication_date",
        "document_number",
    ),
    metrics={
        "company_count": "count(DISTINCT company_id)",
        "regulation_count": "count(DISTINCT document_number)",
    },
    key=("document_number", "company_id"),
)
FILING_VIEW = MetricView(
    dimensions=(
        "regulatory_category",
        "form_type",
        "fiscal_year",
        "filing_company",
        "primary_ticker",
        "cik",
        "regulation_title",
        "regulation_date",
        "document_number",
        "filed_date",
    ),
    metrics={"filing_count": "count(*)", "company_count": "count(DISTINCT cik)"},
    key=("document_number", "cik", "filed_date"),
)
