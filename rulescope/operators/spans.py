"""Daily totals over date ranges, computed without a range join."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class Span(NamedTuple):
    """An inclusive date range from ``first`` to ``last`` with a positive daily ``weight``."""

    first: Column
    last: Column
    weight: Column


def totals_by_day(
    df: DataFrame, keys: Sequence[str], date_col: str, spans: Mapping[str, Span]
) -> DataFrame:
    """Sum the weights of the active spans per key and day, with one column per span name.

    Each span emits a positive delta on its first day and a negative delta the day after its last,
    so a running sum gives the totals. The cost is linear in the size of ``df``, and the window has
    at most one row per key and day. Days with no active span, empty spans and null dates are
    excluded.
    """

    def build_delta(name: str, span: Span, event_date: Column, sign: int) -> Column:
        weight = span.weight.cast("bigint")
        changes = [
            (weight * (sign if other == name else 0)).alias(other) for other in spans
        ]
        return F.struct(
            F.when(span.first <= span.last, event_date).alias("_day"), *changes
        )

    deltas = [build_delta(name, span, span.first, 1) for name, span in spans.items()]
    deltas += [
        build_delta(name, span, F.date_add(span.last, 1), -1)
        for name, span in spans.items()
    ]
    daily_deltas = (
        df.select(*keys, F.inline(F.array(*deltas)))
        .filter(F.col("_day").isNotNull())
        .groupBy(*keys, "_day")
        .agg(*[F.sum(name).alias(name) for name in spans])
    )
    window = Window.partitionBy(*keys).orderBy("_day")
    running_totals = daily_deltas.select(
        *keys,
        "_day",
        F.date_sub(F.lead("_day").over(window), 1).alias("_until"),
        *[F.sum(name).over(window).alias(name) for name in spans],
    )
    active = running_totals.filter(sum(F.col(name) for name in spans) > 0)
    return active.select(
        *keys, F.explode(F.sequence("_day", "_until")).alias(date_col), *spans
    )
