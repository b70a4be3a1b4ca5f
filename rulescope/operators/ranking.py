"""Top-k and row numbering without moving a whole table or group into a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulescope.functions.expressions import zero_if_null
from rulescope.storage.scratch import materialize

Order = Sequence[Column | str]

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def ascending(*columns: str) -> list[Column]:
    """Return ascending sort expressions with nulls last. Strings sort by code point."""
    return [F.asc_nulls_last(column) for column in columns]


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    limit: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit per partition before the shuffle, so skewed groups are truncated early.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= limit
    )


def first_per_group(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order_by, 1, "_place").drop("_place")


def top_overall(df: DataFrame, order_by: Order, limit: int) -> DataFrame:
    """Return the first ``limit`` rows overall, with a 1-based ``position`` as the first column."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(position.alias("position"), "*")


def number_rows(df: DataFrame, order_by: Order) -> DataFrame:
    """Add each row's 1-based ``position`` in a total order, without a single-partition sort."""
    sorted_df = _range_partition_and_sort(df, order_by)
    sizes = sorted_df.groupBy("_block").agg(
        F.count("*").alias("size"), F.min("_row").alias("first")
    )
    offsets = sizes.select(
        "_block", (_sum_preceding_partitions("size") - F.col("first")).alias("_offset")
    )
    position = F.col("_offset") + F.col("_row") + 1
    return _join_partition_offsets(sorted_df, offsets).select(
        *df.columns, position.alias("position")
    )


def count_preceding_rows(
    df: DataFrame, order_by: Order, conditions: Mapping[str, Column]
) -> DataFrame:
    """Add a column per named condition counting the matching preceding rows in a total order."""
    sorted_df = _range_partition_and_sort(df, order_by)
    counts = {name: F.count_if(condition) for name, condition in conditions.items()}
    totals = sorted_df.groupBy("_block").agg(
        *[count.alias(name) for name, count in counts.items()]
    )
    offset = F.struct(*[_sum_preceding_partitions(name).alias(name) for name in counts])
    window = Window.partitionBy("_block").orderBy("_row").rowsBetween(*_PRECEDING_ROWS)
    preceding_counts = {
        name: F.col("_offset")[name] + counts[name].over(window) for name in counts
    }
    with_offsets = _join_partition_offsets(
        sorted_df, totals.select("_block", offset.alias("_offset"))
    )
    return with_offsets.withColumns(preceding_counts).select(
        *df.columns, *preceding_counts
    )


def _range_partition_and_sort(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition and sort, then checkpoint so partition and row IDs are stable across reads."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_columns = {
        "_block": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(id_columns))


def _sum_preceding_partitions(partition_total: Column | str) -> Column:
    """Sum the totals of preceding partitions. The global window has only one row per partition."""
    return zero_if_null(
        F.sum(partition_total).over(
            Window.orderBy("_block").rowsBetween(*_PRECEDING_ROWS)
        )
    )


def _join_partition_offsets(df: DataFrame, offsets: DataFrame) -> DataFrame:
    """Broadcast join the offsets, which have only one row per shuffle partition."""
    return df.join(F.broadcast(offsets), "_block")
