"""Grouping and partitioning helpers that avoid skew by bounding each task's share of the rows."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from rulescope.operators.joins import join_large, get_partition_count


def compute_num_groups(spark: SparkSession, total_size: int, target_size: int) -> int:
    """Return a number of groups that keeps the average group within ``target_size``.

    The result is a multiple of the partition count, so that tasks are evenly loaded.
    """
    num_partitions = get_partition_count(spark)
    return num_partitions * max(1, math.ceil(total_size / target_size / num_partitions))


def hash_bucket(num_buckets: Column | int, *columns: Column | str) -> Column:
    """Hash the columns to a bucket in ``[0, num_buckets)``, deterministically across retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_buckets)).cast("int")


def hash_fraction(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in ``[0, 1)``."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2.0**53


def group_round_robin(rows: DataFrame, group_col: str) -> GroupedData:
    """Group by a column of consecutive integers, assigning groups to partitions round-robin."""
    num_partitions = get_partition_count(rows.sparkSession)
    assigned_df = rows.withColumn(
        "task", (F.col(group_col) % num_partitions).cast("int")
    )
    return assigned_df.repartitionById(num_partitions, "task").groupBy(
        group_col, "task"
    )


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    **aggregates: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add group-level aggregates, such as ``first=(F.min, "doc_id")``, to each row.

    Unlike a plain window, this never shuffles a whole group to one task: rows are salted by
    ``spread_by``, and only one partial aggregate per salt is merged. Each function must therefore
    be able to merge its own partial results, as min, max and sum can. Keys must not be null.
    """
    salted_df = rows.withColumn(
        "_salt", hash_bucket(get_partition_count(rows.sparkSession), spread_by)
    )
    partial_df = salted_df.groupBy(*keys, "_salt").agg(
        *[
            agg_func(column).alias(name)
            for name, (agg_func, column) in aggregates.items()
        ]
    )
    window = Window.partitionBy(*keys)
    merged_df = partial_df.withColumns(
        {
            name: agg_func(name).over(window)
            for name, (agg_func, _) in aggregates.items()
        }
    )
    return join_large(salted_df, merged_df, [*keys, "_salt"]).drop("_salt")
