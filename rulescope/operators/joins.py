"""Skew-aware join and repartitioning helpers."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulescope.storage.scratch import (
    materialize,
    materialize_with_size,
    materialize_with_metrics,
)

BROADCAST_LIMIT_SETTING = "spark.rulescope.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_SAMPLED_ROWS_PER_TASK = 1_000
# Key sets up to this size are pushed down to the Parquet scan as a filter.
_PUSHED_KEY_BYTES = 32 * 1024
# Maximum number of 64-bit words in the bitmap prefilter for key sets too large to broadcast.
_BITMAP_WORDS = 1 << 20


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a DataFrame that may be broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def get_partition_count(spark: SparkSession) -> int:
    """Return the shuffle partition count, with a minimum of one partition per core.

    Spark's default of 200 is ignored in local mode, where it would only produce small files.
    """
    sc = spark.sparkContext
    default_partitions = "1" if sc.master.startswith("local") else "200"
    shuffle_partitions = int(
        spark.conf.get("spark.sql.shuffle.partitions", default_partitions)
    )
    return max(shuffle_partitions, sc.defaultParallelism)


def spread_scan(scan: DataFrame) -> DataFrame:
    """Repartition a scan that has too few input files to use every core.

    Intended for rows that are expensive to process, such as whole pages or files. A large table
    already has more splits than cores and is returned unchanged, without a shuffle.
    """
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    if scan.rdd.getNumPartitions() <= num_cores and len(scan.inputFiles()) < num_cores:
        return scan.repartition(num_cores)
    return scan


def repartition_by_hash(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition evenly by a hash of ``columns`` (all columns by default).

    Intended for small rows that trigger expensive work, such as a download or a model call.
    Adaptive query execution (AQE) would otherwise coalesce them into a few partitions by byte size.
    """
    return df.repartition(
        get_partition_count(df.sparkSession), F.xxhash64(*(columns or df.columns))
    )


def sort_before_join(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort within partitions so that the output of a subsequent broadcast join is ordered.

    A partitioned write can then reuse that ordering instead of sorting the larger join output.
    """
    # Spark eliminates a sort below a join unless a nondeterministic filter sits between them.
    return df.sortWithinPartitions(*order_by).filter(F.spark_partition_id() >= 0)


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table that is usually, but not necessarily, much smaller.

    The lookup is materialized and measured. If it fits the broadcast limit, it is broadcast and
    ``df`` is not shuffled. Otherwise both sides are shuffled, with hot keys salted. ``how`` must be
    inner or any left join type.
    """
    lookup, size_bytes = materialize_with_size(lookup)
    if size_bytes <= get_broadcast_limit(df.sparkSession):
        return df.join(F.broadcast(lookup), list(on), how)
    return salted_join(df, lookup, on, how)


def join_large(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that both grow with data volume.

    Spark estimates the size of rows parsed from pages or files from their compressed source and may
    wrongly broadcast them. The merge hint prevents this; AQE still splits skewed partitions.
    """
    return left.join(right.hint("merge"), list(on), how)


def filter_by_keys(scan: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter a scan of large rows to those whose ``key`` is in ``keys_df``, minimizing shuffle.

    If the key set is too large to broadcast, the scan is prefiltered with a bounded-size bitmap, so
    only matching rows and a few false positives are shuffled.
    """
    keys, size_bytes = materialize_with_size(keys_df.select(key).dropna().distinct())
    broadcast_limit = get_broadcast_limit(scan.sparkSession)
    if size_bytes <= min(_PUSHED_KEY_BYTES, broadcast_limit):
        return scan.filter(F.col(key).isin([value for (value,) in keys.collect()]))
    if size_bytes <= broadcast_limit:
        return scan.join(F.broadcast(keys), key, "left_semi")
    word_index = F.pmod(F.xxhash64(key), F.lit(_BITMAP_WORDS))
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(F.hash(key), F.lit(64))
    )
    bitmap = keys.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    is_bit_set = (word_index == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) != 0)
    candidates = scan.join(F.broadcast(bitmap), is_bit_set, "left_semi")
    return join_large(candidates, keys, [key], "left_semi")


def salted_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run a shuffle join, salting keys that exceed one partition's share of ``df``.

    Only the lookup rows for those keys are replicated. AQE alone is not enough: it detects skew in
    the join input, so it misses keys with few input rows but high fan-out.
    """
    hot_keys = HotKeys.of(df, on)
    if hot_keys.salts is not None:
        # A checkpointed row ID distinguishes duplicate rows and is stable across task retries.
        df = materialize(df.withColumn("_row_id", F.monotonically_increasing_id()))
    return hot_keys.join(df, lookup, on, how, spread_by="_row_id").drop("_row_id")


@dataclass(frozen=True)
class HotKeys:
    """Join keys that exceed one partition's share of the rows, with a salt count for each.

    ``salts`` is None if there are no hot keys, and otherwise has at most about as many rows as
    there are partitions. Hot keys are estimated from a sample; sampling error affects partition
    balance but never the join result.
    """

    keys: list[str]
    salts: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, on: Sequence[str]) -> "HotKeys":
        """Detect the hot keys in ``df``, reading only the join key columns."""
        keys_df = df.select(*on)
        num_partitions = get_partition_count(df.sparkSession)
        row_count = keys_df.count()
        fraction = min(1.0, _SAMPLED_ROWS_PER_TASK * num_partitions / max(row_count, 1))
        num_salts = F.ceil(
            F.count("*") / (row_count * fraction / num_partitions + 1)
        ).alias("_salts")
        hot_keys = (
            keys_df.sample(fraction, 0).groupBy(*on).agg(num_salts).filter("_salts > 1")
        )
        salts, metrics = materialize_with_metrics(hot_keys, keys=F.count("*"))
        return cls(list(on), salts if metrics["keys"] else None)

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        on: Sequence[str],
        how: str,
        spread_by: str,
    ) -> DataFrame:
        """Run a shuffle join, salting hot keys with a hash of ``spread_by``.

        ``on`` must include ``self.keys`` and may include additional columns.
        """
        num_partitions = get_partition_count(df.sparkSession)
        join_keys = list(on)
        if self.salts is not None:
            hot_keys = F.broadcast(self.salts)
            num_salts = F.coalesce("_salts", F.lit(1))
            has_null_key = reduce(or_, [F.col(key).isNull() for key in self.keys])
            salt = F.pmod(
                F.xxhash64(spread_by),
                F.when(has_null_key, num_partitions).otherwise(num_salts),
            )
            df = (
                df.join(hot_keys, self.keys, "left")
                .withColumn("_salt", salt)
                .drop("_salts")
            )
            lookup = lookup.join(hot_keys, self.keys, "left").select(
                *lookup.columns,
                F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt"),
            )
            join_keys.append("_salt")
        # An explicit partition count prevents AQE from coalescing the partitions.
        sides = (side.repartition(num_partitions, *join_keys) for side in (df, lookup))
        return join_large(*sides, join_keys, how).drop("_salt")


def fan_out(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    ordered: bool = False,
    expand: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Run an inner ``join_lookup`` where each row of ``df`` matches many lookup rows.

    Partitions sized by input would each produce too much output, and key cardinality is too low to
    partition by key, so ``df`` is first repartitioned evenly. If ``ordered``, each partition is
    sorted by the join keys. A broadcast join preserves that order, which avoids sorting the result.

    ``expand`` explodes each row into one row per lookup key. It runs after repartitioning, so each
    row is shuffled once and its copies stay in the same partition.
    """
    repartitioned = (
        expand(repartition_by_hash(df)) if expand else repartition_by_hash(df)
    )
    return join_lookup(
        sort_before_join(repartitioned, *on) if ordered else repartitioned, lookup, on
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
