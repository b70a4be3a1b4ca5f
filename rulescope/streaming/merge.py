"""Merge a micro-batch into a plain Parquet table by rewriting only the affected partitions."""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulescope.storage import files
from rulescope.storage.tables import Table
from rulescope.storage.warehouse import Warehouse, create_writer
from rulescope.streaming.feed import Batch

PARTITION_COLUMN = "slice"

PUBLICATION_MONTH = (
    "coalesce(year(publication_date) * 100 + month(publication_date), 0)"
)

ROWS_PER_PARTITION = 20_000
MAX_PARTITIONS = 16_384

_SERIAL_DIGITS = 5
_STREAM_OWNER_MARKER = "_KEPT_BY_STREAM"


def build_range_partition_expr(rows_per_document: int, documents: int = 0) -> str:
    """Build an expression that maps each range of consecutive document numbers to one partition.

    Documents are numbered sequentially, so a day's new documents affect only a few partitions,
    whereas hashing the full number would affect them all. A range holds about
    ``ROWS_PER_PARTITION`` rows, or more if the ``documents`` count would otherwise need more than
    ``MAX_PARTITIONS`` partitions.
    """
    range_size = max(
        ROWS_PER_PARTITION // rows_per_document, documents // MAX_PARTITIONS, 1
    )
    prefix_expr = f"left(document_number, length(document_number) - {_SERIAL_DIGITS})"
    serial_expr = f"try_cast(right(document_number, {_SERIAL_DIGITS}) AS int)"
    return (
        f"pmod(hash({prefix_expr}, {serial_expr} div {range_size}), {MAX_PARTITIONS})"
    )


def with_partitioning(table: Table, partition_expr: str, **extra_types: str) -> Table:
    """Return the table partitioned for streaming, by an integer that never changes for a key."""
    return replace(
        table,
        types={**table.types, **extra_types},
        partition_by={PARTITION_COLUMN: partition_expr},
    )


def get_affected_partitions(
    table: Table, changes_df: DataFrame, batch: Batch
) -> list[int] | None:
    """Return the partitions for the keys in ``changes_df``, or None (all) for the first batch."""
    if batch.is_first:
        return None
    partitions_df = changes_df.select(
        F.expr(table.partition_by[PARTITION_COLUMN])
    ).distinct()
    return [partition for (partition,) in partitions_df.collect()]


def read_partitions(
    warehouse: Warehouse, table: Table, slices: Sequence[int] | None
) -> DataFrame:
    """Read the partitions listed in ``slices``, or the whole table if it is None."""
    df = warehouse.scan(table)
    # An empty table has no partition directories to infer the partition column from.
    if slices is not None and PARTITION_COLUMN in df.columns:
        df = df.filter(F.col(PARTITION_COLUMN).isin(list(slices)))
    return df.select(*table.columns)


def merge(
    warehouse: Warehouse,
    table: Table,
    batch: Batch,
    slices: Sequence[int] | None,
    merge_fn: Callable[[DataFrame], DataFrame],
    clustered: bool = False,
) -> None:
    """Rewrite the given partitions by applying ``merge_fn`` to their rows, exactly once per batch.

    The new rows are staged under the checkpoint and marked as complete before they are copied to
    the table. A replayed batch finds the marker and only repeats the copy, so it neither applies
    its changes twice nor reads a table left partially written by an interruption.

    Set ``clustered`` if each task's rows already fall into few partitions. This avoids a shuffle
    in the first and largest batch.
    """
    if slices is None:
        initial_df = merge_fn(warehouse.empty(table))
        warehouse.replace(
            table,
            initial_df if clustered else _repartition_for_write(table, initial_df),
        )
        files.touch(
            warehouse.spark, files.join(warehouse.path(table), _STREAM_OWNER_MARKER)
        )
        return
    if not is_stream_managed(warehouse, table):
        raise batch.lost_table(table)

    def compute_merged() -> DataFrame:
        return _repartition_for_write(
            table, merge_fn(read_partitions(warehouse, table, slices))
        )

    if slices:
        _publish(
            materialize_once_per_batch(warehouse, table, batch, compute_merged),
            warehouse,
            table,
            slices,
        )


def is_stream_managed(warehouse: Warehouse, table: Table) -> bool:
    """Return whether a stream created this table and nothing else has replaced it since."""
    return files.exists(
        warehouse.spark, files.join(warehouse.path(table), _STREAM_OWNER_MARKER)
    )


def materialize_once_per_batch(
    warehouse: Warehouse, table: Table, batch: Batch, compute: Callable[[], DataFrame]
) -> Warehouse:
    """Stage ``compute()`` under the checkpoint once per batch and return the staging warehouse."""
    staging = Warehouse(warehouse.spark, files.join(batch.checkpoint, "pending"))
    marker_path = files.join(staging.path(table), f"_BATCH_{batch.number}")
    if not files.exists(warehouse.spark, marker_path):
        staging.replace(table, compute())
        files.touch(warehouse.spark, marker_path)
    return staging


def _repartition_for_write(table: Table, rows: DataFrame) -> DataFrame:
    """Rebalance by partition, splitting large ones, so not every task writes to every partition."""
    return rows.withColumn(
        PARTITION_COLUMN, F.expr(table.partition_by[PARTITION_COLUMN])
    ).hint("rebalance", PARTITION_COLUMN)


def _publish(
    staging: Warehouse, warehouse: Warehouse, table: Table, slices: Sequence[int]
) -> None:
    writer = create_writer(table, staging.read(table)).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(warehouse.path(table))
    # Dynamic partition overwrite skips partitions with no remaining rows, so clear them explicitly.
    for partition_dir in (f"{PARTITION_COLUMN}={partition}" for partition in slices):
        target_path = files.join(warehouse.path(table), partition_dir)
        was_rewritten = files.exists(
            warehouse.spark, files.join(staging.path(table), partition_dir)
        )
        if not was_rewritten and files.exists(warehouse.spark, target_path):
            warehouse.empty(table).drop(PARTITION_COLUMN).write.mode(
                "overwrite"
            ).parquet(target_path)
