"""Intermediate results checkpointed to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from rulescope.storage import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_WORD_BYTES = 8
_ROW_OVERHEAD_BYTES = 32


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not (current_dir or "").startswith(files.qualified(spark, configured_dir)):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rulescope-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return files.join(shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def create_local_dataframe(
    spark: SparkSession, ddl: str, rows: Sequence[tuple]
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so that reads need no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(table, schema).coalesce(1)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to avoid recomputing a result that is read more than once."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint ``rows`` and compute the named aggregate metrics in the same pass."""
    observation = Observation()
    checkpointed = materialize(
        rows.observe(observation, *[c.alias(name) for name, c in metrics.items()])
    )
    return checkpointed, observation.get


def materialize_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and estimate their in-memory size in bytes."""
    row_bytes = F.lit(_ROW_OVERHEAD_BYTES + _WORD_BYTES * len(rows.columns)).cast(
        "bigint"
    )
    for field in rows.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += F.zeroifnull(F.octet_length(field.name))
        elif not isinstance(field.dataType, AtomicType):
            row_bytes += F.zeroifnull(F.octet_length(F.col(field.name).cast("string")))
    checkpointed, metrics = materialize_with_metrics(rows, size=F.sum(row_bytes))
    return checkpointed, metrics["size"] or 0
