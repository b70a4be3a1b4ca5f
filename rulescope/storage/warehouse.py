"""A warehouse backed by a directory of plain Parquet tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from rulescope.storage import files
from rulescope.storage.scratch import create_local_dataframe, scratch_folder
from rulescope.storage.tables import Table, TableError

_SUCCESS_MARKER = "_SUCCESS"
_LOAD = "load"


def table_path(folder: str, table: Table) -> str:
    """Return a table's path. Inputs use the same convention, so outputs can be reused as inputs."""
    return files.join(folder, f"{table.name}.parquet")


def create_writer(table: Table, df: DataFrame) -> DataFrameWriter:
    """Create an overwrite-mode writer with the table's columns, partitioning and sort order."""
    partition_columns = {
        name: F.expr(expression) for name, expression in table.partition_by.items()
    }
    output = df.select(*table.columns).withColumns(partition_columns)
    if table.sort_by:
        output = output.sortWithinPartitions(*partition_columns, *table.sort_by)
    return (
        output.write.mode("overwrite")
        .partitionBy(*partition_columns)
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )


@dataclass(frozen=True)
class Warehouse:
    """Reads and writes declared tables under ``root``. All writes are idempotent."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse under the shared checkpoint directory."""
        return cls(spark, scratch_folder(spark, "warehouse"))

    def path(self, table: Table) -> str:
        """Return the table's directory."""
        return table_path(self.root, table)

    def has(self, table: Table) -> bool:
        """Return whether the table has been fully written."""
        return files.exists(self.spark, files.join(self.path(table), _SUCCESS_MARKER))

    def scan(self, table: Table) -> DataFrame:
        """Read the table including its partition columns, to allow partition pruning."""
        if not self.has(table):
            raise TableError(
                f"Table {table.name} is missing or unfinished at {self.path(table)}"
            )
        reader = self.spark.read.schema(table.ddl)
        return reader.parquet(self.path(table), recursiveFileLookup=table.nested)

    def read(self, table: Table) -> DataFrame:
        """Read the table with exactly its declared columns."""
        return self.scan(table).select(*table.columns)

    def empty(self, table: Table) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return create_local_dataframe(self.spark, table.ddl, [])

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and read it back."""
        create_writer(table, df).parquet(self.path(table))
        return self.read(table)

    def replace_with(self, table: Table, rows: Sequence[tuple]) -> DataFrame:
        """Like ``replace``, for a few local rows such as a model's parameters."""
        return self.replace(table, create_local_dataframe(self.spark, table.ddl, rows))

    def append(self, table: Table, df: DataFrame, load_id: str) -> DataFrame:
        """Append ``df`` under ``load_id`` unless it is already committed, and read the load back.

        Each load has its own directory, so existing rows are never modified. It is staged under a
        hidden name and renamed when complete, so readers and streams never see a partial load.
        """
        load_path = self._load_path(table, load_id)
        if not files.exists(self.spark, load_path):
            staging_path = files.join(self.path(table), f".unfinished-{load_id}")
            create_writer(table, df).parquet(staging_path)
            files.rename(self.spark, staging_path, load_path)
        elif not files.exists(self.spark, files.join(load_path, _SUCCESS_MARKER)):
            # Directory renames are not atomic on object stores and may have been interrupted.
            create_writer(table, df).parquet(load_path)
        files.touch(self.spark, files.join(self.path(table), _SUCCESS_MARKER))
        return (
            self.spark.read.schema(table.ddl).parquet(load_path).select(*table.columns)
        )

    def has_load(self, table: Table, load_id: str) -> bool:
        """Return whether the load has been committed."""
        marker_path = files.join(self._load_path(table, load_id), _SUCCESS_MARKER)
        return self.has(table) and files.exists(self.spark, marker_path)

    def read_loads(self, table: Table, prefix: str) -> DataFrame:
        """Read loads whose ID starts with ``prefix``. The result is empty before the first load."""
        if not self.has(table):
            return self.empty(table)
        matches_prefix = F.col("_metadata.file_path").contains(f"/{_LOAD}={prefix}")
        return self.scan(table).filter(matches_prefix).select(*table.columns)

    def _load_path(self, table: Table, load_id: str) -> str:
        return files.join(self.path(table), f"{_LOAD}={load_id}")
