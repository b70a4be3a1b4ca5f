"""A streaming source that passes new data to a job one micro-batch at a time.

No job here uses a watermark or Spark's state store: documents must be processed however late they
arrive, so the state would grow as large as the tables. The stored tables serve as the state.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from rulescope.operators.joins import spread_scan, union_by_name
from rulescope.sources.inputs import Inputs
from rulescope.sources.landing import load_time, read_payload_texts
from rulescope.storage import files
from rulescope.storage.tables import Table, TableError
from rulescope.storage.warehouse import Warehouse

Step = Callable[[DataFrame], DataFrame]

# Maximum number of files per micro-batch when processing a backlog.
FILES_PER_BATCH = 10_000


@dataclass(frozen=True)
class Batch:
    """A micro-batch. If interrupted, Spark replays it with the same rows and batch ID."""

    rows: DataFrame
    number: int
    checkpoint: str

    @property
    def is_first(self) -> bool:
        """Whether this is the first batch. New streams read all input, superseding stored data."""
        return self.number == 0

    def lost_table(self, table: Table) -> TableError:
        """Build the error for a table that no longer contains the output of earlier batches."""
        return TableError(
            f"Table {table.name} was replaced, or not kept from this stream's start. "
            f"To rebuild it, retire {self.checkpoint} and the checkpoints of streams that read it."
        )


@dataclass(frozen=True)
class Feed:
    """A streaming DataFrame with its per-batch transformations and trigger interval.

    With ``every`` set to an interval such as '1 hour', a job runs until it is stopped. Otherwise it
    processes the data that has arrived since its last run and terminates.
    """

    stream: DataFrame
    every: str | None = None
    steps: tuple[Step, ...] = ()

    @classmethod
    def of_input(cls, inputs: Inputs, table: Table, every: str | None = None) -> "Feed":
        """Validate an input table's schema, then stream the files added to it."""
        path = inputs.checked_path(table)
        if files.is_file(inputs.spark, path):
            # The file source accepts a directory or a glob, but not the path of a single file.
            path = files.join(inputs.folder, f"{{{table.name}}}.parquet")
        reader = _file_reader(inputs.spark).schema(table.ddl)
        return cls(reader.parquet(path, recursiveFileLookup=table.nested), every).map(
            spread_scan
        )

    @classmethod
    def of_stored(
        cls, warehouse: Warehouse, table: Table, every: str | None = None
    ) -> "Feed":
        """Stream the loads that another job appends to a warehouse table."""
        reader = _file_reader(warehouse.spark).schema(table.ddl)
        stream = reader.parquet(warehouse.path(table), recursiveFileLookup=True)
        return cls(stream, every).map(spread_scan)

    @classmethod
    def of_responses(
        cls, spark: SparkSession, folder: str, every: str | None = None
    ) -> "Feed":
        """Stream landing rows from the non-empty response files and bundles added to a folder."""
        streams = [
            read_payload_texts(_file_reader(spark), folder, bundles)
            for bundles in (False, True)
        ]
        return cls(union_by_name(*streams), every).map(
            lambda df: df.select("*", load_time())
        )

    def map(self, step: Step) -> "Feed":
        """Return a feed with ``step`` appended. It gets batch DataFrames, so any operator works."""
        return replace(self, steps=(*self.steps, step))

    def start(
        self,
        warehouse: Warehouse,
        job_name: str,
        process_batch: Callable[[Batch], None],
    ) -> StreamingQuery:
        """Start or resume the named job. Its checkpoint is stored alongside its output tables."""
        checkpoint = files.join(warehouse.root, "checkpoints", job_name)

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            for step in self.steps:
                batch_df = step(batch_df)
            process_batch(Batch(batch_df, batch_id, checkpoint))

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = self.stream.writeStream.foreachBatch(on_batch).trigger(**trigger)
        return writer.option("checkpointLocation", checkpoint).start()


def _file_reader(spark: SparkSession) -> DataStreamReader:
    # By default, Spark ignores files more than a week older than the newest one.
    return spark.readStream.options(
        maxFilesPerTrigger=FILES_PER_BATCH, maxFileAge="36500d"
    )
