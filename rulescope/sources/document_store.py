"""Document store for full-text files named ``<document_number>.pdf``.

A stored document is a non-empty file with exactly that extension. Document numbers are only ever
joined against the file names the store lists, which prevents path traversal.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulescope.operators.joins import (
    repartition_by_hash,
    join_large,
    filter_by_keys,
    spread_scan,
)
from rulescope.sources.folders import file_content, list_folder
from rulescope.storage import files
from rulescope.storage.scratch import materialize
from rulescope.storage.tables import FILE_DIGESTS, STORED_FILES
from rulescope.storage.warehouse import Warehouse

FILE_EXTENSION = ".pdf"


@dataclass(frozen=True)
class TableStore:
    """A table-backed store with one row of ``file_name`` and ``content`` per file."""

    table: DataFrame

    def scan(self) -> DataFrame:
        """Return the number, file name, size and content of every stored document."""
        return self._documents(spread_scan(self.table))

    def read(self, requested: DataFrame) -> DataFrame:
        """Return the ``content`` for each requested ``document_number`` that is in the store.

        The file name filter is applied at the scan, so only matching rows are repartitioned.
        """
        matched = self._documents(
            filter_by_keys(self.table, _file_names(requested), "file_name")
        )
        return repartition_by_hash(
            matched.select("document_number", "content"), "document_number"
        )

    @staticmethod
    def _documents(df: DataFrame) -> DataFrame:
        size = F.octet_length("content").cast("bigint").alias("size_bytes")
        return _filter_document_files(df.select("file_name", size, "content"))


@dataclass(frozen=True)
class FolderStore:
    """A folder-backed store that includes files Spark would treat as hidden."""

    spark: SparkSession
    folder: str

    @property
    def location(self) -> str:
        """The fully qualified folder path, for use in executor tasks."""
        return files.qualified(self.spark, self.folder)

    def scan(self) -> DataFrame:
        """Return every stored document. Files are opened only if ``content`` is used downstream."""
        return self._listed().withColumn(
            "content", file_content(self.location, "file_name")
        )

    def read(self, requested: DataFrame) -> DataFrame:
        """Return the ``content`` of the requested documents without opening any other file."""
        matched = filter_by_keys(self._listed(), _file_names(requested), "file_name")
        content = file_content(self.location, "file_name").alias("content")
        return repartition_by_hash(matched, "file_name").select(
            "document_number", content
        )

    def digests(self, warehouse: Warehouse) -> DataFrame:
        """Return a checkpointed DataFrame of every stored document with its SHA-256 digest.

        A file is read only if the warehouse has no digest for its name, size and modification time.
        """
        cached = (warehouse.read if warehouse.has(FILE_DIGESTS) else warehouse.empty)(
            FILE_DIGESTS
        )
        joined = join_large(self._listed(), cached, FILE_DIGESTS.columns[:-1], "left")
        changed_file_name = F.when(F.isnull("content_sha256"), F.col("file_name"))
        new_digest = F.sha2(file_content(self.location, changed_file_name), 256)
        digest = F.coalesce("content_sha256", new_digest)
        return materialize(
            repartition_by_hash(joined, "file_name").withColumn(
                "content_sha256", digest
            )
        )

    def _listed(self) -> DataFrame:
        return _filter_document_files(list_folder(self.spark, self.folder))


DocumentStore = TableStore | FolderStore


def write_listing(
    warehouse: Warehouse, store: FolderStore, bronze: DataFrame
) -> DataFrame:
    """Write and return the directory listing with digests, flagging documents found in bronze."""
    digests = store.digests(warehouse)
    warehouse.replace(FILE_DIGESTS, digests)
    ingested = (
        bronze.select("document_number").distinct().withColumn("is_known", F.lit(True))
    )
    listing = join_large(digests, ingested, ["document_number"], "left")
    return warehouse.replace(STORED_FILES, listing.fillna({"is_known": False}))


def _filter_document_files(all_files: DataFrame) -> DataFrame:
    name = F.col("file_name")
    document_number = F.left(name, F.length(name) - len(FILE_EXTENSION)).alias(
        "document_number"
    )
    is_document = name.endswith(FILE_EXTENSION) & (F.col("size_bytes") > 0)
    return all_files.filter(is_document).select(document_number, "*")


def _file_names(requested: DataFrame) -> DataFrame:
    return requested.select(
        F.concat("document_number", F.lit(FILE_EXTENSION)).alias("file_name")
    )
