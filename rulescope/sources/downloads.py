"""Daily download of files missing from the document store."""

import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulescope.functions.expressions import first_match
from rulescope.operators.joins import repartition_by_hash, join_large, union_by_name
from rulescope.sources.document_store import FILE_EXTENSION, FolderStore
from rulescope.sources.fetching import Fetcher, fetch_body
from rulescope.storage import files
from rulescope.storage.scratch import materialize
from rulescope.storage.tables import DOWNLOAD_STATUS, FILE_DIGESTS, Table
from rulescope.storage.warehouse import Warehouse

# A document number must match this pattern to be used as a file name.
_SAFE_NAME = r"\A[A-Za-z0-9-]+\z"
_OUTCOME = Table("download_outcomes", {**DOWNLOAD_STATUS.types, **FILE_DIGESTS.types})
_OUTCOME_SCHEMA = pa.schema(
    {
        name: pa.int64() if dtype == "bigint" else pa.string()
        for name, dtype in _OUTCOME.types.items()
    }
)


def sync_files(
    warehouse: Warehouse, store: FolderStore, documents: DataFrame, fetcher: Fetcher
) -> DataFrame:
    """Download missing files for current documents, then write and return each document's status.

    The status is 'present', 'no_url', 'bad_name', 'downloaded' or 'failed'. A failure is recorded
    with its ``error`` and does not stop other downloads. A rerun reports earlier downloads as
    'present' and does not read files whose size and modification time are unchanged.
    """
    files.make_folder(store.spark, store.folder)
    status = first_match(
        [
            (F.isnotnull("size_bytes"), "present"),
            (F.coalesce("pdf_url", F.lit("")) == "", "no_url"),
            (~F.col("document_number").rlike(_SAFE_NAME), "bad_name"),
        ],
        None,
    )
    # Materialize statuses before downloading so that retried tasks see the store's original state.
    urls = documents.select("document_number", "pdf_url")
    digests = store.digests(warehouse)
    joined = join_large(urls, digests, ["document_number"], "left")
    planned = materialize(joined.withColumn("status", status))
    missing = repartition_by_hash(
        planned.filter(F.isnull("status")).select("document_number", "pdf_url")
    )
    download = partial(_download, store.location, fetcher)
    results = materialize(missing.mapInArrow(download, _OUTCOME.ddl))
    warehouse.replace(
        FILE_DIGESTS, union_by_name(digests, results.filter(F.isnotnull("file_name")))
    )
    return warehouse.replace(
        DOWNLOAD_STATUS, union_by_name(results, planned.filter(F.isnotnull("status")))
    )


def _download(
    location: str, fetcher: Fetcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folder = files.TaskFolder(location)

    def read_or_download(file_name: str, url: str) -> bytes:
        # An earlier attempt of this task may have stored the file before its executor was lost.
        if folder.size(file_name):
            return folder.read(file_name)
        content = fetch_body(fetcher, url)
        folder.write(file_name, content)
        return content

    def download_document(document_number: str, pdf_url: str) -> dict:
        file_name = document_number + FILE_EXTENSION
        try:
            content = read_or_download(file_name, pdf_url)
        except Exception as error:
            return {
                "document_number": document_number,
                "status": "failed",
                "error": str(error),
            }
        return {
            "document_number": document_number,
            "status": "downloaded",
            "file_name": file_name,
            "size_bytes": len(content),
            "modified_ns": folder.describe(file_name).mtime_ns,
            "content_sha256": hashlib.sha256(content).hexdigest(),
        }

    for batch in batches:
        results = [download_document(**row) for row in batch.to_pylist()]
        yield pa.RecordBatch.from_pylist(results, _OUTCOME_SCHEMA)
