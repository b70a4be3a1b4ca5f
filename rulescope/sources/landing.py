"""Ways into the append-only landing table: payload files, single documents and sample data."""

import uuid
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from rulescope.functions.payloads import (
    is_single_document,
    is_json,
    result_count,
    extract_results_json,
)
from rulescope.operators.joins import union_by_name, get_partition_count
from rulescope.sources.folders import list_folder
from rulescope.storage.scratch import materialize
from rulescope.storage.tables import LANDING, QUARANTINE
from rulescope.storage.warehouse import Warehouse
from rulescope.taxonomy import DOCUMENT_TYPES

# A bundle holds many payloads, each followed by the ASCII record separator, which valid JSON never
# contains. Bundles can be split over tasks and spare the file system millions of small files.
BUNDLE_EXTENSION = ".bundle"
BUNDLE_SEPARATOR = "\x1e"

SAMPLE_SIZE = 10


class Load(NamedTuple):
    """The rows that one load added to the landing table and to the quarantine."""

    landed: DataFrame
    quarantined: DataFrame

    def receipts(self) -> DataFrame:
        """Each payload's time, source, ``payload_sha256``, ``status`` and ``result_count``."""
        count = result_count("raw_json")
        payloads = union_by_name(
            self.landed.withColumns({"status": F.lit("landed"), "result_count": count}),
            self.quarantined.withColumn("status", F.lit("quarantined")),
        )
        digest = F.sha2("raw_json", 256).alias("payload_sha256")
        return payloads.select(
            "_ingested_at", "_source_file", digest, "status", "result_count"
        )


def generate_load_id(kind: str) -> str:
    """A name that no earlier load has."""
    return f"{kind}-{uuid.uuid4().hex}"


def load_time(fixed: datetime | None = None) -> Column:
    """The ``_ingested_at`` of a load: the time given, or now in UTC whatever the session's zone."""
    if fixed is not None:
        return F.lit(fixed.isoformat()).cast("timestamp_ntz").alias("_ingested_at")
    return F.convert_timezone(None, F.lit("UTC"), F.localtimestamp()).alias(
        "_ingested_at"
    )


def land(warehouse: Warehouse, arrivals: DataFrame, load: str) -> Load:
    """Append the arrivals that are valid JSON to the landing table, and the rest to the quarantine.

    Payloads are kept exactly as they came. Landing again under the same ``load`` name adds nothing.
    """
    checked = materialize(arrivals.withColumn("is_valid", is_json("raw_json")))
    return Load(
        warehouse.append(LANDING, checked.filter("is_valid"), load),
        warehouse.append(QUARANTINE, checked.filter(~F.col("is_valid")), load),
    )


def land_folder(warehouse: Warehouse, folder: str, now: datetime | None = None) -> Load:
    """Land a folder of responses as a new load, stamped with their file names and the time."""
    return land(
        warehouse,
        read_payload_files(warehouse.spark, folder, now),
        generate_load_id("files"),
    )


def read_payload_files(
    spark: SparkSession, folder: str, now: datetime | None = None
) -> DataFrame:
    """A folder of UTF-8 responses as landing rows: one per file, or per record of a bundle."""
    payloads = union_by_name(
        read_empty_payloads(spark, folder),
        read_payload_texts(spark.read, folder, bundles=False).coalesce(
            get_partition_count(spark)
        ),
        read_payload_texts(spark.read, folder, bundles=True),
    )
    return payloads.select("*", load_time(now))


def read_empty_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """The responses without bytes, which Spark's readers skip but which must be accounted for."""
    name = F.col("file_name")
    is_response = ~name.rlike(r"\A[._]") & ~name.endswith(BUNDLE_EXTENSION)
    empty = list_folder(spark, folder).filter(is_response & (F.col("size_bytes") == 0))
    return empty.select(F.lit("").alias("raw_json"), name.alias("_source_file"))


def read_payload_texts(
    reader: DataFrameReader | DataStreamReader, folder: str, bundles: bool
) -> DataFrame:
    """The ``raw_json`` and ``_source_file`` of a folder's bundles, or else of its other files."""
    layout = {"lineSep": BUNDLE_SEPARATOR} if bundles else {"wholetext": True}
    encoded_name = F.col("_metadata.file_name")
    name = F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))
    chosen = encoded_name.endswith(BUNDLE_EXTENSION) == bundles
    texts = reader.text(folder, **layout).filter(chosen)
    return texts.select(F.col("value").alias("raw_json"), name.alias("_source_file"))


def wrap_as_page(document_json: Column, origin: Column) -> Column:
    """A page whose results hold one document, noting where that came from."""
    return F.format_string('{"origin":"%s","results":[%s]}', origin, document_json)


def split_documents(landing: DataFrame) -> DataFrame:
    """One landing row per document, as a page that bronze can read.

    Objects in a page's results have origin 'page'. A payload that is itself a document, which
    bronze would miss, has origin 'bare'. Repeats are kept, and so are the landing time and source.
    """
    is_bare = F.col("is_bare")
    elements = F.when(is_bare, F.array("raw_json")).otherwise(
        extract_results_json("raw_json")
    )
    page = wrap_as_page(F.col("document"), F.when(is_bare, "bare").otherwise("page"))
    return (
        landing.withColumn("is_bare", is_single_document("raw_json"))
        .withColumn("document", F.explode(elements))
        .filter(is_bare | F.col("document").startswith("{"))
        .select(page.alias("raw_json"), "_ingested_at", "_source_file")
    )


def generate_sample_pages(
    spark: SparkSession, today: date, count: int = SAMPLE_SIZE
) -> DataFrame:
    """Landing rows of generated documents, one per day going back, to try out a new deployment."""
    index = F.col("id").cast("int")
    # The fixed values of a sample document.
    document = F.struct(
        F.format_string("2026-SAMPLE-%d", index).alias("document_number"),
        F.format_string("Sample Regulation %d", index).alias("title"),
        F.lit(list(DOCUMENT_TYPES))[index % len(DOCUMENT_TYPES)].alias("type"),
        F.lit("A generated document that checks the way from landing to bronze.").alias(
            "abstract"
        ),
        F.date_sub(F.lit(today), index).alias("publication_date"),
        F.array(F.struct(F.lit("Sample Agency").alias("name"))).alias("agencies"),
        F.lit("https://example.org/documents/sample").alias("html_url"),
    )
    return spark.range(count).select(
        wrap_as_page(F.to_json(document), F.lit("sample")).alias("raw_json"),
        load_time(),
        F.lit(None).cast("string").alias("_source_file"),
    )
