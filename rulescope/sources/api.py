"""Ingest the publisher's paginated document listing into the landing table."""

import json
import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import urlencode

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulescope.functions.payloads import result_count
from rulescope.operators.bronze import parse_documents
from rulescope.operators.joins import repartition_by_hash, join_large
from rulescope.sources.fetching import Fetcher, FetchError, fetch_body
from rulescope.sources.landing import load_time, generate_load_id
from rulescope.storage.scratch import materialize, materialize_with_metrics
from rulescope.storage.tables import LANDING
from rulescope.storage.warehouse import Warehouse
from rulescope.taxonomy import DOCUMENT_TYPES

PAGE_SIZE = 100
# Pages committed per load, which bounds the work lost if a crawl is interrupted.
PAGES_PER_LOAD = 50_000


@dataclass(frozen=True)
class Listing:
    """A paginated API listing of the given document types, newest first. Pages are 1-based."""

    endpoint: str
    document_types: Sequence[str] = DOCUMENT_TYPES
    page_size: int = PAGE_SIZE

    @property
    def url_prefix(self) -> str:
        """The page URL without the trailing page number."""
        # The API's query parameters.
        query = {
            "per_page": self.page_size,
            "order": "newest",
            "conditions[type][]": self.document_types,
        }
        return f"{self.endpoint}?{urlencode(query, doseq=True)}&page="

    def page_count(self, fetcher: Fetcher) -> int:
        """Fetch the first page to determine the total number of pages."""
        first_page = json.loads(fetch_body(fetcher, f"{self.url_prefix}1"))
        return first_page.get("total_pages") or math.ceil(
            first_page["count"] / self.page_size
        )


def fetch_listing(
    warehouse: Warehouse,
    listing: Listing,
    fetcher: Fetcher,
    crawl_name: str,
    pages_per_load: int = PAGES_PER_LOAD,
) -> DataFrame:
    """Ingest each page of the listing once and return the landing rows for this crawl.

    ``crawl_name`` identifies one pass over the listing, for example by date. Rerunning a crawl
    fetches only its missing pages. Failed pages do not block the others; a ``FetchError`` is
    raised at the end if any failed.
    """
    if not re.fullmatch(r"[A-Za-z0-9-]+", crawl_name):
        raise ValueError(
            f"A crawl name takes only letters, digits and hyphens: {crawl_name!r}"
        )
    spark = warehouse.spark
    load_prefix = f"crawl.{crawl_name}."
    ingested_urls = materialize(
        warehouse.read_loads(LANDING, load_prefix).select("_source_file")
    )
    page_count = listing.page_count(fetcher)
    failures = 0
    for start in range(1, page_count + 1, pages_per_load):
        page_numbers = spark.range(start, min(start + pages_per_load, page_count + 1))
        urls = page_numbers.select(
            F.concat(F.lit(listing.url_prefix), "id").alias("_source_file")
        )
        pages, metrics = materialize_with_metrics(
            _fetch(
                join_large(urls, ingested_urls, ["_source_file"], "left_anti"), fetcher
            ),
            asked=F.count("*"),
            good=F.count_if("is_page"),
        )
        if metrics["good"]:
            warehouse.append(
                LANDING,
                pages.filter("is_page"),
                generate_load_id(f"{load_prefix}{start}"),
            )
        failures += metrics["asked"] - metrics["good"]
    if failures:
        raise FetchError(
            f"{failures} of {page_count} pages failed; run crawl {crawl_name} again"
        )
    return warehouse.read_loads(LANDING, load_prefix)


def extract_listing_documents(pages: DataFrame) -> DataFrame:
    """Extract documents from a crawl's landing rows, with 1-based ``page`` and ``position``."""
    return parse_documents(pages, keep=["_source_file", "element_index"]).select(
        "document_number",
        F.substring_index("_source_file", "=", -1).cast("bigint").alias("page"),
        (F.col("element_index") + 1).alias("position"),
        "title",
        F.col("regulation_type").alias("document_type"),
        "publication_date",
    )


def _fetch(urls: DataFrame, fetcher: Fetcher) -> DataFrame:
    """Fetch URLs into landing rows with an ``is_page`` flag. Failed fetches have a null payload."""

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for url in (
            url for batch in batches for url in batch["_source_file"].to_pylist()
        ):
            try:
                body = fetch_body(fetcher, url).decode()
            except (FetchError, OSError, UnicodeDecodeError):
                body = None
            yield pa.record_batch(
                {"raw_json": pa.array([body], "string"), "_source_file": [url]}
            )

    pages = repartition_by_hash(urls).mapInArrow(
        fetch_partition, "raw_json string, _source_file string"
    )
    is_page = F.isnotnull(result_count("raw_json"))
    return pages.select("*", load_time(), is_page.alias("is_page"))
