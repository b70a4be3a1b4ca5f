"""Parse raw landing pages into typed bronze rows, one per document element."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulescope.functions.dates import parse_iso_date
from rulescope.functions.payloads import (
    extract_array_elements,
    get_field_text,
    extract_result_fields,
    extract_results_json,
)

# Document fields that are extracted as strings for bronze.
_TEXT_FIELDS = (
    "document_number",
    "title",
    "abstract",
    "type",
    "publication_date",
    "html_url",
    "pdf_url",
)


def flatten_results(landing: DataFrame) -> DataFrame:
    """Explode each page's results into one JSON row per element. Other payloads yield no rows."""
    elements = F.posexplode(extract_results_json("raw_json")).alias(
        "element_index", "element_json"
    )
    return landing.select("_source_file", "_ingested_at", elements)


def extract_page_documents(raw_json: Column | str) -> Column:
    """Extract the bronze fields from each element of a page; return null for other payloads."""
    return extract_result_fields(raw_json, _TEXT_FIELDS, "agencies")


def parse_documents(
    landing: DataFrame, strict_dates: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse a landing table or stream into bronze rows, without deduplicating or trimming.

    A publication date that is not a valid yyyy-mm-dd date becomes null and the row is kept. With
    ``strict_dates`` it fails the job instead; a missing date is null in both modes. ``keep`` lists
    extra columns to pass through: any landing column, or ``element_index``.
    """
    elements = F.posexplode(extract_page_documents("raw_json")).alias(
        "element_index", "element"
    )
    return landing.select("*", elements).select(
        "element.document_number",
        "element.title",
        "element.abstract",
        F.col("element.type").alias("regulation_type"),
        _parse_publication_date(F.col("element"), strict_dates).alias(
            "publication_date"
        ),
        F.col("element.agencies").alias("agencies_json"),
        "element.html_url",
        "element.pdf_url",
        "_ingested_at",
        *keep,
    )


def with_lead_agency(bronze: DataFrame) -> DataFrame:
    """Add ``agency_name`` from the first agency, with no fallback to later agencies."""
    return bronze.withColumn(
        "agency_name", F.get_json_object("agencies_json", "$[0].name")
    )


def extract_agency_names(agencies_json: Column | str) -> Column:
    """Extract a document's distinct agency names; return null if the JSON is not an array."""
    names = F.transform(
        extract_array_elements(agencies_json),
        lambda agency: get_field_text(agency, "name"),
    )
    return F.array_distinct(F.array_compact(names))


def _parse_publication_date(element: Column, strict: bool) -> Column:
    raw_date = element["publication_date"]
    if not strict:
        return parse_iso_date(raw_date)
    error_message = F.format_string(
        "Unreadable publication_date '%s' in document %s",
        raw_date,
        element["document_number"],
    )
    return F.coalesce(
        parse_iso_date(raw_date),
        F.when(raw_date.isNotNull(), F.raise_error(error_message)),
    )
