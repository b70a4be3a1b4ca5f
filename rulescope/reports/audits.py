"""Data quality audits: ingestion statistics, column profiles and duplicate key checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulescope.functions.dates import parse_iso_date
from rulescope.functions.expressions import first_match, zero_if_null
from rulescope.functions.payloads import is_single_document, is_json
from rulescope.operators.bronze import extract_page_documents
from rulescope.operators.documents import VERSION_ORDER
from rulescope.operators.exposure import CATEGORY, expand_by_document
from rulescope.operators.filings import Market, join_filings_in_window
from rulescope.operators.joins import union_by_name
from rulescope.storage.scratch import create_local_dataframe


def find_duplicate_keys(
    df: DataFrame, key_columns: Sequence[str], **distinct_counts: str
) -> DataFrame:
    """Return the keys that occur more than once, with their ``row_count``.

    Each ``name=column`` keyword argument adds the distinct count of ``column`` as ``name``.
    """
    count_exprs = [
        F.count_distinct(column).alias(name) for name, column in distinct_counts.items()
    ]
    key_counts = df.groupBy(*key_columns).agg(
        F.count("*").alias("row_count"), *count_exprs
    )
    return key_counts.filter(F.col("row_count") > 1)


def find_duplicate_exposure(documents: DataFrame, members: DataFrame) -> DataFrame:
    """Find duplicate (document, company) exposure pairs, which come from repeated memberships."""
    duplicates = find_duplicate_keys(
        members, [CATEGORY, "company_id"], group_count="sec_industry_group"
    )
    return expand_by_document(documents, duplicates).drop(CATEGORY)


def find_duplicate_filings(documents: DataFrame, market: Market) -> DataFrame:
    """Find duplicate (document, filer, filing date) keys in the related filings."""
    duplicates = (
        market.daily_filings("cik", "form_type")
        .groupBy(CATEGORY, "cik", "filed_date")
        .agg(F.sum("filing_rows").alias("row_count"), F.count("*").alias("form_count"))
        .filter(F.col("row_count") > 1)
    )
    document_dates = documents.select("document_number", CATEGORY, "publication_date")
    return join_filings_in_window(document_dates, duplicates, market.window).drop(
        CATEGORY, "publication_date"
    )


def profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Compute the row count, null count and exact distinct count for each column."""
    string_df = df.select(*[F.col(column).cast("string") for column in df.columns])
    unpivoted = string_df.unpivot([], df.columns, "column_name", "value")
    # A placeholder row with a null count keeps each column in the result when the table is empty.
    placeholders = create_local_dataframe(
        df.sparkSession, "column_name string", [(c,) for c in df.columns]
    )
    return (
        union_by_name(unpivoted.groupBy("column_name", "value").count(), placeholders)
        .groupBy(F.lit(table_name).alias("table_name"), "column_name")
        .agg(
            zero_if_null(F.sum("count")).alias("row_count"),
            zero_if_null(F.sum(F.when(F.isnull("value"), F.col("count")))).alias(
                "null_count"
            ),
            F.count("value").alias("distinct_count"),
        )
    )


def landing_quality(landing: DataFrame) -> DataFrame:
    """Count payloads, documents, and missing numbers and dates by ingestion date and payload kind."""
    elements = F.col("elements")
    payload_kind = first_match(
        [
            (F.array_size(elements) > 0, "page"),
            (F.array_size(elements) == 0, "empty_page"),
            (~is_json("raw_json"), "unreadable"),
            (is_single_document("raw_json"), "bare_document"),
        ],
        "other",
    )
    arrays_by_metric = {
        "document_count": elements,
        "missing_numbers": F.filter(elements, lambda e: e["document_number"].isNull()),
        "missing_dates": F.filter(
            elements, lambda e: parse_iso_date(e["publication_date"]).isNull()
        ),
    }
    return (
        landing.withColumn("elements", extract_page_documents("raw_json"))
        .groupBy(
            F.col("_ingested_at").cast("date").alias("landed_on"),
            payload_kind.alias("payload_kind"),
        )
        .agg(
            F.count("*").alias("payload_count"),
            *[
                zero_if_null(F.sum(F.array_size(c))).alias(name)
                for name, c in arrays_by_metric.items()
            ],
        )
    )


def landing_history(bronze: DataFrame) -> DataFrame:
    """Return each document's ingestion count, version count and publication-to-ingestion delay."""
    content_columns = (
        "title",
        "abstract",
        "regulation_type",
        "publication_date",
        "html_url",
        "pdf_url",
    )
    versions = (
        bronze.filter(F.col("document_number").isNotNull())
        .groupBy("document_number", *content_columns)
        .agg(
            F.count("*").alias("landings"),
            F.min("_ingested_at").alias("first_landed"),
            F.max("_ingested_at").alias("_ingested_at"),
        )
    )
    # Sort keys after publication_date cannot change the current version's date, so omit them.
    sort_keys = VERSION_ORDER[: VERSION_ORDER.index("publication_date") + 1]
    current_publication_date = F.max(F.struct(*sort_keys))["publication_date"]
    return versions.groupBy("document_number").agg(
        F.sum("landings").alias("landing_count"),
        F.count("*").alias("version_count"),
        F.min("first_landed").alias("first_ingested_at"),
        F.max("_ingested_at").alias("last_ingested_at"),
        F.datediff(F.min("first_landed").cast("date"), current_publication_date).alias(
            "delay_days"
        ),
    )
