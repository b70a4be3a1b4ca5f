"""Queries that expose individual build steps, for debugging unexpected or missing rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulescope.operators import bronze, exposure, filings, industries
from rulescope.operators.impact import format_tickers_for_export
from rulescope.plans.lineage import Lineage
from rulescope.sources.inputs import Inputs
from rulescope.storage import tables


def flatten_results(spark: SparkSession, folder: str) -> DataFrame:
    """Explode ingested pages into one JSON row per result, including fields that bronze drops."""
    return bronze.flatten_results(Lineage(spark, folder).landing)


def primary_agency(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lead agency and total agency count for each bronze row."""
    agency_count = F.zeroifnull(
        F.array_size(bronze.extract_agency_names("agencies_json"))
    )
    return Lineage(spark, folder).bronze.select(
        "document_number",
        "_ingested_at",
        "agency_name",
        agency_count.alias("agency_count"),
    )


def industry_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the company characteristics that specify an industry group."""
    return industries.select_industry_memberships(
        Inputs(spark, folder).read(tables.COMPANY_CHARACTERISTICS)
    )


def industry_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return each industry group's company count and category ('Other' if no rule matches)."""
    groups = industry_rows(spark, folder).groupBy("sec_industry_group")
    return groups.agg(F.count_distinct("company_id").alias("company_count")).withColumn(
        "regulatory_category", industries.categorize_industry("sec_industry_group")
    )


def listed_only(spark: SparkSession, folder: str) -> DataFrame:
    """Return the memberships eligible for exposure: listed companies in regulated industries."""
    return Lineage(spark, folder).members


def form_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the filings whose form type is eligible for matching to a regulation."""
    return filings.filter_forms(Inputs(spark, folder).read(tables.REPORT_INDEX))


def company_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct listed companies affected by each regulation."""
    with_counts = Lineage(spark, folder).documents_with_companies
    return with_counts.select("document_number", "affected_company_count")


def ticker_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 10 tickers affected by each regulation."""
    lineage = Lineage(spark, folder)
    with_tickers = exposure.with_first_tickers(lineage.documents, lineage.members)
    return format_tickers_for_export(with_tickers).select(
        "document_number", "top_affected_tickers"
    )


def filing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the related filing rows for each regulation."""
    lineage = Lineage(spark, folder)
    with_counts = filings.with_filing_counts(lineage.documents, lineage.market)
    return with_counts.select("document_number", "related_filing_count")
