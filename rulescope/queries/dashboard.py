"""Dashboard queries, each computed for all pages and filter settings at once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rulescope.operators.impact import format_tickers_for_export, with_market_impact
from rulescope.plans.lineage import Lineage
from rulescope.reports import company_pages, overview, regulation_pages
from rulescope.reports.overview import UNFILTERED, Setting
from rulescope.storage import tables

SAVED_SETTINGS = (
    Setting(min_companies=50),
    Setting("Financial Services", "Rule"),
    Setting("Healthcare"),
    Setting(type_filter="Proposed Rule", min_companies=100),
)


def high_impact_regulations(
    spark: SparkSession, folder: str, setting: Setting = UNFILTERED
) -> DataFrame:
    """Return the top 20 regulations by affected listed companies, with related filing counts."""
    return overview.highest_impact(
        Lineage(spark, folder).documents_with_counts, setting
    )


def regulation_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return all regulations with their impact counts, numbered newest first for pagination."""
    return overview.paged_list(Lineage(spark, folder).documents_with_counts)


def filtered_regulations(
    spark: SparkSession, folder: str, settings: Sequence[Setting] = SAVED_SETTINGS
) -> DataFrame:
    """Return the regulations matching each setting of the category, type and company filters."""
    return overview.passing_documents(
        Lineage(spark, folder).documents_with_companies, settings
    )


def overview_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the four overview KPIs for every filter setting."""
    return overview.headline_figures(Lineage(spark, folder).documents_with_counts)


def count_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Count regulations by category for every filter setting."""
    return overview.category_chart(Lineage(spark, folder).documents_with_companies)


def count_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Count regulations by document type for every filter setting, highest count first."""
    return overview.type_chart(Lineage(spark, folder).documents_with_companies)


def category_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the regulation count and total company exposure for each category."""
    return overview.exposure_chart(Lineage(spark, folder).documents_with_companies)


def facet_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the available values for the category and document type filters."""
    return overview.filter_choices(Lineage(spark, folder).documents)


def regulation_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full record of each regulation that a user requested by document number."""
    lineage = Lineage(spark, folder)
    questions = lineage.inputs.read(tables.USER_QUESTIONS)
    requests = questions.withColumnRenamed("doc_number", "document_number")
    documents = regulation_pages.look_up_documents(lineage.documents, requests)
    return format_tickers_for_export(with_market_impact(documents, lineage.market))


def affected_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 100 affected companies by name for each regulation."""
    lineage = Lineage(spark, folder)
    return regulation_pages.get_first_companies(lineage.documents, lineage.members)


def regulation_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 50 latest related filings for each regulation."""
    lineage = Lineage(spark, folder)
    return regulation_pages.get_latest_filings(lineage.documents, lineage.market)


def company_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 1,000 exposed companies by name, with their company picker labels."""
    lineage = Lineage(spark, folder)
    return company_pages.build_company_directory(lineage.documents, lineage.members)


def company_regulations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the regulations affecting each ticker, numbered newest first."""
    lineage = Lineage(spark, folder)
    return company_pages.regulations_by_ticker(lineage.documents, lineage.members)


def company_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 50 latest (filing, related regulation) pairs for each ticker."""
    lineage = Lineage(spark, folder)
    return company_pages.filings_by_ticker(lineage.documents, lineage.market)


def company_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the company page KPIs for each ticker."""
    lineage = Lineage(spark, folder)
    return company_pages.compute_ticker_metrics(lineage.documents, lineage.market)


def top_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 15 companies exposed to the most regulations."""
    lineage = Lineage(spark, folder)
    return company_pages.most_exposed(lineage.documents, lineage.members)
