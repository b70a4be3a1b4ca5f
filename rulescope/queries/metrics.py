"""Queries that count regulations, exposed companies and related filings."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from rulescope.enrichment.rules import with_entities
from rulescope.operators.documents import get_current_versions
from rulescope.operators.rollup import count_groups
from rulescope.plans.lineage import Lineage
from rulescope.reports import sketches, timing, trends
from rulescope.reports.market_metrics import summarize_exposure, summarize_filings
from rulescope.reports.views import REGULATION_VIEW, Breakdown
from rulescope.storage import tables
from rulescope.storage.warehouse import Warehouse

REGULATION_BREAKDOWNS = tuple(
    Breakdown(",".join(dimensions) or "total", dimensions)
    for size in range(len(REGULATION_VIEW.dimensions) + 1)
    for dimensions in combinations(REGULATION_VIEW.dimensions, size)
)
EXPOSURE_BREAKDOWNS = (
    Breakdown("total"),
    Breakdown("category", ["regulatory_category"]),
    Breakdown("market", ["primary_exchange_code", "sec_industry_group"]),
    Breakdown("company", ["company_name", "primary_ticker"]),
    Breakdown("regulation", ["regulation_title", "publication_date"]),
)
FILING_BREAKDOWNS = (
    Breakdown("total"),
    Breakdown("form", ["regulatory_category", "form_type", "fiscal_year"]),
    Breakdown("company", ["filing_company", "primary_ticker"]),
    Breakdown("regulation", ["regulation_title", "regulation_date"]),
    Breakdown("daily_8k", ["filed_date"], only={"form_type": "8-K"}),
)


def regulation_metrics(
    spark: SparkSession,
    folder: str,
    breakdowns: Sequence[Breakdown] = REGULATION_BREAKDOWNS,
    metrics: Sequence[str] = (),
) -> DataFrame:
    """Count regulations and agencies by every combination of date, type, agency and topic."""
    gold = count_groups(Lineage(spark, folder).silver)
    return REGULATION_VIEW.summarize(gold, breakdowns, metrics)


def regulation_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Count regulations per week, month, quarter and year, by topic and by agency."""
    return trends.compute_trends(count_groups(Lineage(spark, folder).silver))


def compare_agencies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each agency's document counts and main topic, including joint documents others lead."""
    lineage = Lineage(spark, folder)
    current_versions = get_current_versions(lineage.bronze, "agencies_json")
    return trends.agency_profiles(lineage.enricher(current_versions))


def exposure_metrics(
    spark: SparkSession,
    folder: str,
    breakdowns: Sequence[Breakdown] = EXPOSURE_BREAKDOWNS,
    metrics: Sequence[str] = (),
) -> DataFrame:
    """Count distinct exposed companies and regulations by category, market, company and regulation."""
    lineage = Lineage(spark, folder)
    return summarize_exposure(lineage.documents, lineage.members, breakdowns, metrics)


def filing_metrics(
    spark: SparkSession,
    folder: str,
    breakdowns: Sequence[Breakdown] = FILING_BREAKDOWNS,
    metrics: Sequence[str] = (),
) -> DataFrame:
    """Count related filings and distinct filers by form, company, regulation and filing date."""
    lineage = Lineage(spark, folder)
    return summarize_filings(lineage.documents, lineage.market, breakdowns, metrics)


def approx_exposure_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct companies and regulations per period from stored monthly sketches."""
    lineage = Lineage(spark, folder)
    monthly_sketches = sketches.sketch_exposure(lineage.documents, lineage.members)
    stored_sketches = Warehouse.scratch(spark).replace(
        tables.EXPOSURE_SKETCHES, monthly_sketches
    )
    return sketches.estimate_exposure(stored_sketches)


def approx_filing_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the signed lag in days from publication to related filing, by category and form."""
    lineage = Lineage(spark, folder)
    return timing.filing_lags(lineage.documents, lineage.market)


def filings_before_after(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize exposed companies' filings before, on and after each regulation's publication."""
    lineage = Lineage(spark, folder)
    return timing.filings_around_publication(lineage.documents, lineage.market)


def compliance_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Build a monthly calendar of the regulatory deadlines affecting each listed company."""
    lineage = Lineage(spark, folder)
    return timing.deadline_calendar(with_entities(lineage.documents), lineage.members)
