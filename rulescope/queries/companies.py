"""Queries that link regulations to industries, listed companies and their filings."""

from pyspark.sql import DataFrame, SparkSession

from rulescope.operators import exposure, filings, industries
from rulescope.operators.company_changes import (
    apply_industry_changes,
    apply_ticker_changes,
)
from rulescope.operators.impact import format_tickers_for_export, with_market_impact
from rulescope.plans.build import refresh_companies
from rulescope.plans.lineage import Lineage
from rulescope.reports import audits
from rulescope.sources.inputs import Inputs
from rulescope.storage import tables
from rulescope.storage.scratch import materialize
from rulescope.storage.warehouse import Warehouse


def industry_reference(spark: SparkSession, folder: str) -> DataFrame:
    """Build the industry table: each regulated group with its category and company count."""
    return Warehouse.scratch(spark).replace(
        tables.INDUSTRIES, Lineage(spark, folder).industries
    )


def industry_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return all companies in regulated industries, including unlisted and unknown companies."""
    inputs = Inputs(spark, folder)
    characteristics = inputs.read(tables.COMPANY_CHARACTERISTICS)
    return industries.get_all_members(
        characteristics, inputs.read(tables.COMPANY_INDEX)
    )


def regulation_industries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the industry groups affected by each regulation, with their company counts."""
    lineage = Lineage(spark, folder)
    return exposure.link_industries(lineage.documents, lineage.industries)


def company_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Build the exposure table: each regulation joined to the listed companies in its category."""
    lineage = Lineage(spark, folder)
    # Materialize the documents because range partitioning reads them twice.
    columns = ("document_number", "title", exposure.CATEGORY, "publication_date")
    links = exposure.link_companies(
        materialize(lineage.documents.select(*columns)), lineage.members
    )
    return Warehouse.scratch(spark).replace(tables.EXPOSURE, links)


def filer_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Join filings to companies on the padded filer number, with nulls for unmatched filings."""
    inputs = Inputs(spark, folder)
    return filings.match_filers(
        inputs.read(tables.REPORT_INDEX), inputs.read(tables.COMPANY_INDEX)
    )


def related_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Build the related filings table: exposed companies' filings within three months of a rule."""
    lineage = Lineage(spark, folder)
    links = filings.link_filings(lineage.documents, lineage.market)
    return Warehouse.scratch(spark).replace(tables.RELATED_FILINGS, links)


def gold_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Build the enriched table: each document's company count, filing count and first tickers."""
    lineage = Lineage(spark, folder)
    enriched = with_market_impact(lineage.documents, lineage.market)
    return format_tickers_for_export(
        Warehouse.scratch(spark).replace(tables.ENRICHED, enriched)
    )


def refresh_company_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the company changes, rebuild the company tables and return each document's impact."""
    lineage = Lineage(spark, folder)
    warehouse = Warehouse.scratch(spark)
    source_data = lineage.inputs.company_data()
    changes = lineage.inputs.read(tables.COMPANY_CHANGES)
    warehouse.replace(tables.DOCUMENTS, lineage.documents)
    return format_tickers_for_export(
        refresh_companies(warehouse, source_data, changes)
    ).select(
        "document_number",
        "regulatory_category",
        "affected_company_count",
        "related_filing_count",
        "top_affected_tickers",
    )


def exposure_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the regulation-company links added or removed by the company changes."""
    lineage = Lineage(spark, folder)
    changes = lineage.inputs.read(tables.COMPANY_CHANGES)
    updated_members = industries.get_listed_members(
        apply_industry_changes(
            lineage.inputs.read(tables.COMPANY_CHARACTERISTICS), changes
        ),
        apply_ticker_changes(lineage.inputs.read(tables.COMPANY_INDEX), changes),
    )
    return exposure.diff_exposure(lineage.documents, lineage.members, updated_members)


def exposure_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate (document, company) keys in the exposure table."""
    lineage = Lineage(spark, folder)
    return audits.find_duplicate_exposure(lineage.documents, lineage.members)


def filing_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate (document, filer, filing date) keys in the related filings table."""
    lineage = Lineage(spark, folder)
    return audits.find_duplicate_filings(lineage.documents, lineage.market)
