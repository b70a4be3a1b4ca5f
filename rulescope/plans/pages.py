"""DataFrames for each dashboard page, keyed by section and read from a populated warehouse.

Document numbers and tickers are only compared as literals, so they can safely come from a URL.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulescope.operators.exposure import CATEGORY
from rulescope.operators.filings import Market
from rulescope.reports import company_pages, overview, regulation_pages
from rulescope.storage.tables import ENRICHED
from rulescope.storage.warehouse import Warehouse

Page = dict[str, DataFrame]


def overview_page(
    warehouse: Warehouse, filters: overview.Setting = overview.UNFILTERED
) -> Page:
    """Return the summary metrics, charts and high-impact list for the given filters."""
    enriched = warehouse.read(ENRICHED)
    return {
        "filter_choices": overview.filter_choices(enriched).orderBy(
            "facet", "position"
        ),
        "figures": overview.figures_for(enriched, filters),
        "by_category": overview.chart_for(enriched, filters, CATEGORY),
        "by_type": overview.chart_for(enriched, filters, "document_type"),
        "exposure_by_category": overview.exposure_chart(enriched),
        "high_impact": overview.highest_impact(enriched, filters),
    }


def regulation_page(warehouse: Warehouse, document_number: str) -> Page:
    """Return a regulation's record, companies and filings. All are empty for an unknown number."""
    record = warehouse.read(ENRICHED).filter(
        F.col("document_number") == document_number
    )
    market = Market.read(warehouse)
    return {
        "record": record,
        "companies": regulation_pages.get_first_companies(
            record, market.members
        ).orderBy("position"),
        "filings": regulation_pages.get_latest_filings(record, market).orderBy(
            "position"
        ),
    }


def explorer_page(warehouse: Warehouse) -> Page:
    """Return the directory for the company picker and the most exposed companies."""
    documents = warehouse.read(ENRICHED)
    members = Market.read(warehouse).members
    return {
        "directory": company_pages.build_company_directory(documents, members),
        "most_exposed": company_pages.most_exposed(documents, members),
    }


def company_page(warehouse: Warehouse, ticker_or_label: str) -> Page:
    """Return the metrics, regulations and filings for a ticker symbol or its picker label."""
    ticker = company_pages.split_label(F.lit(ticker_or_label))["primary_ticker"]
    documents = warehouse.read(ENRICHED)
    market = Market.read(warehouse)
    market = replace(
        market, members=market.members.filter(F.col("primary_ticker") == ticker)
    )
    regulations = company_pages.regulations_by_ticker(documents, market.members)
    return {
        "figures": company_pages.compute_ticker_metrics(documents, market),
        "regulations": regulations.orderBy("position"),
        "filings": company_pages.filings_by_ticker(documents, market).orderBy(
            "position"
        ),
    }
