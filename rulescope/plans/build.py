"""Build all warehouse tables from the landing table and the company data.

Each table is written and then read back by its downstream steps, so the model is only called for
silver. Every write overwrites its table, so an interrupted job can safely be rerun.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulescope.enrichment.rules import RuleEnricher
from rulescope.operators.bronze import parse_documents
from rulescope.operators.company_changes import (
    apply_industry_changes,
    apply_ticker_changes,
)
from rulescope.operators.documents import (
    Enricher,
    get_current_documents,
    enrich_documents,
)
from rulescope.operators.exposure import link_companies
from rulescope.operators.filings import Market, link_filings
from rulescope.operators.impact import with_market_impact
from rulescope.operators.industries import (
    count_companies,
    select_industry_memberships,
    get_listed_members,
)
from rulescope.operators.joins import spread_scan, union_by_name
from rulescope.operators.rollup import roll_up
from rulescope.search.index import SearchIndex
from rulescope.sources.inputs import CompanyData, Inputs
from rulescope.storage import tables
from rulescope.storage.warehouse import Warehouse

DOCUMENT_TABLES = (
    tables.BRONZE,
    tables.SILVER,
    tables.GOLD,
    tables.DOCUMENTS,
    tables.SEARCH_POSTINGS,
)
COMPANY_TABLES = (
    tables.INDUSTRIES,
    tables.EXPOSURE,
    tables.RELATED_FILINGS,
    tables.ENRICHED,
)


def build_all(
    inputs: Inputs,
    warehouse: Warehouse,
    enricher: Enricher | None = None,
    strict_dates: bool = False,
) -> DataFrame:
    """Build all tables and return their row counts. Nothing is written if an input is invalid.

    Company data is optional as a whole; without it only the document tables and the index are
    built. Vectors are also optional, and topic terms are only required by the default ``enricher``.
    """
    landing = spread_scan(inputs.read(tables.LANDING))
    enricher = enricher or RuleEnricher(inputs.read(tables.TOPIC_TERMS))
    vectors = inputs.read_optional(tables.ABSTRACT_VECTORS)
    company_data = inputs.company_data() if inputs.has_company_data() else None

    silver = build_layers(warehouse, landing, enricher, strict_dates)
    documents = warehouse.replace(tables.DOCUMENTS, get_current_documents(silver))
    SearchIndex.write(warehouse, documents, vectors)
    if company_data is None:
        return count_rows(warehouse, *DOCUMENT_TABLES)
    build_company_tables(warehouse, documents, company_data)
    return count_rows(warehouse, *DOCUMENT_TABLES, *COMPANY_TABLES)


def build_layers(
    warehouse: Warehouse,
    landing: DataFrame,
    enricher: Enricher,
    strict_dates: bool = False,
) -> DataFrame:
    """Write the bronze, silver and gold tables, and return silver."""
    bronze = warehouse.replace(tables.BRONZE, parse_documents(landing, strict_dates))
    silver = warehouse.replace(tables.SILVER, enrich_documents(bronze, enricher))
    warehouse.replace(tables.GOLD, roll_up(silver))
    return silver


def build_company_tables(
    warehouse: Warehouse, documents: DataFrame, company_data: CompanyData
) -> DataFrame:
    """Write the industry, exposure, filings and enriched tables, and return the enriched table.

    Listed members and their filings are also written, for reports that use the join inputs directly.
    """
    warehouse.replace(
        tables.INDUSTRIES,
        count_companies(select_industry_memberships(company_data.characteristics)),
    )
    members = get_listed_members(company_data.characteristics, company_data.companies)
    members = warehouse.replace(tables.LISTED_MEMBERS, members)
    warehouse.replace(tables.EXPOSURE, link_companies(documents, members))
    warehouse.replace(
        tables.LISTED_REPORTS, Market(members, company_data.reports).listed_reports()
    )
    market = Market.read(warehouse)
    warehouse.replace(tables.RELATED_FILINGS, link_filings(documents, market))
    return warehouse.replace(tables.ENRICHED, with_market_impact(documents, market))


def refresh_companies(
    warehouse: Warehouse, source_data: CompanyData, changes: DataFrame | None
) -> DataFrame:
    """Run the daily refresh: write the updated company data and rebuild downstream tables.

    The full change log is always replayed on the source tables, rather than applied incrementally
    to the previous snapshot. This prevents a late-arriving older change from overwriting a newer
    one and makes an interrupted refresh safe to rerun.
    """
    documents = warehouse.read(tables.DOCUMENTS)
    if changes is None:
        changes = warehouse.empty(tables.COMPANY_CHANGES)
    companies = apply_ticker_changes(source_data.companies, changes)
    characteristics = apply_industry_changes(source_data.characteristics, changes)
    updated_data = CompanyData(
        warehouse.replace(tables.CURRENT_COMPANIES, companies),
        warehouse.replace(tables.CURRENT_CHARACTERISTICS, characteristics),
        source_data.reports,
    )
    return build_company_tables(warehouse, documents, updated_data)


def count_rows(warehouse: Warehouse, *stored_tables: tables.Table) -> DataFrame:
    """Read each table from the warehouse and return its ``row_count``."""
    counts = [
        warehouse.read(table).agg(
            F.lit(table.name).alias("table_name"),
            F.expr(table.row_count).alias("row_count"),
        )
        for table in stored_tables
    ]
    return union_by_name(*counts)
