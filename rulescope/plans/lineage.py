"""Tables derived lazily from the inputs, for jobs that need one result without a warehouse."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rulescope.enrichment.rules import RuleEnricher
from rulescope.operators.bronze import parse_documents, with_lead_agency
from rulescope.operators.documents import (
    Enricher,
    to_document_schema,
    get_current_versions,
    enrich_documents,
)
from rulescope.operators.exposure import with_company_counts
from rulescope.operators.filings import Market, with_filing_counts
from rulescope.operators.industries import (
    count_companies,
    select_industry_memberships,
    get_listed_members,
)
from rulescope.operators.joins import spread_scan
from rulescope.sources.document_store import TableStore
from rulescope.sources.inputs import Inputs
from rulescope.storage import tables
from rulescope.storage.scratch import materialize


class Lineage:
    """Derives each table on first access, so a job reads only the inputs it needs."""

    def __init__(self, spark: SparkSession, folder: str):
        self.inputs = Inputs(spark, folder)

    @cached_property
    def landing(self) -> DataFrame:
        """The raw API responses from the landing table."""
        return spread_scan(self.inputs.read(tables.LANDING))

    @cached_property
    def enricher(self) -> Enricher:
        """The offline rule-based enricher, built from the input topic terms."""
        return RuleEnricher(self.inputs.read(tables.TOPIC_TERMS))

    @cached_property
    def bronze(self) -> DataFrame:
        """One typed row per document element in the landing table, with its lead agency."""
        return with_lead_agency(parse_documents(self.landing))

    @cached_property
    def silver(self) -> DataFrame:
        """All bronze rows after enrichment."""
        return enrich_documents(self.bronze, self.enricher)

    @cached_property
    def current(self) -> DataFrame:
        """The current bronze row for each document."""
        return get_current_versions(self.bronze)

    @cached_property
    def abstracts(self) -> DataFrame:
        """Each current document's number and abstract, checkpointed for multi-pass jobs."""
        return materialize(self.current.select("document_number", "abstract"))

    @cached_property
    def documents(self) -> DataFrame:
        """The document table, deduplicated first so that superseded versions are never enriched."""
        return to_document_schema(self.enricher(self.current)).select(
            *tables.DOCUMENTS.columns
        )

    @cached_property
    def industries(self) -> DataFrame:
        """Each regulated industry group with its category and company count."""
        return count_companies(
            select_industry_memberships(
                self.inputs.read(tables.COMPANY_CHARACTERISTICS)
            )
        )

    @cached_property
    def members(self) -> DataFrame:
        """The listed members of each category, checkpointed because most reports read them twice."""
        characteristics = self.inputs.read(tables.COMPANY_CHARACTERISTICS)
        return materialize(
            get_listed_members(characteristics, self.inputs.read(tables.COMPANY_INDEX))
        )

    @cached_property
    def market(self) -> Market:
        """The listed members together with the filing index."""
        return Market(self.members, self.inputs.read(tables.REPORT_INDEX))

    @cached_property
    def documents_with_companies(self) -> DataFrame:
        """Documents with company counts, for reports that do not need filings."""
        return with_company_counts(self.documents, self.members)

    @cached_property
    def documents_with_counts(self) -> DataFrame:
        """Documents with company counts and related filing counts."""
        return with_filing_counts(self.documents_with_companies, self.market)

    @cached_property
    def store(self) -> TableStore:
        """The document store for full-text files."""
        return TableStore(self.inputs.read(tables.REGULATION_FILES))
