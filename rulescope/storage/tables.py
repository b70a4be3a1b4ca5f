"""The name, schema and layout of every table that the library reads or writes."""

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True, eq=False)
class Table:
    """A Parquet table definition.

    Attributes:
        partition_by: Maps each partition column to the SQL expression that computes it.
        sort_by: Sort order within each file, which enables data skipping via Parquet statistics.
        nested: Whether to read files recursively, so load directories can sit beside input files.
        row_count: SQL aggregate that counts logical rows, which may span several physical rows.
    """

    name: str
    types: Mapping[str, str]
    partition_by: Mapping[str, str] = field(default_factory=dict)
    sort_by: tuple[str, ...] = ()
    nested: bool = False
    row_count: str = "count(*)"

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return list(self.types)

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"`{column}` {dtype}" for column, dtype in self.types.items())


class TableError(RuntimeError):
    """Raised when a table is missing, is incomplete or does not match its definition."""


def _strings(*columns: str) -> dict[str, str]:
    return dict.fromkeys(columns, "string")


_BY_YEAR = {"publication_year": "year(publication_date)"}
_BY_CATEGORY = {"regulatory_category": "regulatory_category"}

# Inputs

LANDING = Table(
    "raw_regulations",
    {"raw_json": "string", "_ingested_at": "timestamp_ntz", "_source_file": "string"},
    nested=True,
)
REGULATION_FILES = Table(
    "regulation_files",
    {"file_name": "string", "content": "binary", "last_modified": "timestamp_ntz"},
)
COMPANY_INDEX = Table(
    "company_index",
    _strings(
        "company_id", "company_name", "primary_ticker", "primary_exchange_code", "cik"
    ),
)
COMPANY_CHARACTERISTICS = Table(
    "company_characteristics", _strings("company_id", "relationship_type", "value")
)
REPORT_INDEX = Table(
    "sec_report_index",
    {
        **_strings("cik", "company_name", "form_type"),
        "filed_date": "date",
        "fiscal_year": "int",
        "fiscal_period": "string",
    },
)
COMPANY_CHANGES = Table(
    "company_changes",
    {
        "change_id": "bigint",
        "changed_at": "timestamp_ntz",
        **_strings("company_id", "change_type", "value"),
    },
)
USER_QUESTIONS = Table(
    "user_questions",
    {
        "question_id": "bigint",
        "asked_at": "timestamp_ntz",
        **_strings("doc_number", "question"),
    },
)
ANALYST_QUESTIONS = Table("analyst_questions", USER_QUESTIONS.types)
QUESTION_TERMS = Table("question_terms", _strings("term", "slot", "value"))
QUESTION_VECTORS = Table(
    "question_vectors", {"question_id": "bigint", "embedding": "array<float>"}
)
ABSTRACT_VECTORS = Table(
    "abstract_vectors", {"document_number": "string", "embedding": "array<float>"}
)
TOPIC_LABELS = Table("topic_labels", _strings("document_number", "topic"))
TOPIC_TERMS = Table("topic_terms", _strings("term", "topic"))
SEARCH_REQUESTS = Table(
    "search_requests",
    {
        "request_id": "bigint",
        "query_text": "string",
        "embedding": "array<float>",
        **_strings("agency_name", "regulation_type", "primary_topic"),
        "date_from": "date",
        "date_to": "date",
    },
)

COMPANY_INPUTS = (COMPANY_INDEX, COMPANY_CHARACTERISTICS, REPORT_INDEX)

# Landing and the document store

QUARANTINE = Table("quarantined_payloads", LANDING.types, nested=True)
STORED_FILES = Table(
    "stored_files",
    {
        **_strings("document_number", "file_name"),
        "size_bytes": "bigint",
        "content_sha256": "string",
        "is_known": "boolean",
    },
)
FILE_DIGESTS = Table(
    "file_digests",
    {
        "file_name": "string",
        "size_bytes": "bigint",
        "modified_ns": "bigint",
        "content_sha256": "string",
    },
)
DOWNLOAD_STATUS = Table(
    "download_status",
    {
        **_strings("document_number", "status"),
        "size_bytes": "bigint",
        **_strings("content_sha256", "error"),
    },
)

# Document layers

BRONZE = Table(
    "bronze_documents",
    {
        **_strings("document_number", "title", "abstract", "regulation_type"),
        "publication_date": "date",
        **_strings("agencies_json", "html_url", "pdf_url"),
        "_ingested_at": "timestamp_ntz",
    },
    partition_by=_BY_YEAR,
    sort_by=("publication_date",),
)
SILVER = Table(
    "silver_documents",
    {
        **BRONZE.types,
        **_strings(
            "agency_name", "entities_json", "summary", "industry", "affected_parties"
        ),
        "compliance_deadline": "date",
        "primary_topic": "string",
    },
    partition_by=_BY_YEAR,
    sort_by=("publication_date",),
)
GOLD = Table(
    "gold_rollup",
    {
        "publication_date": "date",
        **_strings("regulation_type", "primary_topic", "agency_name"),
        "part": "int",
        "regulation_count": "bigint",
        "regulations": (
            "array<struct<document_number:string,title:string,summary:string,pdf_url:string>>"
        ),
    },
    partition_by=_BY_YEAR,
    sort_by=("publication_date",),
    row_count=(
        "count(DISTINCT struct(publication_date, regulation_type, primary_topic, agency_name))"
    ),
)
DOCUMENTS = Table(
    "document_gold",
    {
        **_strings(
            "document_number", "title", "abstract", "document_type", "primary_agency"
        ),
        "publication_date": "date",
        **_strings(
            "primary_topic", "regulatory_category", "ai_summary", "html_url", "pdf_url"
        ),
    },
    partition_by=_BY_YEAR,
    sort_by=("document_number",),
)
MODEL_REPLIES = Table(
    "model_replies",
    {
        "document_number": "string",
        "_ingested_at": "timestamp_ntz",
        **_strings("reply", "error"),
    },
)

# Company data

CURRENT_COMPANIES = Table("current_company_index", COMPANY_INDEX.types)
CURRENT_CHARACTERISTICS = Table(
    "current_company_characteristics", COMPANY_CHARACTERISTICS.types
)
INDUSTRIES = Table(
    "industry_reference",
    {
        **_strings("regulatory_category", "sec_industry_group"),
        "company_count": "bigint",
    },
)
LISTED_MEMBERS = Table(
    "listed_members",
    {**_strings("regulatory_category", "sec_industry_group"), **COMPANY_INDEX.types},
)
LISTED_REPORTS = Table("listed_reports", REPORT_INDEX.types)
EXPOSURE = Table(
    "company_exposure",
    {
        **_strings("document_number", "regulation_title", "regulatory_category"),
        "publication_date": "date",
        **COMPANY_INDEX.types,
        "sec_industry_group": "string",
    },
    partition_by=_BY_CATEGORY,
)
RELATED_FILINGS = Table(
    "related_filings",
    {
        **_strings("document_number", "regulation_title", "regulatory_category"),
        "regulation_date": "date",
        **_strings("cik", "filing_company", "form_type"),
        "filed_date": "date",
        "fiscal_year": "int",
        **_strings("fiscal_period", "primary_ticker"),
    },
    partition_by=_BY_CATEGORY,
)
ENRICHED = Table(
    "gold_enriched",
    {
        **DOCUMENTS.types,
        "affected_company_count": "bigint",
        "related_filing_count": "bigint",
        "top_affected_tickers": "array<string>",
    },
    partition_by=_BY_YEAR,
    sort_by=("document_number",),
)

# Search

SEARCH_DOCUMENTS = Table(
    "search_documents",
    {
        **_strings("document_number", "title", "abstract", "summary"),
        **_strings("agency_name", "regulation_type", "primary_topic"),
        "publication_date": "date",
        "doc_length": "bigint",
        "embedding": "array<float>",
    },
)
SEARCH_POSTINGS = Table(
    "search_index",
    {
        **_strings("term", "document_number"),
        "term_count": "bigint",
        "doc_length": "bigint",
    },
    sort_by=("term",),
)
SEARCH_STATISTICS = Table(
    "search_statistics",
    {"corpus_size": "bigint", "token_count": "bigint", "mean_length": "double"},
)
SEARCH_ALERTS = Table(
    "search_alerts",
    {
        "request_id": "bigint",
        "document_number": "string",
        "first_ingested_at": "timestamp_ntz",
    },
)
VECTOR_CELLS = Table(
    "vector_cells", {"cell": "int", "centre": "array<double>", "size": "bigint"}
)
VECTOR_MEMBERS = Table(
    "vector_members", {"cell": "int", **ABSTRACT_VECTORS.types}, sort_by=("cell",)
)
VECTOR_RECALL = Table(
    "vector_recall",
    {
        "is_stray": "boolean",
        "probes": "int",
        "recall": "double",
        "top_closeness": "double",
    },
)

# Models trained on the corpus and their outputs

CLUSTER_CENTRES = Table(
    "cluster_centres", {"cluster": "int", "centre": "array<double>", "size": "bigint"}
)
TERM_VECTORS = Table("term_vectors", {"term": "int", "vector": "array<double>"})
LEARNED_VECTORS = Table(
    "learned_vectors",
    {**_strings("document_number", "abstract_sha256"), "embedding": "array<float>"},
)
CLASSIFIER_TOPICS = Table(
    "classifier_topics",
    {"position": "int", "topic": "string", "training_rows": "bigint"},
)
TOPIC_PREDICTIONS = Table(
    "topic_predictions",
    _strings("document_number", "label", "split", "predicted_topic"),
)
CLASSIFIER_ACCURACY = Table(
    "classifier_accuracy",
    {"split": "string", "row_count": "bigint", "accuracy": "double"},
)

# Summaries

EXPOSURE_SKETCHES = Table(
    "exposure_sketches",
    {
        "month": "date",
        "sec_industry_group": "string",
        "companies": "binary",
        "regulations": "binary",
    },
)

# Maintained by streaming jobs

DOCUMENT_LAYOUT = Table("document_layout", {"first_documents": "bigint"})
MEMBERSHIP_LAYOUT = Table("industry_membership_layout", {"slices": "int"})
MEMBERSHIP_COUNTS = Table(
    "industry_membership_counts", {**INDUSTRIES.types, "slice": "int"}
)
MEMBERSHIPS = Table(
    "industry_memberships",
    {
        **_strings("company_id", "sec_industry_group"),
        "is_member": "boolean",
        "changed_at": "timestamp_ntz",
        "change_id": "bigint",
    },
)
FILING_COUNTS = Table(
    "filing_counts",
    {
        "regulatory_category": "string",
        "publication_date": "date",
        "related_filing_count": "bigint",
        "latest_filed_date": "date",
    },
)
