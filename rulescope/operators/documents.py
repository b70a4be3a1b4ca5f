"""Build silver rows and deduplicate them to the current version of each document."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulescope.functions.expressions import translate
from rulescope.operators.bronze import with_lead_agency
from rulescope.operators.joins import get_partition_count
from rulescope.operators.ranking import first_per_group
from rulescope.storage.tables import DOCUMENTS, SILVER
from rulescope.taxonomy import OTHER_CATEGORY, TOPIC_CATEGORIES

# Adds summary, industry, affected_parties, compliance_deadline and primary_topic to a DataFrame
# with an abstract column. Model-based enrichers also add the full entity extraction response as
# entities_json.
Enricher = Callable[[DataFrame], DataFrame]

# The latest ingestion wins. Content columns break ties, so arrival order never affects the result.
VERSION_ORDER = (
    "_ingested_at",
    "title",
    "abstract",
    "regulation_type",
    "publication_date",
    "agency_name",
    "html_url",
    "pdf_url",
)

# Silver columns that are renamed in the document table.
SILVER_TO_DOCUMENT_COLUMNS = {
    "regulation_type": "document_type",
    "agency_name": "primary_agency",
    "summary": "ai_summary",
}
DOCUMENT_TO_SILVER_COLUMNS = {
    document: silver for silver, document in SILVER_TO_DOCUMENT_COLUMNS.items()
}


def enrich_documents(bronze: DataFrame, enricher: Enricher) -> DataFrame:
    """Build silver by adding the lead agency, summary, entities and topic to each bronze row."""
    enriched = enricher(with_lead_agency(bronze))
    if "entities_json" not in enriched.columns:
        enriched = enriched.withColumn("entities_json", F.lit(None).cast("string"))
    return enriched.select(*SILVER.columns)


def get_current_versions(versions: DataFrame, *tie_breakers: str) -> DataFrame:
    """Return the latest row per document number, dropping rows with a null number.

    ``tie_breakers`` lists extra sort columns that the caller reads but ``VERSION_ORDER`` omits.
    """
    order = [F.desc_nulls_last(column) for column in (*VERSION_ORDER, *tie_breakers)]
    valid_versions = versions.filter(F.col("document_number").isNotNull())
    return first_per_group(valid_versions, ["document_number"], order)


def to_document_schema(
    current_silver: DataFrame, topic_categories: Mapping[str, str] = TOPIC_CATEGORIES
) -> DataFrame:
    """Rename silver columns to the document schema and map each topic to its category."""
    category = F.coalesce(
        translate("primary_topic", topic_categories), F.lit(OTHER_CATEGORY)
    )
    renamed = current_silver.withColumnsRenamed(SILVER_TO_DOCUMENT_COLUMNS)
    return renamed.withColumn("regulatory_category", category)


def get_current_documents(
    silver: DataFrame, topic_categories: Mapping[str, str] = TOPIC_CATEGORIES
) -> DataFrame:
    """Return each document's current version with its category, the join key to industries."""
    return to_document_schema(get_current_versions(silver), topic_categories).select(
        *DOCUMENTS.columns
    )


def repartition_by_document_number(documents: DataFrame) -> DataFrame:
    """Range-partition by document number to balance tasks before a fan-out."""
    return documents.repartitionByRange(
        get_partition_count(documents.sparkSession), "document_number"
    )
