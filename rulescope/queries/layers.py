"""Queries that build the document layers and read them back."""

from pyspark.sql import DataFrame, SparkSession

from rulescope.operators import rollup
from rulescope.plans.build import build_all, build_layers
from rulescope.plans.lineage import Lineage
from rulescope.plans.verify import reconcile_layers
from rulescope.sources.inputs import Inputs
from rulescope.storage import tables
from rulescope.storage.scratch import materialize
from rulescope.storage.warehouse import Warehouse


def bronze_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Build the bronze table, with one typed row per document in each ingested page."""
    return Warehouse.scratch(spark).replace(
        tables.BRONZE, Lineage(spark, folder).bronze
    )


def silver_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Build the silver table: bronze rows with their lead agency, summary, entities and topic."""
    silver = Warehouse.scratch(spark).replace(
        tables.SILVER, Lineage(spark, folder).silver
    )
    return silver.drop("agencies_json", "entities_json")


def gold_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count silver rows by publication date, type, topic and agency."""
    return rollup.count_groups(Lineage(spark, folder).silver)


def gold_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Build the gold table and return each group's count, with its document list as text."""
    entries = Lineage(spark, folder).silver.select(
        *rollup.GOLD_KEY, *rollup.ENTRY_FIELDS
    )
    gold = Warehouse.scratch(spark).replace(
        tables.GOLD, rollup.roll_up(materialize(entries))
    )
    return rollup.format_gold_for_export(gold)


def document_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Build the document table, with each document's current version and regulatory category."""
    return Warehouse.scratch(spark).replace(
        tables.DOCUMENTS, Lineage(spark, folder).documents
    )


def build_all_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Build all warehouse tables and return their row counts."""
    return build_all(Inputs(spark, folder), Warehouse.scratch(spark))


def verify_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Build bronze, silver and gold, and reconcile each layer against the ingested documents."""
    lineage = Lineage(spark, folder)
    warehouse = Warehouse.scratch(spark)
    build_layers(warehouse, lineage.landing, lineage.enricher)
    return reconcile_layers(lineage.landing, warehouse)
