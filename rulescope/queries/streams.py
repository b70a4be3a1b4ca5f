"""Queries that stream all available data from an input table and return the result."""

from pyspark.sql import DataFrame, SparkSession

from rulescope.enrichment.rules import RuleEnricher
from rulescope.learning.embedding import TextEmbedder
from rulescope.learning.labels import with_labels
from rulescope.operators.rollup import format_gold_for_export
from rulescope.plans.lineage import Lineage
from rulescope.search.index import SearchIndex
from rulescope.sources.inputs import Inputs
from rulescope.sources.landing import Load
from rulescope.storage import tables
from rulescope.storage.warehouse import Warehouse
from rulescope.streaming import companies, documents, layers
from rulescope.streaming.feed import Feed


def stream_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each response exactly once and report whether it went to landing or quarantine."""
    warehouse = Warehouse.scratch(spark)
    layers.start_landing_stream(
        warehouse, _create_input_feed(spark, folder, tables.LANDING)
    ).awaitTermination()
    load = Load(warehouse.read(tables.LANDING), warehouse.read(tables.QUARANTINE))
    return load.receipts().drop("result_count")


def stream_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the silver table, enriching only newly ingested rows."""
    warehouse = Warehouse.scratch(spark)
    pages = _create_input_feed(spark, folder, tables.LANDING)
    layers.start_silver_stream(
        warehouse, pages, Lineage(spark, folder).enricher
    ).awaitTermination()
    return warehouse.read(tables.SILVER).drop("agencies_json", "entities_json")


def stream_gold_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the gold table, merging late-arriving documents into existing groups."""
    warehouse = Warehouse.scratch(spark)
    layers.start_gold_stream(
        warehouse, _create_silver_feed(spark, folder)
    ).awaitTermination()
    return format_gold_for_export(warehouse.read(tables.GOLD))


def stream_document_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert into the document table, replacing older versions with their corrections."""
    return _run_document_stream(spark, folder).read(tables.DOCUMENTS)


def stream_search_index(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the search index from new and corrected documents."""
    return SearchIndex.read(
        _run_document_stream(spark, folder, documents.make_search_handler())
    ).entries()


def stream_company_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the exposure table from new and corrected documents."""
    handler = documents.make_exposure_handler(Lineage(spark, folder).members)
    return _run_document_stream(spark, folder, handler).read(tables.EXPOSURE)


def stream_abstract_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally embed new and corrected documents with a saved model."""
    lineage = Lineage(spark, folder)
    warehouse = Warehouse.scratch(spark)
    handler = documents.make_vector_handler(
        TextEmbedder.learn(warehouse, lineage.current)
    )
    no_topic_enricher = RuleEnricher(warehouse.empty(tables.TOPIC_TERMS))
    silver = layers.enriched_feed(
        _create_input_feed(spark, folder, tables.LANDING), no_topic_enricher
    )
    documents.start_documents_stream(warehouse, silver, [handler]).awaitTermination()
    labels = lineage.inputs.read(tables.TOPIC_LABELS)
    return with_labels(warehouse.read(tables.LEARNED_VECTORS), labels)


def stream_search_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit one alert for each match between a saved search and an incoming document."""
    warehouse = Warehouse.scratch(spark)
    requests = Inputs(spark, folder).read(tables.SEARCH_REQUESTS)
    documents.start_alerts_stream(
        warehouse, _create_silver_feed(spark, folder), requests
    ).awaitTermination()
    return warehouse.read(tables.SEARCH_ALERTS)


def stream_industry_reference(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the industry table from the company change stream."""
    warehouse = Warehouse.scratch(spark)
    characteristics = Inputs(spark, folder).read(tables.COMPANY_CHARACTERISTICS)
    changes = _create_input_feed(spark, folder, tables.COMPANY_CHANGES)
    companies.start_industries_stream(
        warehouse, changes, characteristics
    ).awaitTermination()
    return warehouse.read(tables.INDUSTRIES)


def stream_filing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update each regulation's related filing count as filings arrive."""
    lineage = Lineage(spark, folder)
    warehouse = Warehouse.scratch(spark)
    reports = _create_input_feed(spark, folder, tables.REPORT_INDEX)
    companies.start_filing_counts_stream(
        warehouse, reports, lineage.members
    ).awaitTermination()
    return companies.get_filing_counts(warehouse, lineage.documents)


def _create_input_feed(spark: SparkSession, folder: str, table: tables.Table) -> Feed:
    return Feed.of_input(Inputs(spark, folder), table)


def _create_silver_feed(spark: SparkSession, folder: str) -> Feed:
    pages = _create_input_feed(spark, folder, tables.LANDING)
    return layers.enriched_feed(pages, Lineage(spark, folder).enricher)


def _run_document_stream(
    spark: SparkSession, folder: str, *followers: documents.RevisionHandler
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    documents.start_documents_stream(
        warehouse, _create_silver_feed(spark, folder), followers
    ).awaitTermination()
    return warehouse
