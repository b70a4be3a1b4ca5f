"""Incrementally update the document tables and search index between daily company refreshes."""

from pyspark.sql.streaming import StreamingQuery

from rulescope.enrichment.rules import RuleEnricher
from rulescope.learning.embedding import TextEmbedder
from rulescope.operators.documents import Enricher
from rulescope.sources.inputs import Inputs
from rulescope.storage import tables
from rulescope.storage.warehouse import Warehouse
from rulescope.streaming import documents
from rulescope.streaming.feed import Feed
from rulescope.streaming.layers import start_gold_stream, start_silver_stream


def catch_up(
    inputs: Inputs, warehouse: Warehouse, enricher: Enricher | None = None
) -> None:
    """Process new landing data into silver, then update gold, documents, the index and alerts.

    The downstream streams run concurrently and read the stored silver table, so each row is
    enriched only once. Alerts are updated if the inputs include saved searches, and learned vectors
    are updated if the warehouse has an embedder.
    """
    enricher = enricher or RuleEnricher(inputs.read(tables.TOPIC_TERMS))
    vectors = inputs.read_optional(tables.ABSTRACT_VECTORS)
    search_requests = inputs.read_optional(tables.SEARCH_REQUESTS)
    start_silver_stream(
        warehouse, Feed.of_input(inputs, tables.LANDING), enricher
    ).awaitTermination()

    handlers = [documents.make_search_handler(vectors)]
    if warehouse.has(tables.TERM_VECTORS):
        handlers.append(documents.make_vector_handler(TextEmbedder.load(warehouse)))
    silver = Feed.of_stored(warehouse, tables.SILVER)
    active_queries: list[StreamingQuery] = []
    try:
        active_queries.append(start_gold_stream(warehouse, silver))
        active_queries.append(
            documents.start_documents_stream(warehouse, silver, handlers)
        )
        if search_requests is not None:
            active_queries.append(
                documents.start_alerts_stream(warehouse, silver, search_requests)
            )
        for query in active_queries:
            query.awaitTermination()
    finally:
        for query in active_queries:
            query.stop()
