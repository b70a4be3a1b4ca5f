"""Semantic search for free-text queries, using the trained embedder stored in the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulescope.functions import text
from rulescope.learning.embedding import TextEmbedder
from rulescope.operators.joins import join_lookup
from rulescope.search.blocks import match_all
from rulescope.search.hits import HIT_COLUMNS, MAX_HITS
from rulescope.search.vector import cosine_matcher
from rulescope.storage.scratch import materialize
from rulescope.storage.tables import LEARNED_VECTORS
from rulescope.storage.warehouse import Warehouse


def search_typed_text(
    warehouse: Warehouse,
    documents: DataFrame,
    requests: DataFrame,
    limit: int = MAX_HITS,
) -> DataFrame:
    """Return the documents most similar to each ``query_text``, even without keyword overlap.

    Hits include the ``query_embedding`` and the document ``embedding``. A query with no tokens in
    the vocabulary of ``documents`` has no meaningful embedding and returns no hits.
    """
    embedding = TextEmbedder.load(warehouse).embed("query_text").alias("embedding")
    queries = materialize(
        _filter_requests_with_known_tokens(requests, documents).select(
            "request_id", embedding
        )
    )
    vectors = warehouse.read(LEARNED_VECTORS).select("document_number", "embedding")
    hits = match_all(vectors, queries, cosine_matcher, limit)
    query_embeddings = queries.withColumnRenamed("embedding", "query_embedding")
    hits = join_lookup(hits, query_embeddings, ["request_id"])
    enriched_hits = join_lookup(vectors, hits, ["document_number"])
    return enriched_hits.select(*HIT_COLUMNS, "query_embedding", "embedding")


def _filter_requests_with_known_tokens(
    requests: DataFrame, documents: DataFrame
) -> DataFrame:
    """Keep requests with at least one token that appears in a document abstract.

    Compares raw tokens, since an out-of-vocabulary token's hash may collide with a known one.
    """
    query_tokens = requests.select(
        "request_id", F.explode(text.tokenize("query_text")).alias("token")
    )
    doc_tokens = documents.select(
        F.explode_outer(text.distinct_tokens("abstract")).alias("token")
    )
    known_tokens = join_lookup(
        doc_tokens, query_tokens.select("token").distinct(), ["token"], "left_semi"
    ).distinct()
    matched_ids = (
        join_lookup(query_tokens, known_tokens, ["token"], "left_semi")
        .select("request_id")
        .distinct()
    )
    return join_lookup(requests, matched_ids, ["request_id"], "left_semi")
