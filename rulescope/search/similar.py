"""Approximate nearest-neighbour search for every document, avoiding an all-pairs comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulescope.functions.vectors import DIMENSIONS, is_usable
from rulescope.operators.joins import join_lookup
from rulescope.operators.ranking import top_per_group
from rulescope.search.cells import CellIndex
from rulescope.search.hits import MAX_HITS
from rulescope.storage.scratch import materialize
from rulescope.storage.warehouse import Warehouse

NEIGHBOUR_RECALL = 0.93


def similar_documents(
    documents: DataFrame,
    limit: int = MAX_HITS,
    recall: float = NEIGHBOUR_RECALL,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Return the ``limit`` nearest other documents for each document with a valid ``embedding``.

    Identical vectors are queried once. Ties are broken by lowest document number, so only the first
    ``limit + 1`` documents per vector can be neighbours, and indexing only those loses no results.
    """
    valid_documents = documents.filter(is_usable("embedding", dimensions))
    vector_key = F.md5(F.col("embedding").cast("string")).alias("request_id")
    vectors = materialize(
        valid_documents.select("document_number", "embedding", vector_key)
    )
    candidates = materialize(
        top_per_group(vectors, ["request_id"], ["document_number"], limit + 1)
    )
    index = CellIndex.write(
        Warehouse.scratch(documents.sparkSession), candidates, dimensions
    )
    hits = index.search(
        candidates.filter(F.col("position") == 1), limit + 1, index.probes_for(recall)
    )

    hit = F.struct(
        "rank", F.col("document_number").alias("similar_document_number"), "score"
    )
    hit_lists = hits.groupBy("request_id").agg(
        F.sort_array(F.collect_list(hit)).alias("hits")
    )
    neighbours = F.filter(
        "hits", lambda h: h["similar_document_number"] != F.col("document_number")
    )
    return (
        join_lookup(vectors.drop("embedding"), hit_lists, ["request_id"])
        .select(
            "document_number",
            F.posexplode(F.slice(neighbours, 1, limit)).alias("place", "hit"),
        )
        .select(
            "document_number",
            (F.col("place") + 1).alias("rank"),
            "hit.similar_document_number",
            "hit.score",
        )
    )
