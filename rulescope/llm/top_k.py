"""Exact top-k maximum inner product search on integer vectors, using tiled dual cover trees.

Queries and data are hash-partitioned by id into bounded blocks, so duplicate vectors cause no skew.
Each tile (one query block and one data block) is searched within a task and yields at most ``k``
rows per query. Nothing is broadcast and the cross join is never materialized.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulescope.llm.checkpoints import checkpoint_with_metrics
from rulescope.llm.cover_tree import LEAF_SIZE, DualTreeSearch
from rulescope.llm.groups import group_round_robin, hash_bucket
from rulescope.operators.joins import get_partition_count
from rulescope.operators.ranking import top_per_group

ELEMENTS_PER_BLOCK = 2 << 20

_MIN_ROWS_PER_TASK = 2_000


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Quantize each element x to floor(scale * x); return null if any is null, NaN or infinite."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def find_top_k_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_numbers: int = ELEMENTS_PER_BLOCK,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Return the top ``k`` data rows per query by inner product.

    Both inputs need a ``vec_id`` and an integer ``vector``. The output has ``query_id``, ``rank``
    (1-based), ``vec_id`` and ``score``. Ties go to the smaller id, and a query with fewer than
    ``k`` candidates gets fewer rows, or none. Rows with a null id, vector or element are ignored.
    Shorter vectors are zero-padded, and scores saturate at the 64-bit limits. Duplicate data rows
    are separate candidates; queries with the same id share one ranking.
    ``block_numbers`` is the number of vector elements per block and does not affect the result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    (queries, query_stats), (data, data_stats) = _filter_valid_vectors(
        queries
    ), _filter_valid_vectors(data)
    block_rows = max(
        1, block_numbers // max(query_stats["width"], data_stats["width"], 1)
    )
    query_blocks = max(1, math.ceil(query_stats["count"] / block_rows))
    target_tasks = min(
        get_partition_count(data.sparkSession),
        data_stats["count"] // _MIN_ROWS_PER_TASK,
    )
    data_blocks = max(
        1, math.ceil(data_stats["count"] / block_rows), target_tasks // query_blocks
    )

    def group_by_tile(df: DataFrame, first_tile: Column, count: int, step: int):
        tile_ids = F.sequence(first_tile, first_tile + (count - 1) * step, F.lit(step))
        return group_round_robin(df.withColumn("tile", F.explode(tile_ids)), "tile")

    def search_tile(query_block: pa.Table, data_block: pa.Table) -> pa.Table:
        hits = [np.zeros(0, np.int64)] * 3
        if len(query_block) and len(data_block):
            width = max(query_stats["width"], data_stats["width"], 1)
            inputs = *_as_matrix(query_block, width), *_as_matrix(data_block, width)
            hits = DualTreeSearch(*inputs, k, exclude_self, leaf_size).run()
        return pa.table(list(hits), names=["query_id", "vec_id", "score"])

    first_query_tile = hash_bucket(query_blocks, "vec_id").cast("bigint") * data_blocks
    first_data_tile = hash_bucket(data_blocks, "vec_id").cast("bigint")
    hits = (
        group_by_tile(queries, first_query_tile, data_blocks, step=1)
        .cogroup(group_by_tile(data, first_data_tile, query_blocks, step=data_blocks))
        .applyInArrow(search_tile, "query_id bigint, vec_id bigint, score bigint")
    )
    top_hits = top_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> tuple[DataFrame, dict]:
    typed = df.select(
        F.col("vec_id").cast("bigint").alias("vec_id"),
        F.col("vector").cast("array<bigint>").alias("vector"),
    )
    is_valid = F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    return checkpoint_with_metrics(
        typed.filter(is_valid), width=F.zeroifnull(F.max(F.size("vector")))
    )


def _as_matrix(block: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    lengths = pc.list_value_length(block["vector"]).to_numpy()
    matrix = np.zeros((len(block), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(
        block["vector"]
    ).to_numpy()
    return block["vec_id"].to_numpy(), matrix
