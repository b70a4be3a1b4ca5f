"""Test cover tree invariants, and exact top-k search against brute force."""

import itertools
import math

import numpy as np
import pytest

from rulescope.llm import queries
from rulescope.llm.cover_tree import CoverTree, DualTreeSearch
from rulescope.llm.definitions import get_query_sql
from rulescope.llm.top_k import find_top_k_inner_products, quantize
from rulescope.storage.scratch import create_local_dataframe
from tests.llm.support import collect_values, with_conflicting_columns
from tests.support import assert_rows_equal, run_sql


def vectors(spark, rows):
    return create_local_dataframe(
        spark, "vec_id bigint, vector array<bigint>", list(rows)
    ).repartition(2)


def brute_force_top_k(points: np.ndarray, query_ids: np.ndarray, k: int) -> list[tuple]:
    hits = []
    for query_id in query_ids.tolist():
        scores = points @ points[query_id]
        neighbor_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[: k + 1].tolist()
            if vec_id != query_id
        ]
        hits += [
            (query_id, rank, vec_id, int(scores[vec_id]))
            for rank, vec_id in enumerate(neighbor_ids[:k], 1)
        ]
    return hits


def make_clustered_points(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = rng.integers(-200, 200, (30, 8))
    return centres[rng.integers(30, size=count)] + rng.integers(-4, 5, (count, 8))


def test_cover_tree_satisfies_nesting_covering_and_separation():
    points = np.unique(make_clustered_points(1_500), axis=0)
    tree = CoverTree(points, leaf_size=8)
    assert sorted(tree.order) == list(range(len(points)))
    nodes = [tree.root]
    for node in nodes:
        distances = np.linalg.norm(points[tree.order[node.rows]] - node.centre, axis=1)
        assert distances.max() == pytest.approx(node.radius)
        assert len(distances) <= 8 or (node.children[0].centre == node.centre).all()
        for left, right in itertools.combinations(node.children, 2):
            assert np.linalg.norm(left.centre - right.centre) >= max(
                left.radius, right.radius
            )
        nodes += node.children


def test_dual_tree_search_is_exact_and_prunes_most_clustered_pairs():
    points = make_clustered_points(6_000)
    ids = np.arange(6_000)
    search = DualTreeSearch(ids[::10], points[::10], ids, points, k=5, leaf_size=16)
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(points, ids[::10], 5)
    ]
    assert sorted(zip(*search.run())) == sorted(expected)
    assert search.pairs_scored < 600 * 6_000 / 5


@pytest.mark.parametrize("block_numbers", [200, 1_000_000])
def test_top_k_matches_brute_force_with_ties_and_duplicates_across_tiles(
    spark, block_numbers
):
    points = np.random.default_rng(1).integers(-2, 3, (450, 4))
    points[::3], points[10] = points[0], 0
    vectors_df = with_conflicting_columns(
        vectors(spark, enumerate(points.tolist())), "tile", "score"
    )
    queries_df = vectors_df.filter("vec_id % 5 = 0")
    hits_df = find_top_k_inner_products(
        queries_df, vectors_df, 5, block_numbers=block_numbers, leaf_size=4
    )
    assert sorted(hits_df.collect()) == brute_force_top_k(
        points, np.arange(0, 450, 5), 5
    )


def test_top_k_handles_edge_case_vectors(spark):
    large_value = 2**40 + 1
    rows = [
        (1, [large_value, 1]),
        (2, [3]),
        (2, [3]),
        (3, []),
        (4, None),
        (5, [1, None]),
        (None, [9]),
    ]
    vectors_df = vectors(spark, [*rows, (6, [2**20, -1]), (7, [-large_value])])
    assert sorted(
        find_top_k_inner_products(
            vectors_df.filter("vec_id IN (1, 4)"), vectors_df, 9
        ).collect()
    ) == [
        (1, 1, 6, large_value * 2**20 - 1),
        (1, 2, 2, large_value * 3),
        (1, 3, 2, large_value * 3),
        (1, 4, 3, 0),
        (1, 5, 7, -(2**63 - 1)),
    ]
    assert find_top_k_inner_products(vectors_df, vectors(spark, []), 1).isEmpty()
    assert find_top_k_inner_products(
        vectors(spark, []), vectors(spark, []), 1
    ).isEmpty()


def test_only_finite_vectors_are_quantized(spark):
    input_vectors = [[0.5, -0.001], [], None, [None], [math.nan], [1.0, -math.inf]]
    df = create_local_dataframe(
        spark, "doc_id int, vector array<float>", list(enumerate(input_vectors))
    )
    assert collect_values(df, quantize("vector")) == [
        [128, -1],
        [],
        None,
        None,
        None,
        None,
    ]


def test_nearest_embeddings_query_matches_sql(spark, data_root):
    input_dir = str(data_root / "sf0.1")
    expected = run_sql(input_dir, get_query_sql("nearest_embeddings"))
    assert_rows_equal(queries.nearest_embeddings(spark, input_dir), expected)
