"""Tests for search methods that SQL cannot validate: block scoring and approximate neighbours."""

import re
from collections import defaultdict

import numpy as np
import pytest

from rulescope.queries import search as queries
from rulescope.queries.definitions import build_sql
from rulescope.search.similar import similar_documents
from rulescope.sources.inputs import Inputs
from rulescope.storage import tables
from tests.support import CallLog, make_df, collect_sorted_rows, run_sql


def check_hits_and_get_recall(
    hits_df, query_vectors: dict, candidate_vectors: dict, skip_self: bool = False
) -> float:
    """Validate each query's hit count, order and scores by brute force, and return recall@10."""
    candidate_ids = list(candidate_vectors)
    matrix = np.array(
        [candidate_vectors[doc_id] for doc_id in candidate_ids], dtype=float
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    hits_by_query = defaultdict(list)
    for query_id, *hit in hits_df.collect():
        hits_by_query[query_id].append(hit)
    assert set(hits_by_query) == set(query_vectors)

    in_exact_top_k = []
    for query_id, vector in query_vectors.items():
        vector = np.array(vector, dtype=float)
        cosines = dict(
            zip(candidate_ids, matrix @ vector / np.linalg.norm(vector), strict=True)
        )
        if skip_self:
            del cosines[query_id]
        top_scores = sorted(cosines.values(), reverse=True)[:10]
        ranks, hit_ids, scores = zip(*sorted(hits_by_query[query_id]), strict=True)
        assert list(ranks) == list(range(1, len(top_scores) + 1))
        assert list(hit_ids) == sorted(
            set(hit_ids), key=lambda doc_id: (-round(cosines[doc_id], 6), doc_id)
        )
        assert scores == pytest.approx(
            [cosines[doc_id] for doc_id in hit_ids], abs=1e-9
        )
        in_exact_top_k += [score >= top_scores[-1] - 1e-6 for score in scores]
    return np.mean(in_exact_top_k)


def random_vectors(count: int, seed: int = 0) -> list[list[float]]:
    return (
        np.random.default_rng(seed).normal(size=(count, 32)).astype(np.float32).tolist()
    )


@pytest.fixture(scope="module")
def generated(data_root):
    folder = str(data_root / "sf0.01")
    corpus = run_sql(folder, build_sql("corpus_vectors")).to_pydict()
    return folder, dict(zip(corpus["document_number"], corpus["vector"], strict=True))


def test_approximate_search_meets_recall_threshold(spark, generated):
    folder, corpus = generated
    expected_ids = set(
        run_sql(folder, build_sql("vector_search"))["request_id"].to_pylist()
    )
    requests_df = Inputs(spark, folder).read(tables.SEARCH_REQUESTS)
    requests = collect_sorted_rows(requests_df, "request_id", "embedding")
    query_vectors = {
        request_id: vector
        for request_id, vector in requests
        if request_id in expected_ids
    }
    assert (
        check_hits_and_get_recall(
            queries.approx_vector_search(spark, folder), query_vectors, corpus
        )
        >= 0.95
    )


def test_similar_regulations_meets_recall_threshold(spark, generated):
    folder, corpus = generated
    assert (
        check_hits_and_get_recall(
            queries.similar_regulations(spark, folder), corpus, corpus, skip_self=True
        )
        >= 0.9
    )


@pytest.mark.parametrize(("distinct", "copies"), [(2, 0), (7, 3), (60, 200)])
def test_similar_documents_handles_small_corpus_and_duplicate_vectors(
    spark, distinct, copies
):
    vectors = random_vectors(distinct)
    corpus = {
        f"d{n}": vector for n, vector in enumerate(vectors + [vectors[0]] * copies)
    }
    rows = [*corpus.items(), ("zero", [0.0] * 32), ("none", None)]
    neighbours_df = similar_documents(make_df(spark, tables.ABSTRACT_VECTORS, rows))
    assert (
        check_hits_and_get_recall(neighbours_df, corpus, corpus, skip_self=True) >= 0.9
    )


def logging_matcher(matcher, log: CallLog, count_fn):
    """Wrap a matcher to log ``count_fn(requests, candidates)`` on every call."""

    def build_block_matcher(documents):
        match = matcher(documents)

        def match_and_log(requests, block_filter, limit):
            matches = match(requests, block_filter, limit)
            log.add(count_fn(requests, matches[0]))
            return matches

        return match_and_log

    return build_block_matcher
