"""Test that raked probabilities and the resulting samples match their target marginals."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rulescope.llm import queries
from rulescope.llm.balancing import (
    BUDGET,
    EXPONENTS,
    sample_balanced,
    with_keyword_topics,
)
from rulescope.llm.mixing import Marginal, Mixture, rake
from rulescope.llm.tempering import TemperedMixture
from rulescope.storage.scratch import create_local_dataframe
from tests.llm.support import make_corpus, collect_values, with_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows

GRID = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
SCHEMA = "doc_id int, source string, lang string, text string"


def token_shares(df, group_column: str, token_column) -> dict:
    totals = dict(df.groupBy(group_column).agg(F.sum(token_column)).collect())
    return {value: total / sum(totals.values()) for value, total in totals.items()}


def test_raking_matches_marginals_and_preserves_odds_ratio():
    tokens = np.array([800, 100, 300, 400])
    probabilities, deviation = rake(
        tokens, GRID, [np.array([1, 1]), np.array([1, 3])], 0.1
    )
    raked_tokens = (tokens * probabilities).reshape(2, 2)
    assert [*raked_tokens.sum(axis=1), *raked_tokens.sum(axis=0)] == pytest.approx(
        [80, 80, 40, 120]
    )
    assert raked_tokens[0, 0] * raked_tokens[1, 1] / (
        raked_tokens[0, 1] * raked_tokens[1, 0]
    ) == pytest.approx(32 / 3)
    assert deviation < 1e-6


def test_raking_compensates_for_saturated_cell():
    tokens = np.array([1_000, 10, 1_000, 1_000])
    probabilities, deviation = rake(tokens, GRID, [np.array([1, 1])] * 2, 0.5)
    assert probabilities[1] == 1
    assert deviation < 1e-6


def test_raking_reports_deviation_for_infeasible_target():
    probabilities, deviation = rake(
        np.array([990, 10]), [np.arange(2)], [np.array([1, 1])], 0.2
    )
    assert probabilities == pytest.approx([100 / 990, 1])
    assert deviation == pytest.approx(0.45)


def test_sample_matches_target_shares_without_shuffling_documents(spark):
    docs_df = spark.range(60_000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 10 < 6 THEN 'web' WHEN id % 10 < 9 THEN 'books' ELSE 'spam' END AS source",
        "CASE WHEN id % 7 < 4 OR id % 10 = 0 THEN 'en' WHEN id % 7 < 6 THEN 'de' END AS lang",
        "id % 3 AS topic",
        "10 + id % 11 * (id % 3) AS n_tokens",
    )
    marginals = [
        Marginal("source", {"web": 1, "books": 1, "absent": 5}),
        Marginal("lang", {"en": 5, "de": 4}, rest=1),
        Marginal("topic", {"0": 1, "1": 1, "2": 2}),
    ]
    mixture = Mixture.fit(docs_df, marginals, budget=0.25)
    result_df = mixture.draw(with_conflicting_columns(docs_df, "probability"))
    sample_df = result_df.where("sampled")
    assert mixture.deviation < 1e-6
    assert "hashpartitioning" not in get_physical_plan(result_df)
    for column, expected in {
        "source": {"web": 0.5, "books": 0.5},
        "lang": {"en": 0.5, "de": 0.4, None: 0.1},
        "topic": {0: 0.25, 1: 0.25, 2: 0.5},
    }.items():
        assert token_shares(sample_df, column, "n_tokens") == pytest.approx(
            expected, abs=0.015
        )

    sampled_ids = collect_values(sample_df, "doc_id")
    assert (
        collect_values(mixture.draw(docs_df.repartition(5)).where("sampled"), "doc_id")
        == sampled_ids
    )
    assert (
        collect_values(mixture.draw(docs_df, seed=1).where("sampled"), "doc_id")
        != sampled_ids
    )


def test_dominant_source_is_downweighted_among_many_small_sources(spark):
    docs_df = spark.range(3_000).selectExpr(
        "id AS doc_id",
        "if(id < 1000, 'hot', string(id % 1000)) AS source",
        "'en' AS lang",
        "'ozone' AS text",
    )
    probabilities = dict(
        sample_balanced(docs_df).select("source", "probability").collect()
    )
    scale = BUDGET * 3_000 / (1_000**0.5 + 1_000 * 2**0.5)
    assert probabilities.pop("hot") == pytest.approx(scale / 1_000**0.5)
    assert list(probabilities.values()) == pytest.approx([scale / 2**0.5] * 1_000)


def test_every_rare_source_and_language_meets_its_target(spark):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id",
        "if(id < 6000, -1, nullif(int(sqrt(id * 40)), 700)) AS source",
        "if(id % 2 = 0, -1, nullif(int(sqrt(pmod(hash(id), 90000))), 200)) AS lang",
        "'ozone' AS text",
    )
    result_pd = sample_balanced(docs_df, budget=0.05).toPandas()
    result_pd["expected"] = result_pd["n_tokens"] * result_pd["probability"]
    for column, exponent in EXPONENTS.items():
        totals = result_pd.groupby(column, dropna=False)[["n_tokens", "expected"]].sum()
        weights = totals["n_tokens"].to_numpy() ** exponent
        assert totals["expected"].to_numpy() == pytest.approx(
            1_000 * weights / weights.sum()
        )


def test_sample_is_unchanged_when_cells_exceed_broadcast_limit(spark, request):
    docs_df = spark.range(900, numPartitions=2).selectExpr(
        "id AS doc_id",
        "CASE WHEN id < 3 THEN id - 9 WHEN id < 300 THEN -1 ELSE nullif(id % 25, 7) END AS source",
        "if(id % 2 = 0, 'en', NULL) AS lang",
        "least(id, 2) AS n_tokens",
    )
    exponents = {"source": 0.5, "lang": 0.7}
    in_memory_mixture = TemperedMixture.fit(docs_df, exponents, 0.3)
    expected = collect_sorted_rows(
        in_memory_mixture.draw(docs_df), "doc_id", "sampled", "probability"
    )
    request.getfixturevalue("no_broadcasts")
    distributed_mixture = TemperedMixture.fit(docs_df, exponents, 0.3)
    actual = collect_sorted_rows(
        distributed_mixture.draw(docs_df), "doc_id", "sampled", "probability"
    )
    assert actual == [
        (doc_id, sampled, pytest.approx(probability))
        for doc_id, sampled, probability in expected
    ]
    assert len(actual) == 900 and max(probability for *_, probability in actual) == 1
    assert distributed_mixture.deviation == pytest.approx(in_memory_mixture.deviation)
    assert TemperedMixture.fit(
        docs_df.where("doc_id < 0"), exponents, 0.3
    ).cells.isEmpty()


def test_rejects_explicit_targets_with_too_many_cells(spark):
    docs_df = spark.range(9_000).selectExpr(
        "if(id < 3000, -1, id) AS source", "1 AS n_tokens"
    )
    with pytest.raises(ValueError, match="cells"):
        Mixture.fit(
            docs_df,
            [Marginal("source", dict.fromkeys(map(str, range(3_000)), 1))] * 2,
            0.5,
        )


def test_texts_with_same_top_keyword_share_topic(spark):
    texts = [
        "Ozone is ozone, the OZONE layer",
        "other " + "ozone " * 90_000,
        "a b",
        None,
    ]
    topics_df = with_keyword_topics(make_corpus(spark, texts))
    first, second, *others = collect_values(topics_df, "topic")
    assert first == second and first is not None and others == [None, None]
    assert collect_values(topics_df, "n_tokens") == [6, 90_001, 2, 0]


def test_preserves_edge_case_rows_and_handles_empty_input(spark):
    rows = [(1, "a", "en", "first words")] * 2 + [
        (None, None, None, None),
        (2, None, "en", "x"),
    ]
    result_df = sample_balanced(
        create_local_dataframe(spark, SCHEMA, rows),
        dict.fromkeys(EXPONENTS, 1),
        budget=1,
    )
    assert (
        collect_sorted_rows(result_df, "probability", "sampled")
        == [(pytest.approx(1), True)] * 4
    )
    assert sample_balanced(create_local_dataframe(spark, SCHEMA, [])).isEmpty()


def test_query_meets_tempered_targets_in_expectation(spark, data_root):
    result_pd = queries.query_source_mixture(
        spark, str(data_root / "sf0.01")
    ).toPandas()
    result_pd["expected"] = result_pd["n_tokens"] * result_pd["probability"]
    assert result_pd["expected"].sum() == pytest.approx(
        BUDGET * result_pd["n_tokens"].sum(), rel=1e-3
    )
    for column, exponent in EXPONENTS.items():
        totals = result_pd.groupby(column)[["n_tokens", "expected"]].sum()
        ratios = totals["expected"] / totals["n_tokens"] ** exponent
        assert ratios.min() == pytest.approx(ratios.max(), rel=1e-3)
