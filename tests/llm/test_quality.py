"""Test text signals against plain Python, the rules' risk bound, and held-out ranker accuracy."""

import math
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from rulescope.llm import inputs, queries
from rulescope.llm.quality_ranker import (
    QualityRanker,
    StrengthHistogram,
    train_quality_ranker,
    build_preference_pairs,
)
from rulescope.llm.quality_rules import (
    LEVELS,
    QualityRules,
    binomial_lower_tail,
    find_certified_level,
)
from rulescope.llm.signals import compute_text_signals
from rulescope.llm.training import sample_labels
from rulescope.storage.scratch import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_labels,
    make_documents,
    generate_text,
    collect_values,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def compute_reference_signals(text: str) -> dict:
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return {
        "n_words": len(words),
        "n_distinct_words": len(set(words)),
        "n_repeat_words": len(repeated_positions),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "word_chars": len("".join(words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_capitals": len(re.findall("[A-Z]", text)),
        "n_digits": len(re.findall("[0-9]", text)),
        "n_sentence_marks": len(re.findall("[.!?]", text)),
    }


def test_signals_match_python_reference(spark):
    rng, fragments = random.Random(0), [
        "a ",
        "a ",
        "b ",
        "\n",
        "A",
        "é#",
        " \r\n",
        "\v",
        "7.",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=n)) for n in range(200)),
        *EDGE_CASE_TEXTS,
    ]
    repeated_phrase = generate_text(6, seed=1)
    texts.append(
        f"{repeated_phrase} {generate_text(250_000, seed=2, vocabulary=10**6)} {repeated_phrase}"
    )
    actual = collect_values(make_corpus(spark, texts), compute_text_signals("text"))
    assert [row.asDict() for row in actual] == [
        compute_reference_signals(text or "") for text in texts
    ]


@pytest.mark.parametrize(
    ("successes", "trials"), [(0, 1), (0, 90), (3, 200), (80, 2_000)]
)
def test_binomial_lower_tail_matches_exact_sum(successes, trials):
    probability = Fraction(1, 20)
    terms = (
        math.comb(trials, k) * probability**k * (1 - probability) ** (trials - k)
        for k in range(successes + 1)
    )
    assert binomial_lower_tail(successes, trials, 0.05) == pytest.approx(
        float(sum(terms)), 1e-9
    )


def test_false_certification_rate_is_within_error_budget():
    rng = np.random.default_rng(0)
    true_risks = np.linspace(0.003, 0.0605, 20)
    certified_risks = []
    for _ in range(1_000):
        rejection_counts = (rng.random(800)[:, None] < true_risks).sum(axis=0).tolist()
        certified_risks.append(
            [0, *true_risks][
                find_certified_level(800, rejection_counts, risk=0.05, error=0.05)
            ]
        )
    assert np.mean(np.array(certified_risks) > 0.05) <= 0.05
    assert np.mean(certified_risks) > 0.03


def test_thresholds_are_calibrated_per_stratum_on_positive_labels(spark):
    def make_texts(stratum, count, n_symbols):
        return [
            (stratum, generate_text(20, f"{stratum}{n}") + "#" * n_symbols)
            for n in range(count)
        ]

    # 80 samples are enough for a single stratum, but not when four strata share the error budget.
    positives = (
        make_texts(None, 120, 0)
        + make_texts("code", 120, 21)
        + make_texts("few", 80, 0)
    )
    positives += make_texts("copies", 1, 0) * 500
    test_texts = [
        text
        for stratum in (None, "code", "few", "copies")
        for text in make_texts(stratum, 1, 15)
    ]
    test_texts += [
        *make_texts("code", 1, 30),
        (None, None),
        (None, "too short"),
        (None, "a b c d e " * 9),
    ]
    rows = [(n, *text) for n, text in enumerate(test_texts + positives)]
    docs = create_local_dataframe(
        spark, "doc_id int, kind string, text string", [*rows, rows[0]]
    )
    labels = [(n, 1) for n in range(len(test_texts), len(rows))] + [
        (0, None),
        (None, 1),
        (4, 0),
    ]

    verdicts_df = QualityRules().judge(
        with_conflicting_columns(docs, "level"), make_labels(spark, labels), "kind"
    )
    columns = ("doc_id", "level", "base_failed", "failed_rules", "kept")
    assert collect_sorted_rows(
        verdicts_df.filter(F.col("doc_id") < len(test_texts)), *columns
    ) == [
        *[(0, LEVELS, False, ["many_symbols"], False)] * 2,
        (1, 10, False, [], True),
        (2, 0, False, [], True),
        (3, 0, False, [], True),
        (4, 10, False, ["many_symbols"], False),
        (5, LEVELS, True, [], False),
        (6, LEVELS, True, [], False),
        (7, LEVELS, True, ["short_words"], False),
    ]


def test_rules_handle_empty_documents_and_labels(spark):
    rules = QualityRules()
    empty_labels_df = make_labels(spark, [])
    assert rules.judge(make_corpus(spark, []), empty_labels_df, F.lit("all")).isEmpty()
    verdicts_df = rules.judge(
        make_documents(spark, [(None, generate_text(10, seed=0))]),
        empty_labels_df,
        F.lit("all"),
    )
    assert collect_sorted_rows(verdicts_df, "doc_id", "level", "kept") == [
        (None, 0, True)
    ]


def test_rules_keep_high_quality_and_reject_most_low_quality_documents(
    spark, data_root
):
    input_dir = str(data_root / "sf0.1")
    labels_df = inputs.read_labels(spark, input_dir, "quality")
    verdicts_df = (
        queries.query_quality_verdicts(spark, input_dir)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    pass_rates = dict(
        verdicts_df.groupBy("label").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] >= 0.99
    assert pass_rates[0] <= 0.1


def test_training_sample_is_bounded_valid_and_order_independent(spark):
    docs = make_corpus(spark, ["text"] * 300)
    label_rows = [(n, n % 2) for n in range(3, 400)] + [
        (0, 1),
        (0, 0),
        (1, None),
        (2, 7),
        (3, 1),
    ]
    labels_df = make_labels(spark, label_rows)
    reversed_labels_df = make_labels(spark, label_rows[::-1])
    assert sorted(sample_labels(docs, labels_df, 1_000).collect()) == label_rows[:297]
    pairs = collect_sorted_rows(build_preference_pairs(docs, labels_df, max_rows=50))
    assert pairs == collect_sorted_rows(
        build_preference_pairs(docs, reversed_labels_df, max_rows=50)
    )
    assert len({doc_id for pair in pairs for doc_id in pair}) == 50
    assert {(winner % 2, loser % 2) for winner, loser in pairs} == {(1, 0)}


def test_ranker_orders_unseen_texts_and_filters_by_quantile(spark):
    rng = random.Random(0)
    docs = make_corpus(
        spark, [generate_text(30, seed=n) + "#" * (n % 10 * 8) for n in range(200)]
    )
    candidate_pairs = [rng.sample(range(100), 2) for _ in range(600)]
    pairs = [(a, b) for a, b in candidate_pairs if a % 10 < b % 10] + [
        (1, 999),
        (None, 1),
    ]
    ranker = QualityRanker.fit(
        docs, create_local_dataframe(spark, "winner int, loser int", pairs)
    )

    held_out_df = with_conflicting_columns(docs.filter("doc_id >= 100"), "strength")
    histogram = StrengthHistogram.of(ranker, held_out_df, make_labels(spark, []))
    filtered_df = ranker.rejecting(0.3, histogram).keep_good(held_out_df)
    assert filtered_df.columns == held_out_df.columns
    assert collect_values(filtered_df, "doc_id") == [
        n for n in range(100, 200) if n % 10 < 7
    ]


@pytest.mark.parametrize(
    ("texts", "labels"),
    [([], []), (EDGE_CASE_TEXTS * 2, [(3, 1)]), (["same"] * 3, [(0, 1), (1, 0)])],
)
def test_ranker_rejects_nothing_when_labels_are_uninformative(spark, texts, labels):
    docs = make_corpus(spark, texts)
    assert train_quality_ranker(docs, make_labels(spark, labels)).keep_good(
        docs
    ).count() == len(texts)


def test_ranker_accuracy_on_held_out_documents(spark, data_root):
    input_dir = str(data_root / "sf0.01")
    scores_df = queries.query_quality_scores(spark, input_dir).filter(
        "held_out AND score BETWEEN 0 AND 1"
    )
    predictions = collect_sorted_rows(
        scores_df.join(inputs.read_labels(spark, input_dir, "quality"), "doc_id")
    )
    assert len(predictions) > 50
    assert np.mean([predicted == label for *_, predicted, label in predictions]) >= 0.97
