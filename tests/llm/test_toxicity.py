"""Test the clause grammar on handwritten cases, and the trained model on held-out labels.

The abusive sentences are synthetic test data.
"""

import itertools

import numpy as np
import pytest

from rulescope.llm import inputs, queries
from rulescope.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel
from rulescope.llm.transducers import Arc, Transducer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_labels,
    generate_text,
    collect_values,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def run(transducer: Transducer, symbols) -> tuple[list, list]:
    state, outputs, weights = 0, [], []
    for symbol in symbols:
        state, output, weight = transducer.arcs[state][symbol]
        outputs.append(output)
        weights.append(weight)
    return outputs, weights


def get_toxicity_flags(spark, model: ToxicityModel, texts) -> list[bool]:
    return collect_values(
        make_corpus(spark, texts), model.score("text") >= TOXICITY_THRESHOLD
    )


def test_transducer_composition_matches_sequential_application():
    parity = Transducer.compile(
        lambda is_odd, bit: Arc(is_odd ^ bit, is_odd ^ bit, 2.0 + bit), 0, [0, 1]
    )
    delay = Transducer.compile(
        lambda prev_bit, bit: Arc(bit, prev_bit, 5.0 + 2 * prev_bit), 0, [0, 1]
    )
    for bits in itertools.product([0, 1], repeat=5):
        intermediate, first_weights = run(parity, bits)
        outputs, second_weights = run(delay, intermediate)
        weights = np.multiply(first_weights, second_weights).tolist()
        assert run(parity.then(delay), bits) == (outputs, weights)


def test_clause_weight_depends_on_context(spark):
    expected_weights = {
        "What an idiot": 1,
        "What a total IDIOT!": 1.5,
        "You are an idiot.": 2,
        "Idiots, all of you.": 2,
        "Thank you. Stupid weather.": 1,
        "You are not an idiot.": 0.2,
        "Not clever but stupid.": 1,
        "Not that anyone asked, the plan is stupid.": 1,
        "The witness said the cyclist was a moron.": 0.1,
        'The sign read "Stop. Idiot." in red.': 0.1,
        'An open " quote\nMoron': 1,
        "I’ll kill you.": 4,
        "I will never hurt you.": 0.4,
        "Frost can kill seedlings.": 0,
        "We will. Kill the process.": 0,
        "An idiotic plan.": 0,
        generate_text(200_000, seed=0) + " fool": 1,
    }
    actual = collect_values(
        make_corpus(spark, expected_weights), ToxicityModel().matches("text")["weight"]
    )
    assert actual == pytest.approx(list(expected_weights.values()))


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_fit_falls_back_to_default_model_without_usable_labels(spark, texts):
    model = ToxicityModel.fit(
        make_corpus(spark, texts), make_labels(spark, [(0, None), (1, 0), (1, 1)])
    )
    assert model == ToxicityModel()
    test_texts = ["You idiot!", "You are not an idiot.", *EDGE_CASE_TEXTS]
    assert get_toxicity_flags(spark, model, test_texts) == [True] + [False] * (
        len(test_texts) - 1
    )


def test_fit_learns_toxic_stems_and_ignores_benign_cooccurring_and_seed_words(spark):
    def generate_insults(n):
        return generate_text(3, f"insults {n}", vocabulary=900).replace("w", "grob")

    toxic = [f"{generate_text(40, n)} {generate_insults(n)}" for n in range(60)]
    toxic += [
        f"{generate_text(40, n)} {generate_insults(n)} lighthouse"
        for n in range(60, 200)
    ]
    benign = [f"{generate_text(40, n)} dumb terminal grobian" for n in range(200, 260)]
    benign += [
        generate_text(40, n) + " lighthouse" * (n % 50 == 0) for n in range(260, 900)
    ]
    labels = [
        (n, int(n < len(toxic))) for n in range(len(toxic + benign + EDGE_CASE_TEXTS))
    ]
    docs = with_conflicting_columns(
        make_corpus(spark, toxic + benign + EDGE_CASE_TEXTS), "label", "words"
    )
    model = ToxicityModel.fit(docs.union(docs), make_labels(spark, labels * 2))

    suffixes = ["grobx groby grobz", "lighthouse " * 3, "dumb " * 3, "grobian " * 3]
    test_texts = [f"{generate_text(40, seed=-1)} {suffix}" for suffix in suffixes]
    assert get_toxicity_flags(spark, model, test_texts) == [True, False, False, False]


def test_model_precision_and_recall_on_held_out_documents(spark, data_root):
    input_dir = str(data_root / "sf0.1")
    scores_df = queries.query_toxicity_scores(spark, input_dir).filter(
        "held_out AND score BETWEEN 0 AND 1"
    )
    labeled_df = scores_df.join(inputs.read_labels(spark, input_dir, "toxic"), "doc_id")
    labels, predicted = np.array(
        collect_sorted_rows(labeled_df, "label", "predicted")
    ).T
    assert len(labels) > 1_000
    # Recall is limited because about 10% of the texts labeled toxic contain no abusive words.
    assert predicted[labels == 1].mean() >= 0.85
    assert labels[predicted == 1].mean() >= 0.97
