"""Tests for models trained on the corpus, using held-out labels and model invariants."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from rulescope.learning.classifier import TopicClassifier, train_and_classify
from rulescope.learning.clusters import cluster_vectors
from rulescope.learning.embedding import TextEmbedder, learn_embeddings
from rulescope.queries import enrichment as queries
from rulescope.sources.inputs import Inputs
from rulescope.storage import tables
from rulescope.storage.scratch import create_local_dataframe
from rulescope.taxonomy import TOPICS
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    collect_sorted_rows,
)


def abstracts(spark, texts: dict):
    return create_local_dataframe(
        spark, "document_number string, abstract string", list(texts.items())
    )


def assert_stable_clusters(result_df, vectors: dict, clusters: int) -> dict:
    """Verify distances and convergence by brute force, and return each cluster's centroid."""
    doc_ids, assignments, distances = map(
        np.array, zip(*result_df.collect(), strict=True)
    )
    points = np.array([vectors[doc_id] for doc_id in doc_ids], dtype=np.float32).astype(
        float
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    centroids = {
        cluster: points[assignments == cluster].mean(axis=0)
        for cluster in set(assignments)
    }
    assert len(centroids) == clusters
    assert set(centroids) <= set(range(7))

    assigned_sq_dist = (
        (points - [centroids[cluster] for cluster in assignments]) ** 2
    ).sum(axis=1)
    min_sq_dist = np.min(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids.values()],
        axis=0,
    )
    assert distances == pytest.approx(assigned_sq_dist, abs=1e-9)
    assert np.mean(assigned_sq_dist <= min_sq_dist + 1e-12) >= 0.98
    assert len(set(zip(map(tuple, points), assignments, strict=True))) == len(
        set(map(tuple, points))
    )
    return centroids


def test_classifier_accuracy_on_held_out_documents(spark, data_root):
    predictions_df = queries.train_topic_classifier(spark, str(data_root / "sf0.01"))
    held_out = collect_sorted_rows(
        predictions_df.filter(F.col("split") == "test"), "label", "predicted_topic"
    )
    assert len(held_out) > 50
    assert np.mean([label == predicted for label, predicted in held_out]) >= 0.85


def test_every_abstract_with_a_token_is_classified_and_embedded(spark, awkward):
    predictions_df = queries.train_topic_classifier(spark, awkward)
    valid_df = predictions_df.filter(F.col("predicted_topic").isin(*TOPICS))
    assert_matches_sql(valid_df.drop("predicted_topic"), "labelled_abstracts", awkward)

    embeddings_df = queries.embed_abstracts(spark, awkward).filter(
        F.size("embedding") == 32
    )
    assert_rows_equal(
        embeddings_df.drop("embedding"),
        predictions_df.select("document_number", "label"),
    )


def test_classifier_trains_without_test_labels_and_is_saved(spark, warehouse):
    texts = {
        "1": "bank loan",
        "2": "wage pay",
        "3": "bank",
        "4": "wage",
        "5": "bank",
        "6": "?!",
    }
    labels = [
        ("1", "finance"),
        ("1", "junk"),
        ("2", "labor"),
        ("2", "labor"),
        ("5", "healthcare"),
    ]
    labels += [("3", "labor"), ("3", "other"), ("6", "other"), ("9", "other")]
    predictions_df = train_and_classify(
        warehouse, abstracts(spark, texts), make_df(spark, tables.TOPIC_LABELS, labels)
    )
    assert collect_sorted_rows(predictions_df) == [
        ("1", "finance", "train", "finance"),
        ("2", "labor", "train", "labor"),
        ("3", None, "unlabelled", "finance"),
        ("4", None, "unlabelled", "labor"),
        ("5", "healthcare", "test", "finance"),
    ]
    assert collect_sorted_rows(warehouse.read(tables.CLASSIFIER_ACCURACY)) == [
        ("test", 1, 0),
        ("train", 2, 1),
    ]
    new_predictions_df = TopicClassifier.load(warehouse).predict(
        abstracts(spark, {"7": "Overtime PAY"})
    )
    assert new_predictions_df.first().predicted_topic == "labor"


@pytest.mark.parametrize(
    ("labels", "topic"), [([], "other"), ([("1", "labor")], "labor")]
)
def test_classifier_handles_fewer_than_two_topics(spark, warehouse, labels, topic):
    documents_df = abstracts(spark, {"1": "wage", "2": "bank"})
    predictions_df = train_and_classify(
        warehouse, documents_df, make_df(spark, tables.TOPIC_LABELS, labels)
    )
    assert collect_sorted_rows(predictions_df, "predicted_topic") == [(topic,)] * 2


def test_embedding_nearest_neighbours_share_labels(spark, data_root):
    embeddings_df = queries.embed_abstracts(spark, str(data_root / "sf0.01")).dropna(
        subset="label"
    )
    vectors, labels = map(
        np.array,
        zip(*collect_sorted_rows(embeddings_df, "embedding", "label"), strict=True),
    )
    assert vectors.shape[1] == 32
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(1, abs=1e-5)
    nearest_indices = (vectors @ vectors.T - 9 * np.eye(len(vectors))).argmax(axis=1)
    assert np.mean(labels[nearest_indices] == labels) >= 0.75


def test_saved_embedder_maps_new_texts_to_same_vector_space(spark, warehouse):
    texts = {
        "a": "Bank loan loan",
        "b": "bank, LOAN; loan",
        "c": "wage pay",
        "d": "",
        "e": None,
    }
    embeddings_df = learn_embeddings(warehouse, abstracts(spark, texts))
    train_vectors = dict(
        collect_sorted_rows(embeddings_df, "document_number", "embedding")
    )
    assert set(train_vectors) == {"a", "b", "c"}
    assert train_vectors["a"] == train_vectors["b"]

    new_df = abstracts(
        spark, {"same": texts["a"], "near": "pay", "unknown": "zebra", "none": None}
    )
    embedding = TextEmbedder.load(warehouse).embed("abstract")
    new_vectors = dict(new_df.select("document_number", embedding).collect())
    assert new_vectors["same"] == train_vectors["a"]
    assert np.dot(new_vectors["near"], train_vectors["c"]) > np.dot(
        new_vectors["near"], train_vectors["a"]
    )
    assert new_vectors["unknown"] == new_vectors["none"] == [0.0] * 32


def test_large_vocabulary_retains_rare_terms(spark, warehouse):
    def make_common_text(index: int) -> str:
        return " ".join(f"w{n}" for n in range(index % 10, 110_000, 10))

    texts = {f"{n}1": make_common_text(n) for n in range(20)} | {
        "r1": "zeolite zircon",
        "r2": "zeolite yam",
    }
    labels = [(doc_id, "labor" if "r" in doc_id else "finance") for doc_id in texts]
    documents_df = abstracts(spark, texts)
    train_and_classify(
        warehouse, documents_df, make_df(spark, tables.TOPIC_LABELS, labels)
    )
    predictions_df = TopicClassifier.load(warehouse).predict(
        abstracts(spark, {"new": "zircon yam"})
    )
    assert predictions_df.first().predicted_topic == "labor"

    embedding = TextEmbedder.learn(warehouse, documents_df).embed("abstract")
    query_df = abstracts(
        spark, {"a": "zircon", "b": "zeolite zircon", "c": make_common_text(0)}
    )
    term_vector, related_vector, unrelated_vector = (
        np.array(v) for (v,) in query_df.select(embedding).collect()
    )
    assert term_vector @ related_vector > 0.5 > abs(term_vector @ unrelated_vector)


def test_generated_vectors_converge_to_seven_clusters(spark, data_root):
    input_dir = str(data_root / "sf0.01")
    vectors = dict(Inputs(spark, input_dir).read(tables.ABSTRACT_VECTORS).collect())
    assert_stable_clusters(
        queries.cluster_abstracts(spark, input_dir), vectors, clusters=7
    )


@pytest.mark.parametrize(
    ("distinct", "copies"), [(1, 5), (3, 5), (7, 20_000), (300, 0)]
)
def test_no_empty_clusters_given_enough_distinct_vectors(
    spark, warehouse, distinct, copies
):
    distinct_vectors = np.random.default_rng(0).normal(size=(distinct, 32)).tolist()
    vectors = {
        f"d{n}": vector
        for n, vector in enumerate(distinct_vectors + distinct_vectors[:1] * copies)
    }
    rows = [*vectors.items(), ("short", [1.0]), ("nan", [float("nan")] * 32)]
    result_df = cluster_vectors(
        warehouse, make_df(spark, tables.ABSTRACT_VECTORS, rows)
    )

    centroids = assert_stable_clusters(result_df, vectors, clusters=min(distinct, 7))
    stored_centroids = warehouse.read(tables.CLUSTER_CENTRES).collect()
    assert sum(row.size for row in stored_centroids) == len(vectors)
    for row in stored_centroids:
        assert row.centre == pytest.approx(centroids[row.cluster])
