"""Queries that summarize, classify and embed abstracts.

Queries that need a language model accept it as ``model`` and default to a dry-run stub.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulescope.enrichment import rules
from rulescope.enrichment.dry_run import DigestModel, extractive_model
from rulescope.enrichment.inference import Model, run_inference
from rulescope.enrichment.language_model import ModelEnricher, build_summary_prompt
from rulescope.learning.classifier import train_and_classify
from rulescope.learning.clusters import cluster_vectors
from rulescope.learning.embedding import learn_embeddings
from rulescope.learning.labels import compute_confusion_matrix, with_labels
from rulescope.operators.documents import enrich_documents
from rulescope.operators.joins import spread_scan
from rulescope.plans.lineage import Lineage
from rulescope.sources.inputs import Inputs
from rulescope.storage import tables
from rulescope.storage.warehouse import Warehouse

_DIGEST_MODEL = DigestModel()
_SHORT_CONTEXT_MODEL = DigestModel(max_prompt_length=2_000)


def summarize_abstracts(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each current document using the first two sentences of its abstract."""
    return rules.with_summary(Lineage(spark, folder).current).select(
        "document_number", "summary"
    )


def extract_entities(
    spark: SparkSession, folder: str, model: Model | None = None
) -> DataFrame:
    """Extract each abstract's industry, affected parties and deadline with regexes or a model."""
    extract = (
        rules.with_entities if model is None else ModelEnricher(model).with_entities
    )
    return extract(Lineage(spark, folder).current).select(
        "document_number", *rules.ENTITY_PATTERNS
    )


def classify_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the keyword-based topic and matched term count for each current document."""
    lineage = Lineage(spark, folder)
    classifier = rules.WordListClassifier(lineage.inputs.read(tables.TOPIC_TERMS))
    return classifier(lineage.current).select(
        "document_number", "primary_topic", "matched_terms"
    )


def complete_prompts(
    spark: SparkSession, folder: str, model: Model = _DIGEST_MODEL
) -> DataFrame:
    """Run the summary prompt for every bronze row. A failed model call fails the job."""
    return _materialize_replies(spark, folder, model, tolerate_failures=False).drop(
        "error"
    )


def try_complete_prompts(
    spark: SparkSession, folder: str, model: Model = _SHORT_CONTEXT_MODEL
) -> DataFrame:
    """Run the summary prompt for every bronze row, flagging failed calls instead of raising."""
    responses = _materialize_replies(spark, folder, model, tolerate_failures=True)
    return responses.withColumn("failed", F.isnotnull("error")).drop("error")


def enrich_with_language_model(
    spark: SparkSession, folder: str, model: Model = extractive_model
) -> DataFrame:
    """Build the silver table with summaries, entities and topics from a language model."""
    silver = enrich_documents(Lineage(spark, folder).bronze, ModelEnricher(model))
    return Warehouse.scratch(spark).replace(tables.SILVER, silver).drop("agencies_json")


def train_topic_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train a classifier on manual labels and predict a topic for every abstract."""
    lineage = Lineage(spark, folder)
    labels = lineage.inputs.read(tables.TOPIC_LABELS)
    return train_and_classify(Warehouse.scratch(spark), lineage.current, labels)


def topic_label_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the confusion matrix of keyword-based topics against manual labels."""
    lineage = Lineage(spark, folder)
    return compute_confusion_matrix(
        lineage.documents, lineage.inputs.read(tables.TOPIC_LABELS)
    )


def embed_abstracts(spark: SparkSession, folder: str) -> DataFrame:
    """Embed each abstract with a model trained on the corpus, adding its label for evaluation."""
    lineage = Lineage(spark, folder)
    vectors = learn_embeddings(Warehouse.scratch(spark), lineage.abstracts).drop(
        "abstract_sha256"
    )
    return with_labels(vectors, lineage.inputs.read(tables.TOPIC_LABELS))


def cluster_abstracts(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each abstract embedding to one of seven clusters, with its distance to the centroid."""
    vectors = spread_scan(Inputs(spark, folder).read(tables.ABSTRACT_VECTORS))
    return cluster_vectors(Warehouse.scratch(spark), vectors)


def _materialize_replies(
    spark: SparkSession, folder: str, model: Model, tolerate_failures: bool
) -> DataFrame:
    responses = run_inference(
        Lineage(spark, folder).bronze, build_summary_prompt(), model, tolerate_failures
    )
    return Warehouse.scratch(spark).replace(tables.MODEL_REPLIES, responses)
