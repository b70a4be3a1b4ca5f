"""Manual topic labels and evaluation of assigned topics against them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rulescope.operators.joins import join_large
from rulescope.taxonomy import TOPICS


def get_consistent_labels(topic_labels: DataFrame) -> DataFrame:
    """Return the ``label`` of each document whose valid labels all agree."""
    return (
        topic_labels.filter(F.col("topic").isin(*TOPICS))
        .groupBy("document_number")
        .agg(F.min("topic").alias("label"), F.max("topic").alias("last"))
        .filter(F.col("label") == F.col("last"))
        .drop("last")
    )


def with_labels(documents: DataFrame, topic_labels: DataFrame) -> DataFrame:
    """Add a ``label`` column, which is null for documents with missing or conflicting labels."""
    return join_large(
        documents, get_consistent_labels(topic_labels), ["document_number"], "left"
    )


def compute_confusion_matrix(
    documents: DataFrame, topic_labels: DataFrame
) -> DataFrame:
    """Compute the label-topic confusion matrix. The diagonal shares are recall and precision."""
    matrix = (
        join_large(documents, get_consistent_labels(topic_labels), ["document_number"])
        .groupBy("label", "primary_topic")
        .agg(F.count("*").alias("document_count"))
    )
    count = F.col("document_count")
    return matrix.withColumns(
        {
            "share_of_label": count / F.sum(count).over(Window.partitionBy("label")),
            "share_of_topic": count
            / F.sum(count).over(Window.partitionBy("primary_topic")),
        }
    )
