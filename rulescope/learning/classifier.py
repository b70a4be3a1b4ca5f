"""A topic classifier trained on manual labels, using complement naive Bayes over term counts.

Complement naive Bayes (Rennie et al., 2003) is robust to class imbalance and trains in one pass.
Feature hashing maps tokens into a fixed space, so none are dropped regardless of vocabulary size.
"""

import logging
from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulescope.enrichment.rules import with_entities, with_summary
from rulescope.functions import text
from rulescope.learning.labels import with_labels
from rulescope.storage import files
from rulescope.storage.scratch import materialize
from rulescope.storage.tables import (
    CLASSIFIER_ACCURACY,
    CLASSIFIER_TOPICS,
    TOPIC_PREDICTIONS,
)
from rulescope.storage.warehouse import Warehouse
from rulescope.taxonomy import OTHER_TOPIC

# Hold out documents whose number ends in one of these digits to keep the split deterministic.
TEST_SPLIT_SUFFIXES = ("0", "5")

_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class TopicClassifier:
    """A persisted topic classifier. No model is fitted when there are fewer than two topics."""

    topics: list[str]
    vectorizer: CountVectorizerModel | None = None
    model: NaiveBayesModel | None = None

    @classmethod
    def train(cls, warehouse: Warehouse, examples: DataFrame) -> "TopicClassifier":
        """Fit on the ``abstract`` and ``label`` columns, then save and reload the classifier."""
        label_counts = sorted(examples.groupBy("label").count().collect())
        topics = [topic for topic, _ in label_counts]
        if len(topics) > 1:
            label_index = F.array_position(F.lit(topics), F.col("label")) - 1
            encoded = examples.withColumns(
                {"_tokens": _features(), "label": label_index}
            )
            # vocabSize covers all features. Indexing only observed ones avoids over-smoothing.
            vectorizer = CountVectorizer(
                inputCol="_tokens", outputCol="features", vocabSize=text.TOKEN_FEATURES
            ).fit(encoded)
            model = NaiveBayes(modelType="complement").fit(
                vectorizer.transform(encoded)
            )
            vectorizer.write().overwrite().save(_model_path(warehouse, "vocabulary"))
            model.write().overwrite().save(_model_path(warehouse, "weights"))
        topic_rows = [(index, *row) for index, row in enumerate(label_counts)]
        warehouse.replace_with(CLASSIFIER_TOPICS, topic_rows)
        return cls.load(warehouse)

    @classmethod
    def load(cls, warehouse: Warehouse) -> "TopicClassifier":
        """Load the classifier that ``train`` saved to the warehouse."""
        topics = [
            row.topic for row in sorted(warehouse.read(CLASSIFIER_TOPICS).collect())
        ]
        if len(topics) < 2:
            return cls(topics or [OTHER_TOPIC])
        return cls(
            topics,
            CountVectorizerModel.load(_model_path(warehouse, "vocabulary")),
            NaiveBayesModel.load(_model_path(warehouse, "weights")),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``predicted_topic`` column, defaulting to 'other' for abstracts with no tokens."""
        tokenized = df.withColumn("_tokens", _features())
        if self.model is None:
            scored = tokenized.withColumn("prediction", F.lit(0))
        else:
            scored = self.model.transform(self.vectorizer.transform(tokenized))
        predicted_label = F.get(F.lit(self.topics), F.col("prediction").cast("int"))
        topic = F.when(F.size("_tokens") > 0, predicted_label).otherwise(OTHER_TOPIC)
        return scored.select(*df.columns, topic.alias("predicted_topic"))

    def enrich(self, df: DataFrame) -> DataFrame:
        """Enrich rows with the predicted topic and the rule-based summary and entities."""
        classified = self.predict(df).withColumnRenamed(
            "predicted_topic", "primary_topic"
        )
        return with_entities(with_summary(classified))


def train_and_classify(
    warehouse: Warehouse, documents: DataFrame, topic_labels: DataFrame
) -> DataFrame:
    """Train on the labelled documents outside the test split, then classify every abstract.

    Stores the model, the predictions and the accuracy per split, and returns the predictions.
    """
    split = (
        F.when(F.col("label").isNull(), "unlabelled")
        .when(F.substring("document_number", -1, 1).isin(*TEST_SPLIT_SUFFIXES), "test")
        .otherwise("train")
    )
    abstracts = documents.select("document_number", "abstract").filter(
        text.has_token("abstract")
    )
    dataset = materialize(
        with_labels(abstracts, topic_labels).withColumn("split", split)
    )
    classifier = TopicClassifier.train(
        warehouse, dataset.filter(F.col("split") == "train")
    )
    predictions = warehouse.replace(TOPIC_PREDICTIONS, classifier.predict(dataset))
    for score in warehouse.replace(
        CLASSIFIER_ACCURACY, accuracy(predictions)
    ).collect():
        _LOG.info(
            "Accuracy on %d %s rows: %.3f", score.row_count, score.split, score.accuracy
        )
    return predictions


def accuracy(predictions: DataFrame) -> DataFrame:
    """Compute accuracy on the labelled rows of the train and test splits."""
    is_correct = (F.col("predicted_topic") == F.col("label")).cast("double")
    return (
        predictions.filter(F.col("label").isNotNull())
        .groupBy("split")
        .agg(F.count("*").alias("row_count"), F.avg(is_correct).alias("accuracy"))
    )


def _features() -> Column:
    return text.hashed_tokens(F.coalesce("abstract", F.lit(""))).cast("array<string>")


def _model_path(warehouse: Warehouse, artifact: str) -> str:
    return files.join(warehouse.root, "topic_classifier", artifact)
