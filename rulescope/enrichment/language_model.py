"""Enrichment with a user-supplied language model, using three prompts per distinct abstract."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulescope.enrichment.inference import (
    PROMPTS_PER_CALL,
    Model,
    build_completion_column,
)
from rulescope.enrichment.rules import MISSING_SUMMARY_INPUT, MISSING_TOPIC_INPUT
from rulescope.functions import text
from rulescope.functions.dates import DATE_PATTERN, written_date
from rulescope.functions.expressions import let
from rulescope.functions.payloads import is_json, get_field_text
from rulescope.operators.joins import repartition_by_hash, join_lookup
from rulescope.storage.scratch import materialize
from rulescope.taxonomy import OTHER_TOPIC, TOPICS

# Instructions prepended to the abstract in each prompt.
SUMMARY_INSTRUCTION = "Summarize this regulation abstract in 2 sentences: "
ENTITY_INSTRUCTION = (
    "Reply with one JSON object and nothing else. Give it the members industry, affected_parties "
    "and compliance_deadline (as yyyy-mm-dd), each null unless this abstract states it: "
)
TOPIC_INSTRUCTION = (
    "Reply with the one label out of [{labels}] that best fits this abstract: "
)

# Fallback input for entity extraction when a document has no abstract.
MISSING_ENTITY_INPUT = "No abstract"


def build_summary_prompt() -> Column:
    """Build the summarization prompt for a row's abstract."""
    return _build_prompt(SUMMARY_INSTRUCTION, MISSING_SUMMARY_INPUT)


@dataclass(frozen=True)
class ModelEnricher:
    """Enricher that runs ``model`` once per distinct abstract, so duplicates get identical results.

    The raw entity response is stored in ``entities_json``; invalid JSON leaves the entities null.
    The topic is the label from ``topics`` (lowercase words) found in the response, or 'other' if
    there are zero or multiple matches. With ``tolerate_failures``, a failed prompt falls back to
    null entities, the 'other' topic or an empty summary.
    """

    model: Model
    topics: Sequence[str] = TOPICS
    tolerate_failures: bool = False
    prompts_per_call: int = PROMPTS_PER_CALL

    def __call__(self, rows: DataFrame) -> DataFrame:
        """Add the summary, the three entities and the topic of each row's abstract.

        Inference runs eagerly and is checkpointed, so reading the result does not call the model.
        """
        return _apply_per_distinct_abstract(
            rows, self._summarize, self._extract_entities, self._classify
        )

    def with_entities(self, rows: DataFrame) -> DataFrame:
        """Add only the entity columns, using one prompt per distinct abstract."""
        return _apply_per_distinct_abstract(rows, self._extract_entities)

    def _summarize(self, abstracts_df: DataFrame) -> DataFrame:
        summary = text.collapse_whitespace(
            F.coalesce(self._reply(build_summary_prompt()), F.lit(""))
        )
        return abstracts_df.withColumn("summary", summary)

    def _extract_entities(self, abstracts_df: DataFrame) -> DataFrame:
        response = self._reply(_build_prompt(ENTITY_INSTRUCTION, MISSING_ENTITY_INPUT))
        json_col = "entities_json"
        deadline_text = text.normalize_text(
            get_field_text(json_col, "compliance_deadline")
        )
        entities = {
            "industry": get_field_text(json_col, "industry"),
            "affected_parties": get_field_text(json_col, "affected_parties"),
            "compliance_deadline": let(
                text.extract_first_group(deadline_text, f"({DATE_PATTERN})"),
                written_date,
            ),
        }
        responses_df = abstracts_df.withColumn(json_col, response)
        return responses_df.withColumn(
            json_col, F.when(is_json(json_col), F.col(json_col))
        ).withColumns(entities)

    def _classify(self, abstracts_df: DataFrame) -> DataFrame:
        instruction = TOPIC_INSTRUCTION.format(labels=", ".join(self.topics))
        response = self._reply(_build_prompt(instruction, MISSING_TOPIC_INPUT))
        labels = F.array_intersect(text.tokenize(response), F.lit(list(self.topics)))
        topic = F.when(F.array_size("_labels") == 1, F.get("_labels", 0)).otherwise(
            OTHER_TOPIC
        )
        labeled_df = abstracts_df.withColumn("_labels", labels)
        return labeled_df.withColumn("primary_topic", topic).drop("_labels")

    def _reply(self, prompt: Column) -> Column:
        completion = build_completion_column(
            prompt, self.model, self.tolerate_failures, self.prompts_per_call
        )
        return completion["reply"]


def _apply_per_distinct_abstract(
    rows: DataFrame, *steps: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply the steps to the distinct abstracts, then join the new columns back to every row."""
    join_key = F.coalesce(F.sha2("abstract", 256), F.lit("missing"))
    keyed_df = materialize(rows.withColumn("_text_key", join_key))
    enriched_df = repartition_by_hash(
        keyed_df.select("_text_key", "abstract").distinct(), "_text_key"
    )
    for step in steps:
        enriched_df = step(enriched_df)
    return join_lookup(keyed_df, enriched_df.drop("abstract"), ["_text_key"]).drop(
        "_text_key"
    )


def _build_prompt(instruction: str, fallback: str) -> Column:
    return F.concat(F.lit(instruction), F.coalesce("abstract", F.lit(fallback)))
