"""Tests for offline rule-based enrichment and inference with a caller-supplied model."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from rulescope.enrichment.inference import InferenceResult, run_inference, try_model
from rulescope.enrichment.language_model import (
    ENTITY_INSTRUCTION,
    SUMMARY_INSTRUCTION,
    ModelEnricher,
)
from rulescope.enrichment.rules import RuleEnricher, WordListClassifier
from rulescope.queries.enrichment import enrich_with_language_model
from rulescope.storage import tables
from rulescope.storage.scratch import create_local_dataframe
from rulescope.taxonomy import TOPICS
from tests.awkward import TOPIC_TERMS
from tests.support import CallLog, assert_rows_equal, make_df, collect_sorted_rows

ENRICHMENT_COLUMNS = (
    "summary",
    "industry",
    "affected_parties",
    "compliance_deadline",
    "primary_topic",
)


def abstracts(spark, *texts):
    return create_local_dataframe(
        spark, "id int, abstract string", list(enumerate(texts))
    )


def collect_enrichments(df):
    return [row[1:] for row in collect_sorted_rows(df, "id", *ENRICHMENT_COLUMNS)]


def test_rule_enricher_scans_entire_abstract(spark):
    suffix = "Wage requirements for plan sponsors in the AIR sector are required by May 1, 2026"
    long_abstract = "One!  Two?\nThree. " + "filler " * 50_000 + suffix
    df = abstracts(spark, long_abstract, None, "", "privacy")
    assert collect_enrichments(
        RuleEnricher(make_df(spark, tables.TOPIC_TERMS, TOPIC_TERMS))(df)
    ) == [
        ("One! Two?", "air", "plan sponsors", date(2026, 5, 1), "labor"),
        ("No abstract available", None, None, None, "other"),
        ("", None, None, None, "other"),
        ("privacy", None, None, None, "healthcare"),
    ]


def test_word_list_over_inline_limit_gives_same_classification(spark, built):
    terms_df = make_df(spark, tables.TOPIC_TERMS, TOPIC_TERMS)
    bronze_df = built.read(tables.BRONZE)
    join_classifier = WordListClassifier(terms_df, inline_limit=2)
    inline_classifier = WordListClassifier(terms_df)
    assert_rows_equal(join_classifier(bronze_df), inline_classifier(bronze_df))


def shouting_model(prompts):
    if "bad" in prompts:
        raise ValueError("refused")
    return [prompt.upper() for prompt in prompts]


def test_inference_error_fails_job_unless_tolerated(spark):
    df = abstracts(spark, "a", None, "bad", "b", "c")
    with pytest.raises(Exception, match="refused"):
        run_inference(df, F.col("abstract"), shouting_model).collect()

    responses_df = run_inference(
        df, F.col("abstract"), shouting_model, True, prompts_per_call=3
    )
    assert collect_sorted_rows(responses_df, "id", "reply", "error") == [
        (0, "A", None),
        (1, None, None),
        (2, None, "ValueError: refused"),
        (3, "B", None),
        (4, "C", None),
    ]


def test_missing_response_does_not_misalign_results():
    results = try_model(
        lambda prompts: [p for p in prompts if p != "b"], ["a", "b", "c"]
    )
    assert [result.reply for result in results] == ["a", None, "c"]
    assert results[1] == InferenceResult(
        None, "ValueError: The model gave 0 replies to 1 prompts"
    )


def test_model_enricher_deduplicates_prompts_and_handles_malformed_responses(
    spark, tmp_path
):
    calls = CallLog(tmp_path / "calls")
    # Synthetic (entities, topic) responses, keyed by abstract.
    responses = {
        "good": (
            '{"industry": "banks", "compliance_deadline": "by March 5, 2025"}',
            " Finance.\n",
        ),
        "prose": ("Sure! Here is the JSON.", "astrology"),
        "list": (
            '{"affected_parties": ["a", "b"], "compliance_deadline": "soon"}',
            "labor",
        ),
        "No abstract": ("```json\n{}\n```", None),
        "general": (None, "other"),
    }

    def fake_model(prompts):
        calls.add(*prompts)
        for prompt in prompts:
            text = prompt.rpartition(": ")[2]
            if prompt.startswith(SUMMARY_INSTRUCTION):
                yield f"About {text}."
            else:
                yield responses[text][not prompt.startswith(ENTITY_INSTRUCTION)]

    enriched_df = ModelEnricher(fake_model)(
        abstracts(spark, "good", "good", "prose", "list", None, None)
    )
    assert enriched_df.count() == 6
    assert collect_enrichments(enriched_df) == [
        *[("About good.", "banks", None, date(2025, 3, 5), "finance")] * 2,
        ("About prose.", None, None, None, "other"),
        ("About list.", None, '["a","b"]', None, "labor"),
        *[("About No abstract available.", None, None, None, "other")] * 2,
    ]
    assert len(calls.values()) == len(set(calls.values())) == 12


def test_entity_extraction_uses_one_prompt_and_preserves_full_json(spark, tmp_path):
    calls = CallLog(tmp_path / "calls")
    response = '{"compliance_deadline": "90 days from now"}'

    def fake_model(prompts):
        calls.add(*prompts)
        return [response] * len(prompts)

    entities_df = ModelEnricher(fake_model).with_entities(abstracts(spark, "text"))
    assert collect_sorted_rows(entities_df, "entities_json", "compliance_deadline") == [
        (response, None)
    ]
    assert calls.values() == [ENTITY_INSTRUCTION + "text"]


def test_response_with_multiple_topics_falls_back_to_other(spark):
    def echo_model(prompts):
        return [prompt.rpartition(": ")[2] for prompt in prompts]

    enriched_df = ModelEnricher(echo_model)(
        abstracts(spark, "Not finance; this is labor.", "Labor, labor")
    )
    assert collect_sorted_rows(enriched_df, "id", "primary_topic") == [
        (0, "other"),
        (1, "labor"),
    ]


def test_model_enrichment_preserves_all_bronze_rows(spark, awkward, built):
    silver_df = enrich_with_language_model(spark, awkward)
    bronze_df = built.read(tables.BRONZE).drop("agencies_json")
    assert_rows_equal(silver_df.select(*bronze_df.columns), bronze_df)
    assert silver_df.filter(
        F.isnull("summary") | ~F.col("primary_topic").isin(*TOPICS)
    ).isEmpty()
    assert ("retail banking",) in collect_sorted_rows(silver_df, "industry")
    assert silver_df.filter(F.isnull("entities_json")).isEmpty()
