"""Test each stage on seeded cases and edge-case rows, and the full pipeline on generated data."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rulescope.storage.scratch import create_local_dataframe
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import collect_sorted_rows

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
PASSAGE = generate_text(60, seed="passage")
PLANTED_TEXTS = {
    100: generate_text(200, seed=0),
    101: generate_text(200, seed=1) + " and a tail",
    102: f"{generate_text(200, seed=102)}\n{PASSAGE}",
    103: f"{PASSAGE}\n{generate_text(200, seed=103)}",
    104: generate_text(200, seed=104).replace(" ", "### "),
    105: generate_text(200, seed=2)[:500],
    106: generate_text(30_000, seed=106, vocabulary=10**7),
    107: None,
}
STAGE_OUTPUT_COLUMNS = [
    "original",
    "topic",
    "n_tokens",
    "sampled",
    "kept_text",
    "token_ids",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("labels")
    labels = [(n, int(n < 45), 0) for n in range(60)]
    labels_df = create_local_dataframe(
        spark, "doc_id bigint, quality int, toxic int", labels
    )
    labels_df.write.parquet(str(input_dir / "labels.parquet"))
    return str(input_dir)


@pytest.fixture(scope="module")
def docs(spark):
    texts = {
        n: generate_text(200, seed=n).replace(" ", " " if n < 45 else "$$$ ")
        for n in range(60)
    }
    rows = [
        (
            n,
            text,
            ["en", "de", None][n % 3],
            ["a", "a", "a", None][n % 4],
            text and len(text),
        )
        for n, text in (texts | PLANTED_TEXTS).items()
    ]
    return with_conflicting_columns(
        create_local_dataframe(spark, SCHEMA, [*rows, rows[5]]), *STAGE_OUTPUT_COLUMNS
    )


def get_dropped_ids(input_df, result_df) -> set[int]:
    assert result_df.dtypes == input_df.dtypes
    return {n for (n,) in collect_sorted_rows(input_df, "doc_id")} - {
        n for (n,) in collect_sorted_rows(result_df, "doc_id")
    }


def test_filter_quality_drops_low_quality_documents(spark, docs, folder):
    filtered_df = corpus_pipeline.filter_quality(spark, docs, folder)
    assert get_dropped_ids(docs, filtered_df) - {107} == {*range(45, 60), 104}


def test_drop_duplicates_keeps_one_document_per_group(spark, docs, folder):
    deduplicated_df = corpus_pipeline.drop_duplicates(spark, docs, folder)
    assert get_dropped_ids(docs, deduplicated_df) == {100, 101}
    assert deduplicated_df.where("doc_id = 5").count() == 1


def test_cut_repeats_removes_repeated_text_and_updates_lengths(spark, docs, folder):
    cleaned_df = corpus_pipeline.cut_repeats(spark, docs, folder)
    assert get_dropped_ids(docs, cleaned_df) == {100, 105}
    assert set(collect_sorted_rows(cleaned_df)) - set(collect_sorted_rows(docs)) == {
        (doc_id, text, *rest[:2], len(text), *rest[3:])
        for doc_id, text in {
            101: " and a tail",
            103: "\n" + generate_text(200, seed=103),
        }.items()
        for _, _, *rest in collect_sorted_rows(docs.where(F.col("doc_id") == doc_id))
    }


def test_mix_sources_samples_rows_without_modifying_them(spark, docs, folder):
    mixed_df = corpus_pipeline.mix_sources(spark, docs, folder)
    assert 0 < len(get_dropped_ids(docs, mixed_df)) < 60
    assert set(collect_sorted_rows(mixed_df)) < set(collect_sorted_rows(docs))


def test_every_row_is_encoded_and_round_trips(spark, docs, folder):
    encoded_df = corpus_pipeline.encode(spark, docs, folder)
    assert (
        encoded_df.where("round_trips AND n_tokens = size(token_ids)").count()
        == docs.count()
    )


def test_pipeline_handles_empty_corpus(spark, folder):
    create_local_dataframe(spark, SCHEMA, []).write.parquet(
        f"{folder}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, folder).isEmpty()


def test_pipeline_end_to_end_on_generated_documents(spark, data_root):
    result = corpus_pipeline.run(spark, str(data_root / "sf0.001")).toPandas()
    assert 60 < len(result) < 140
    assert result["doc_id"].is_unique and result["round_trips"].all()
