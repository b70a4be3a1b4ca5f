"""Tests that streams match batch results regardless of batching, ordering, replays and restarts."""

import random
from datetime import datetime
from pathlib import Path

import pytest

from rulescope.enrichment.dry_run import extractive_model
from rulescope.enrichment.language_model import ModelEnricher
from rulescope.enrichment.rules import RuleEnricher
from rulescope.learning.embedding import TextEmbedder, learn_embeddings
from rulescope.operators.rollup import format_gold_for_export
from rulescope.plans.upkeep import catch_up
from rulescope.sources.inputs import Inputs
from rulescope.sources.landing import Load
from rulescope.storage import tables
from rulescope.streaming import companies, documents, layers, merge
from rulescope.streaming.feed import Feed
from tests.awkward import TOPIC_TERMS, generate_edge_case_tables
from tests.support import (
    CallLog,
    assert_matches_sql,
    assert_rows_equal,
    make_document,
    make_df,
    make_landing_row,
    collect_sorted_rows,
    write_inputs,
    get_last_write_plan,
)

LATER_TIMESTAMP = datetime(2025, 1, 1)


@pytest.fixture
def inputs(spark, tmp_path) -> Inputs:
    return Inputs(
        spark, write_inputs(tmp_path / "inputs", {tables.TOPIC_TERMS: TOPIC_TERMS})
    )


def append_input_rows(inputs, table, *rows) -> None:
    write_inputs(inputs.folder, {table: rows})


def remove_last_commits(warehouse) -> None:
    """Delete each stream's last checkpoint commit to simulate a crash between write and commit."""
    for commits_dir in Path(warehouse.root).glob("checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_in_batches(warehouse, inputs, table, run_stream, batches=2) -> None:
    """Append the edge-case rows in randomized batches, processing and then replaying each batch."""
    rows = generate_edge_case_tables()[table]
    random.Random(2).shuffle(rows)
    for n in range(batches):
        append_input_rows(inputs, table, *rows[n::batches])
        run_stream()
        remove_last_commits(warehouse)
        run_stream()


def silver_feed(inputs) -> Feed:
    enricher = RuleEnricher(inputs.read(tables.TOPIC_TERMS))
    return layers.enriched_feed(Feed.of_input(inputs, tables.LANDING), enricher)


def list_data_files(warehouse, table) -> set[Path]:
    return set(Path(warehouse.path(table)).rglob("*.parquet"))


def test_landing_stream_matches_batch_result(warehouse, inputs, awkward):
    def run_stream():
        layers.start_landing_stream(
            warehouse, Feed.of_input(inputs, tables.LANDING)
        ).awaitTermination()

    run_in_batches(warehouse, inputs, tables.LANDING, run_stream)
    load = Load(warehouse.read(tables.LANDING), warehouse.read(tables.QUARANTINE))
    assert_matches_sql(load.receipts().drop("result_count"), "stream_landing", awkward)


def test_exposure_stream_matches_batch_result(warehouse, inputs, awkward, built):
    def run_stream():
        handler = documents.make_exposure_handler(built.read(tables.LISTED_MEMBERS))
        documents.start_documents_stream(
            warehouse, silver_feed(inputs), [handler]
        ).awaitTermination()

    run_in_batches(warehouse, inputs, tables.LANDING, run_stream)
    assert_matches_sql(warehouse.read(tables.EXPOSURE), "company_exposure", awkward)


def test_industries_stream_matches_batch_result(spark, warehouse, inputs, awkward):
    characteristics_df = Inputs(spark, awkward).read(tables.COMPANY_CHARACTERISTICS)

    def run_stream():
        changes_feed = Feed.of_input(inputs, tables.COMPANY_CHANGES)
        companies.start_industries_stream(
            warehouse, changes_feed, characteristics_df, 20
        ).awaitTermination()

    run_in_batches(warehouse, inputs, tables.COMPANY_CHANGES, run_stream, batches=3)
    assert_matches_sql(
        warehouse.read(tables.INDUSTRIES), "stream_industry_reference", awkward
    )


def test_filing_counts_stream_matches_batch_result(warehouse, inputs, awkward, built):
    def run_stream():
        reports_feed = Feed.of_input(inputs, tables.REPORT_INDEX)
        members_df = built.read(tables.LISTED_MEMBERS)
        companies.start_filing_counts_stream(
            warehouse, reports_feed, members_df
        ).awaitTermination()

    run_in_batches(warehouse, inputs, tables.REPORT_INDEX, run_stream)
    counts_df = companies.get_filing_counts(warehouse, built.read(tables.DOCUMENTS))
    assert_matches_sql(counts_df, "stream_filing_counts", awkward)


def test_model_is_called_only_for_new_rows(warehouse, inputs, tmp_path):
    calls = CallLog(tmp_path / "calls")

    def logging_model(prompts):
        calls.add(*prompts)
        return extractive_model(prompts)

    for abstract in ("First.", "Second."):
        append_input_rows(
            inputs,
            tables.LANDING,
            make_landing_row(make_document("a", abstract=abstract)),
        )
        landing_feed = Feed.of_input(inputs, tables.LANDING)
        layers.start_silver_stream(
            warehouse, landing_feed, ModelEnricher(logging_model)
        ).awaitTermination()
        remove_last_commits(warehouse)
    assert len(calls.values()) == 6
    assert collect_sorted_rows(warehouse.read(tables.SILVER), "summary") == [
        ("First.",),
        ("Second.",),
    ]


def test_micro_batch_rewrites_only_affected_files(spark, warehouse, inputs):
    member = {"regulatory_category": "Financial Services", "primary_ticker": "T"}
    members_df = make_df(spark, tables.LISTED_MEMBERS, [member])
    handlers = [
        documents.make_exposure_handler(members_df),
        documents.make_search_handler(),
    ]
    derived_tables = (tables.EXPOSURE, tables.SEARCH_POSTINGS, tables.SEARCH_DOCUMENTS)

    def ingest_and_get_rewrite_ratios(*pages) -> list[float]:
        files_before = [list_data_files(warehouse, table) for table in derived_tables]
        append_input_rows(inputs, tables.LANDING, *pages)
        documents.start_documents_stream(
            warehouse, silver_feed(inputs), handlers
        ).awaitTermination()
        files_removed = [
            before - list_data_files(warehouse, table)
            for before, table in zip(files_before, derived_tables)
        ]
        return [
            len(removed) / max(len(before), 1)
            for removed, before in zip(files_removed, files_before)
        ]

    corpus = [make_document(f"2024-{n}") for n in range(40_000, 43_000)]
    ingest_and_get_rewrite_ratios(make_landing_row(*corpus))
    stale_page = make_landing_row(
        make_document("2024-40001", abstract="Draft"), at=datetime(2020, 1, 1)
    )
    assert ingest_and_get_rewrite_ratios(
        make_landing_row(*corpus[:9]),
        make_landing_row(*corpus[::99], at=LATER_TIMESTAMP),
        stale_page,
    ) == [0, 0, 0]
    correction = make_document("2024-40001", abstract="wage")
    exposure_ratio, postings_ratio, _ = ingest_and_get_rewrite_ratios(
        make_landing_row(correction, at=LATER_TIMESTAMP)
    )
    assert 0 < exposure_ratio < 0.1 and 0 < postings_ratio < 0.25


def test_vectors_update_after_abstract_changes_and_model_retraining(
    spark, warehouse, inputs
):
    training_df = make_df(
        spark, tables.DOCUMENTS, [{"abstract": t} for t in ("bank loan", "wage pay")]
    )
    TextEmbedder.learn(warehouse, training_df)
    embedded_batches = []

    class CountingEmbedder(TextEmbedder):
        def embed_abstracts(self, df):
            embedded_batches.append(
                "".join(
                    number for (number,) in collect_sorted_rows(df, "document_number")
                )
            )
            return TextEmbedder(self.terms, self.vectors).embed_abstracts(df)

    def ingest_and_get_document_numbers(*pages) -> str:
        if pages:
            append_input_rows(inputs, tables.LANDING, *pages)
        handler = documents.make_vector_handler(CountingEmbedder.load(warehouse))
        documents.start_documents_stream(
            warehouse, silver_feed(inputs), [handler]
        ).awaitTermination()
        vectors_df, documents_df = map(
            warehouse.read, (tables.LEARNED_VECTORS, tables.DOCUMENTS)
        )
        assert_rows_equal(
            vectors_df, TextEmbedder.load(warehouse).embed_abstracts(documents_df)
        )
        return "".join(
            number for (number,) in collect_sorted_rows(vectors_df, "document_number")
        )

    initial_docs = [make_document(number, abstract="bank") for number in "abcd"]
    assert ingest_and_get_document_numbers(make_landing_row(*initial_docs)) == "abcd"
    updated_docs = [
        make_document("b", abstract="pay"),
        make_document("c", abstract="?"),
    ]
    updated_docs.append({**initial_docs[0], "title": "New"})
    assert (
        ingest_and_get_document_numbers(
            make_landing_row(*updated_docs, initial_docs[3], at=LATER_TIMESTAMP)
        )
        == "abd"
    )
    remove_last_commits(warehouse)
    assert ingest_and_get_document_numbers() == "abd"
    learn_embeddings(warehouse, warehouse.read(tables.DOCUMENTS))
    assert (
        ingest_and_get_document_numbers(
            make_landing_row(initial_docs[2], make_document("e", abstract="pay"))
        )
        == "abde"
    )
    assert embedded_batches == ["abcd", "bc", "bc", "abcde"]


def test_gold_rewrites_only_affected_month_partitions_and_recovers_from_crash(
    warehouse, inputs, monkeypatch
):
    def run_stream():
        layers.start_gold_stream(warehouse, silver_feed(inputs)).awaitTermination()

    old_document = make_document("b", publication_date="2020-01-01")
    append_input_rows(
        inputs, tables.LANDING, make_landing_row(make_document("a"), old_document)
    )
    run_stream()
    files_before = list_data_files(warehouse, tables.GOLD)
    old_month_files = {path for path in files_before if "slice=202001" in path.parts}

    def fail_during_publish(*_):
        for path in old_month_files:
            path.unlink()
        raise RuntimeError("A stop made up for the test")

    append_input_rows(
        inputs,
        tables.LANDING,
        make_landing_row(
            make_document("c", publication_date="2020-01-01"), at=LATER_TIMESTAMP
        ),
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="made up"):
        patch.setattr(merge, "_publish", fail_during_publish)
        run_stream()
    run_stream()

    assert collect_sorted_rows(
        warehouse.read(tables.GOLD), "regulations.document_number"
    ) == [
        (["a"],),
        (["b", "c"],),
    ]
    assert (
        files_before & list_data_files(warehouse, tables.GOLD)
        == files_before - old_month_files
    )


def test_stream_fails_if_batch_build_replaced_target_table(warehouse, inputs):
    append_input_rows(inputs, tables.LANDING, make_landing_row(make_document("a")))
    layers.start_gold_stream(warehouse, silver_feed(inputs)).awaitTermination()
    warehouse.replace_with(tables.GOLD, [])
    append_input_rows(inputs, tables.LANDING, make_landing_row(make_document("b")))
    with pytest.raises(Exception, match="gold_rollup was replaced"):
        layers.start_gold_stream(warehouse, silver_feed(inputs)).awaitTermination()


def test_running_stream_processes_rows_appended_after_start(warehouse, inputs):
    append_input_rows(inputs, tables.LANDING, make_landing_row(make_document("a")))
    query = layers.start_landing_stream(
        warehouse, Feed.of_input(inputs, tables.LANDING, every="1 second")
    )
    try:
        query.processAllAvailable()
        append_input_rows(inputs, tables.LANDING, make_landing_row(make_document("b")))
        query.processAllAvailable()
    finally:
        query.stop()
    assert warehouse.read(tables.LANDING).count() == 2


def test_exposure_partitions_are_written_without_post_join_sort(
    spark, warehouse, inputs, built
):
    append_input_rows(
        inputs,
        tables.LANDING,
        make_landing_row(*[make_document(f"2024-{n}0001") for n in range(1, 10)]),
    )
    handler = documents.make_exposure_handler(built.read(tables.LISTED_MEMBERS))
    documents.start_documents_stream(
        warehouse, silver_feed(inputs), [handler]
    ).awaitTermination()
    plan = get_last_write_plan(spark, warehouse.path(tables.EXPOSURE))
    above_join, below_join = plan.split("BroadcastHashJoin")
    assert "Sort" not in above_join
    assert "Sort" in below_join
