"""Scalability tests for query plans, size checks, salting and task retries."""

import random
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from rulescope.assistant.file_model import answer_with_model
from rulescope.operators.documents import get_current_documents
from rulescope.operators.exposure import link_companies
from rulescope.operators.filings import Market, link_filings, with_filing_counts
from rulescope.operators.joins import join_lookup, salted_join, spread_scan
from rulescope.operators.ranking import count_preceding_rows, number_rows
from rulescope.plans.build import build_company_tables
from rulescope.reports.audits import find_duplicate_filings
from rulescope.reports.company_pages import filings_by_ticker
from rulescope.reports.regulation_pages import get_latest_filings
from rulescope.sources.document_store import TableStore
from rulescope.sources.inputs import Inputs
from rulescope.storage import tables
from rulescope.storage.scratch import (
    create_local_dataframe,
    materialize_with_size,
    shared_folder,
)
from tests.awkward import TOPIC_TERMS
from tests.support import (
    assert_rows_equal,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    write_inputs,
    get_last_write_plan,
)

COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


@pytest.fixture
def wide_shuffles(spark):
    """Use 12 shuffle partitions and disable AQE coalescing to simulate a large dataset."""
    overrides = {"spark.sql.shuffle.partitions": "12", COALESCE_PARTITIONS_KEY: "false"}
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def make_skewed_df(spark):
    """Return 6,000 rows: 50% with one hot key, 25% with null keys and 25% with unique keys."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 4 == 1, F.col("id"))
    return spark.range(6_000).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, wide_shuffles, how):
    lookup_df = create_local_dataframe(
        spark, "key long, v string", [(0, "a"), (0, "b"), (5, "c"), (None, "d")]
    )
    skewed_df = make_skewed_df(spark)
    assert_rows_equal(
        salted_join(skewed_df, lookup_df, ["key"], how),
        skewed_df.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize("merging", ["false", "true"])
def test_salted_join_distributes_duplicate_rows_and_null_keys(
    spark, wide_shuffles, merging
):
    spark.conf.set(COALESCE_PARTITIONS_KEY, merging)
    keys_df = make_skewed_df(spark).drop("id")
    joined_df = salted_join(keys_df, spark.range(10).toDF("key"), ["key"], "left")
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 6_000 / 3


def test_salted_join_without_hot_keys_reads_large_side_from_source(spark):
    large_df = spark.range(6_000).toDF("key")
    lookup_df = spark.range(10).toDF("key")
    assert "Range (0, 6000" in get_physical_plan(
        salted_join(large_df, lookup_df, ["key"], "inner")
    )


@pytest.mark.parametrize(
    ("wanted", "may_broadcast"), [(3, True), (1_000, True), (3, False)]
)
def test_table_store_filters_files_before_shuffle(
    spark, tmp_path, request, wanted, may_broadcast
):
    if not may_broadcast:
        request.getfixturevalue("no_broadcasts")
    input_tables = {
        tables.REGULATION_FILES: [(f"{n}.pdf", b"text", None) for n in range(3_000)]
    }
    files_df = Inputs(spark, write_inputs(tmp_path, input_tables)).read(
        tables.REGULATION_FILES
    )
    selected_df = TableStore(files_df).read(
        spark.range(wanted).selectExpr("string(id) AS document_number")
    )
    assert selected_df.count() == wanted

    above_scan, scan = get_physical_plan(selected_df).split("FileScan")
    scan_stage = above_scan.rpartition("Exchange")[2]
    assert "LeftSemi" in scan_stage or " IN (" in scan_stage
    assert "content" in scan


def test_questions_for_hot_document_are_distributed_across_tasks(spark, wide_shuffles):
    spark.conf.set(COALESCE_PARTITIONS_KEY, "true")

    def answer_with_partition_id(content, prompts):
        return [str(TaskContext.get().partitionId())] * len(prompts)

    questions_df = spark.range(600).selectExpr(
        "'hot' AS doc_number", "string(id) AS question"
    )
    store = TableStore(
        make_df(spark, tables.REGULATION_FILES, [("hot.pdf", b"text", None)])
    )
    answers_df = answer_with_model(
        questions_df, store, answer_with_partition_id, prompts_per_call=5
    )
    assert (
        max(count for _, count in answers_df.groupBy("answer").count().collect())
        < 600 / 2
    )


def test_lookup_is_broadcast_only_within_threshold(spark, request):
    skewed_df = make_skewed_df(spark)
    lookup_df = spark.range(10).toDF("key")
    assert "SortMergeJoin" not in get_physical_plan(
        join_lookup(skewed_df, lookup_df, ["key"])
    )
    request.getfixturevalue("no_broadcasts")
    assert "SortMergeJoin" in get_physical_plan(
        join_lookup(skewed_df, lookup_df, ["key"])
    )


def test_materialized_size_includes_long_and_nested_values(spark):
    text = F.repeat(F.lit("x"), 10_000)
    _, size = materialize_with_size(
        spark.range(10).select(text.alias("a"), F.array(text).alias("b"))
    )
    assert 200_000 < size < 210_000


def test_row_numbering_across_partitions_is_correct_after_task_retries(
    spark, wide_shuffles
):
    def fail_first_attempt(batches):
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("A failure made up for the test")
        yield from batches

    values = random.Random(1).sample(range(10_000), 500)
    df = create_local_dataframe(
        spark, "value int", [(value,) for value in values]
    ).repartition(2)
    numbered_df = number_rows(
        df.mapInArrow(fail_first_attempt, df.schema), [F.desc("value")]
    )
    sorted_values = sorted(values, reverse=True)
    assert dict(numbered_df.collect()) == {
        value: n for n, value in enumerate(sorted_values, 1)
    }

    counts_df = count_preceding_rows(df, ["value"], {"even": F.col("value") % 2 == 0})
    assert dict(counts_df.collect()) == {
        v: sum(w < v and w % 2 == 0 for w in values) for v in values
    }


def test_document_versions_are_deduplicated_before_shuffle(built):
    plan = get_physical_plan(get_current_documents(built.read(tables.SILVER)))
    assert plan.count("Exchange") == 1
    assert "WindowGroupLimit" in plan.split("Exchange")[1]


def test_linked_rows_are_not_shuffled_after_join(built):
    documents_df = built.read(tables.DOCUMENTS)
    market = Market.read(built)
    for links_df in (
        link_companies(documents_df, market.members),
        link_filings(documents_df, market),
    ):
        above_join, below_join = get_physical_plan(links_df).split("BroadcastHashJoin")
        assert "Exchange" not in above_join
        assert "abstract" not in below_join


def test_documents_are_shuffled_before_exploding_window_months(spark, wide_shuffles):
    category = {"regulatory_category": "Healthcare"}
    filings = [
        {"cik": "1", "form_type": "8-K", "filed_date": date(2024, n, 15)}
        for n in range(2, 9)
    ]
    market = Market(
        make_df(spark, tables.LISTED_MEMBERS, [{**category, "cik": "0000000001"}]),
        make_df(spark, tables.REPORT_INDEX, filings),
    )
    base_document = {**category, "publication_date": date(2024, 5, 15)}
    rows = [{**base_document, "document_number": str(n)} for n in range(120)]
    links_df = link_filings(make_df(spark, tables.DOCUMENTS, rows), market)
    assert "Exchange" not in get_physical_plan(links_df).partition("Generate")[0]

    partition_counts_df = links_df.groupBy(
        "document_number", F.spark_partition_id().alias("task")
    ).count()
    assert collect_sorted_rows(partition_counts_df, "count") == [(7,)] * 120
    assert len(set(collect_sorted_rows(partition_counts_df, "task"))) == 12


def test_linked_rows_are_written_without_post_join_sort(
    spark, awkward, built, warehouse
):
    company_data = Inputs(spark, awkward).company_data()
    build_company_tables(warehouse, built.read(tables.DOCUMENTS), company_data)
    for table in (tables.EXPOSURE, tables.RELATED_FILINGS):
        plan = get_last_write_plan(spark, warehouse.path(table))
        above_join, below_join = plan.split("BroadcastHashJoin")
        assert "Sort" not in above_join
        assert "Sort" in below_join


def test_reports_count_ten_billion_related_rows_without_materializing_them(spark):
    def replicate_row(table, row):
        return make_df(spark, table, [row]).select(
            "*", F.expr("explode(sequence(1, 100000))")
        )

    day = date(2024, 5, 31)
    category = {"regulatory_category": "Healthcare"}
    market = Market(
        replicate_row(
            tables.LISTED_MEMBERS,
            {**category, "primary_ticker": "T", "cik": "0000000001"},
        ),
        replicate_row(
            tables.REPORT_INDEX, {"cik": "1", "form_type": "8-K", "filed_date": day}
        ),
    )
    document = {**category, "document_number": "a", "publication_date": day}
    documents_df = make_df(spark, tables.DOCUMENTS, [document])
    assert (
        with_filing_counts(documents_df, market).first().related_filing_count == 10**10
    )
    assert find_duplicate_filings(documents_df, market).first().row_count == 10**10
    assert get_latest_filings(documents_df, market).count() == 50
    assert filings_by_ticker(documents_df, market).count() == 50


def test_scan_with_enough_partitions_is_not_shuffled(spark):
    assert "Exchange" in get_physical_plan(
        spread_scan(spark.range(100, numPartitions=1))
    )
    assert "Exchange" not in get_physical_plan(
        spread_scan(spark.range(100, numPartitions=50))
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
