"""Integration tests for the build, refresh and verification jobs."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rulescope.operators.impact import format_tickers_for_export
from rulescope.operators.rollup import format_gold_for_export
from rulescope.plans import build, pages
from rulescope.plans.verify import reconcile_layers
from rulescope.queries.definitions import build_sql
from rulescope.sources.inputs import Inputs
from rulescope.storage import tables
from rulescope.storage.tables import TableError
from tests.awkward import TOPIC_TERMS
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_document,
    make_landing_row,
    collect_sorted_rows,
    run_sql,
    write_inputs,
)

INPUTS_WITHOUT_COMPANIES = {
    tables.LANDING: [make_landing_row(make_document("a"))] * 2,
    tables.TOPIC_TERMS: TOPIC_TERMS,
}


def test_built_tables_match_reference_sql(built, awkward):
    for table in (tables.BRONZE, tables.DOCUMENTS, *build.COMPANY_TABLES[:3]):
        assert_matches_sql(built.read(table), table.name, awkward)
    assert_matches_sql(
        format_gold_for_export(built.read(tables.GOLD)), "gold_rollup", awkward
    )
    assert_matches_sql(
        format_tickers_for_export(built.read(tables.ENRICHED)), "gold_enriched", awkward
    )


def test_failed_build_without_company_data_can_be_rerun(spark, warehouse, tmp_path):
    inputs = Inputs(spark, write_inputs(tmp_path / "inputs", INPUTS_WITHOUT_COMPANIES))

    def failing_enricher(df):
        error_expr = F.raise_error(F.lit("A stop made up for the test")).cast("string")
        return df.withColumns(dict.fromkeys(tables.SILVER.columns[-5:], error_expr))

    with pytest.raises(Exception, match="made up"):
        build.build_all(inputs, warehouse, failing_enricher)
    with pytest.raises(TableError, match="silver_documents is missing or unfinished"):
        reconcile_layers(inputs.read(tables.LANDING), warehouse)

    assert dict(build.build_all(inputs, warehouse).collect()) == {
        "bronze_documents": 2,
        "silver_documents": 2,
        "gold_rollup": 1,
        "document_gold": 1,
        "search_index": 5,
    }


def test_incomplete_company_data_fails_build_before_writing(spark, warehouse, tmp_path):
    input_dir = write_inputs(
        tmp_path / "inputs", {**INPUTS_WITHOUT_COMPANIES, tables.COMPANY_INDEX: []}
    )
    with pytest.raises(TableError, match="company_characteristics is missing"):
        build.build_all(Inputs(spark, input_dir), warehouse)
    assert not Path(warehouse.root).exists()


def test_company_refresh_removes_stale_links(spark, warehouse, awkward, built):
    inputs = Inputs(spark, awkward)
    for table in (tables.DOCUMENTS, tables.EXPOSURE):
        warehouse.replace(table, built.read(table))
    build.refresh_companies(
        warehouse, inputs.company_data(), inputs.read(tables.COMPANY_CHANGES)
    )

    expected = run_sql(awkward, build_sql("changed_exposure"))
    exposure_df = warehouse.read(tables.EXPOSURE).withColumnRenamed(
        "primary_ticker", "new_ticker"
    )
    assert_rows_equal(exposure_df.select(*expected.column_names), expected)
    assert_matches_sql(
        warehouse.read(tables.INDUSTRIES), "stream_industry_reference", awkward
    )


def test_reconciliation_detects_missing_rows_and_duplicate_keys(
    spark, warehouse, awkward, built
):
    landing_df = Inputs(spark, awkward).read(tables.LANDING)
    gold_df = built.read(tables.GOLD)
    warehouse.replace(tables.BRONZE, built.read(tables.BRONZE))
    warehouse.replace(tables.SILVER, built.read(tables.SILVER).dropna(subset="title"))
    warehouse.replace(tables.GOLD, gold_df)
    matches_by_layer = dict(
        collect_sorted_rows(
            reconcile_layers(landing_df, warehouse), "layer", "matches_raw"
        )
    )
    assert matches_by_layer == {
        "raw": True,
        "bronze": True,
        "silver": False,
        "gold": True,
    }

    for second_part in (0, 1):
        warehouse.replace(
            tables.GOLD, gold_df.union(gold_df.withColumn("part", F.lit(second_part)))
        )
        with pytest.raises(TableError, match="A key repeats in gold_rollup"):
            reconcile_layers(landing_df, warehouse)
