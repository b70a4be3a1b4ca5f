"""Unit tests for the transformations that build warehouse tables, using small handwritten inputs."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from rulescope.operators import rollup
from rulescope.operators.bronze import parse_documents, with_lead_agency
from rulescope.operators.company_changes import (
    apply_industry_changes,
    apply_ticker_changes,
)
from rulescope.operators.documents import get_current_documents, get_current_versions
from rulescope.operators.filings import Market, link_filings
from rulescope.operators.impact import with_market_impact
from rulescope.storage import tables
from tests.support import (
    assert_rows_equal,
    make_document,
    make_df,
    make_landing_row,
    get_physical_plan,
    collect_sorted_rows,
)

FINANCE = "Financial Services"


def regulation(doc_id, category=FINANCE, published=date(2024, 5, 31)):
    return dict(
        document_number=doc_id, regulatory_category=category, publication_date=published
    )


def make_company_row(company_id, ticker, industry_group="Banking", cik="0000000042"):
    return FINANCE, industry_group, company_id, None, ticker, None, cik


def report(filed, cik="42", form="8-K"):
    return {"cik": cik, "form_type": form, "filed_date": filed}


def test_strict_mode_rejects_invalid_date_but_allows_null(spark):
    null_date_row = make_landing_row(
        make_document("a", publication_date=None), make_document("b")
    )
    assert (
        len(
            parse_documents(
                make_df(spark, tables.LANDING, [null_date_row]), True
            ).collect()
        )
        == 2
    )

    landing_df = make_df(
        spark,
        tables.LANDING,
        [make_landing_row(make_document("c", publication_date="2024-02-30"))],
    )
    assert collect_sorted_rows(parse_documents(landing_df), "publication_date") == [
        (None,)
    ]
    with pytest.raises(
        Exception, match="Unreadable publication_date '2024-02-30' in document c"
    ):
        parse_documents(landing_df, strict_dates=True).collect()


def test_deduplication_keeps_entire_latest_record_and_breaks_ties_by_content(spark):
    later_timestamp = datetime(2025, 1, 1)
    landing_rows = [
        make_landing_row(
            make_document("a", title="z"),
            make_document("b", title="x"),
            make_document("b", title="y"),
        ),
        make_landing_row(
            make_document("a", title=None), make_document(None), at=later_timestamp
        ),
    ]
    versions_df = with_lead_agency(
        parse_documents(make_df(spark, tables.LANDING, landing_rows))
    )
    latest_rows = collect_sorted_rows(
        get_current_versions(versions_df), "document_number", "title"
    )
    assert latest_rows == [("a", None), ("b", "y")]


def test_topic_to_category_mapping_can_be_overridden(spark):
    silver_df = make_df(
        spark, tables.SILVER, [{"document_number": "a", "primary_topic": "energy"}]
    )
    for category_by_topic, expected in (
        ({"energy": "Energy"}, "Energy"),
        ({}, "Other"),
    ):
        assert (
            get_current_documents(silver_df, category_by_topic)
            .first()
            .regulatory_category
            == expected
        )


def test_link_filings_matches_within_three_calendar_months(spark):
    dates = [date(2024, 2, 28), date(2024, 2, 29), date(2024, 8, 31), date(2024, 9, 1)]
    filings = [
        *map(report, dates),
        report(dates[1], form="10-K/A"),
        report(dates[1], cik=" 42"),
    ]
    market = Market(
        make_df(spark, tables.LISTED_MEMBERS, [make_company_row("c", "T")]),
        make_df(spark, tables.REPORT_INDEX, filings),
    )
    linked_df = link_filings(
        make_df(spark, tables.DOCUMENTS, [regulation("a")]), market
    )
    assert collect_sorted_rows(linked_df, "cik", "filed_date") == [
        ("42", dates[1]),
        ("42", dates[2]),
    ]


@pytest.mark.parametrize("may_broadcast", [True, False])
def test_link_filings_fans_out_duplicates_and_skips_null_join_keys(
    spark, request, may_broadcast
):
    if not may_broadcast:
        request.getfixturevalue("no_broadcasts")
    filed_date = date(2024, 6, 1)
    filings = [
        report(filed_date),
        report(filed_date),
        report(None),
        report(filed_date, cik=None),
    ]
    market = Market(
        make_df(
            spark,
            tables.LISTED_MEMBERS,
            [make_company_row("c", "T"), make_company_row("d", "U", cik=None)],
        ),
        make_df(spark, tables.REPORT_INDEX, filings),
    )
    rows = [regulation("twice"), regulation("twice"), regulation(None)]
    rows += [
        regulation("undated", published=None),
        regulation("no category", category=None),
    ]
    linked_df = link_filings(make_df(spark, tables.DOCUMENTS, rows), market)
    assert dict(linked_df.groupBy("document_number").count().collect()) == {
        "twice": 4,
        None: 2,
    }
    assert link_filings(make_df(spark, tables.DOCUMENTS, []), market).isEmpty()


def test_company_in_two_industry_groups_counts_once_but_its_filings_twice(spark):
    members = [make_company_row("c", "T00"), make_company_row("c", "T00", "Insurance")]
    members += [make_company_row(f"c{n}", f"T{n:02}", cik=None) for n in range(1, 12)]
    market = Market(
        make_df(spark, tables.LISTED_MEMBERS, members),
        make_df(spark, tables.REPORT_INDEX, [report(date(2024, 6, 1))]),
    )
    documents = [
        regulation("a"),
        regulation("b", "Other"),
        regulation("c", published=None),
    ]
    enriched_df = with_market_impact(
        make_df(spark, tables.DOCUMENTS, documents), market
    )
    first_ten_tickers = [f"T{n:02}" for n in range(10)]
    assert collect_sorted_rows(
        enriched_df, "document_number", *tables.ENRICHED.columns[-3:]
    ) == [
        ("a", 12, 2, first_ten_tickers),
        ("b", 0, 0, None),
        ("c", 12, 0, first_ten_tickers),
    ]


def test_applying_company_changes_is_idempotent(spark):
    earlier = datetime(2024, 1, 1)
    later = datetime(2024, 2, 1)
    industry_key = "sec_industry_group"
    change_log = [
        (1, later, "a", "drop_industry", "Banking"),
        (2, earlier, "a", "add_industry", "Banking"),
        (3, earlier, "b", "add_industry", "Banking"),
        (4, later, "a", "set_ticker", "NEW"),
        (5, later, "a", "set_ticker", None),
        (6, later, "stranger", "set_ticker", "X"),
    ]
    changes_df = make_df(spark, tables.COMPANY_CHANGES, change_log * 2)
    initial_rows = [("a", industry_key, "Banking"), ("a", "note", "Banking")] + [
        ("b", industry_key, "Banking")
    ] * 2
    applied_once_df = apply_industry_changes(
        make_df(spark, tables.COMPANY_CHARACTERISTICS, initial_rows), changes_df
    )
    assert collect_sorted_rows(applied_once_df) == [
        ("a", "note", "Banking"),
        ("b", industry_key, "Banking"),
    ]
    assert_rows_equal(
        apply_industry_changes(applied_once_df, changes_df), applied_once_df
    )

    companies = [
        {"company_id": company_id, "primary_ticker": "OLD"} for company_id in "ab"
    ]
    updated_df = apply_ticker_changes(
        make_df(spark, tables.COMPANY_INDEX, companies), changes_df
    )
    assert collect_sorted_rows(updated_df, "company_id", "primary_ticker") == [
        ("a", None),
        ("b", "OLD"),
    ]


def test_oversized_gold_group_is_split_without_data_loss(spark):
    duplicate_rows = [{"document_number": "same"}] * 300
    distinct_rows = [{"document_number": str(n)} for n in range(100)]
    small_group_rows = [{"document_number": "small", "agency_name": "Board"}] * 2
    silver_df = make_df(
        spark, tables.SILVER, duplicate_rows + distinct_rows + small_group_rows
    )

    parts_df = rollup.roll_up(silver_df, entries_per_row=20)
    sizes = collect_sorted_rows(
        parts_df.withColumn("n", F.size("regulations")), "regulation_count", "n"
    )
    assert len(sizes) == 21
    assert all(count == array_size <= 40 for count, array_size in sizes)
    assert_rows_equal(
        rollup.format_gold_for_export(parts_df),
        rollup.format_gold_for_export(rollup.roll_up(silver_df)),
    )


def test_oversized_gold_group_export_uses_distributed_sort(spark):
    doc_ids = (
        ["5"] * 300 + [str(n) for n in range(100)] + ["5\n0", "5\x01", "\xe9", None]
    )
    silver_df = make_df(
        spark, tables.SILVER, [{"document_number": doc_id} for doc_id in doc_ids]
    )
    parts_df = rollup.roll_up(silver_df, entries_per_row=20)

    export_df = rollup.format_gold_for_export(parts_df)
    expected = "\n".join(sorted(f"{doc_id or ''}\t\t\t" for doc_id in doc_ids))
    assert collect_sorted_rows(export_df, "regulation_count", "regulations") == [
        (len(doc_ids), expected)
    ]
    assert "rangepartitioning" in get_physical_plan(export_df)
    sizes = [
        size
        for (size,) in collect_sorted_rows(
            rollup.build_sorted_chunks(parts_df), "regulation_count"
        )
    ]
    assert sum(sizes) == len(doc_ids) and max(sizes) < len(doc_ids) / 2
