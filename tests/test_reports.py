"""Tests for configurable metrics, approximate counts, top-N lists and pagination chains."""

import random
from dataclasses import replace

import pytest

from rulescope.operators.filings import Market
from rulescope.queries.definitions import build_sql
from rulescope.queries.metrics import approx_exposure_metrics
from rulescope.reports import company_pages, regulation_pages
from rulescope.reports.audits import find_duplicate_keys
from rulescope.reports.market_metrics import summarize_exposure, summarize_filings
from rulescope.reports.page_chains import audit_page_chains
from rulescope.reports.views import (
    EXPOSURE_VIEW,
    FILING_VIEW,
    REGULATION_VIEW,
    Between,
    Breakdown,
)
from rulescope.storage import tables
from rulescope.storage.scratch import create_local_dataframe
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
    run_sql,
)


def random_breakdowns(view, filters: dict) -> list[Breakdown]:
    """Build randomly filtered breakdowns for each dimension and for random dimension combinations."""
    rng = random.Random(3)
    groupings = [[dimension] for dimension in view.dimensions]
    groupings += [rng.sample(view.dimensions, n % 4) for n in range(16)]
    return [
        Breakdown(f"b{n}", dimensions, dict(rng.sample(sorted(filters.items()), n % 3)))
        for n, dimensions in enumerate(groupings)
    ]


def test_exposure_metrics_from_base_tables_match_materialized_table(built):
    filters = {
        "regulatory_category": ["Financial Services", "Healthcare"],
        "publication_date": Between("2024-01-01", "2024-05-30"),
        "primary_exchange_code": "NYSE",
    }
    breakdowns = random_breakdowns(EXPOSURE_VIEW, filters)
    breakdowns.append(Breakdown("nothing", only={"primary_ticker": "no such ticker"}))
    members_df = built.read(tables.LISTED_MEMBERS)
    assert_rows_equal(
        summarize_exposure(built.read(tables.DOCUMENTS), members_df, breakdowns),
        EXPOSURE_VIEW.summarize(built.read(tables.EXPOSURE), breakdowns),
    )


def test_filing_metrics_from_base_tables_match_materialized_table(built):
    filters = {
        "regulatory_category": ["Financial Services", "Healthcare"],
        "regulation_date": Between("2024-01-01", "2024-05-30"),
        "filed_date": Between("2024-03-01", "2024-12-31"),
        "form_type": "8-K",
    }
    breakdowns = random_breakdowns(FILING_VIEW, filters)
    breakdowns += [
        replace(b, name=f"all of {b.name}", only={}) for b in breakdowns[6:9]
    ]
    assert_rows_equal(
        summarize_filings(built.read(tables.DOCUMENTS), Market.read(built), breakdowns),
        FILING_VIEW.summarize(built.read(tables.RELATED_FILINGS), breakdowns),
    )


def test_summarize_uses_requested_dimensions_metrics_and_filter(built, awkward):
    breakdown = Breakdown("rules", ["primary_topic"], only={"regulation_type": "Rule"})
    expected_sql = f"""
        SELECT 'rules' AS breakdown, primary_topic, count(*) AS total_regulations
        FROM ({build_sql("silver_documents")}) WHERE regulation_type = 'Rule' GROUP BY ALL
    """
    result_df = REGULATION_VIEW.summarize(
        built.read(tables.GOLD), [breakdown], ["total_regulations"]
    )
    assert_rows_equal(result_df, run_sql(awkward, expected_sql))


def test_view_rejects_unknown_dimensions_and_metrics():
    with pytest.raises(ValueError, match="Unknown: title"):
        REGULATION_VIEW.check([Breakdown("a", ["title"])], [])
    with pytest.raises(ValueError, match="Unknown: median"):
        REGULATION_VIEW.check([Breakdown("a")], ["median"])


def test_duplicate_key_audits_on_stored_tables(built, awkward):
    assert find_duplicate_keys(built.read(tables.GOLD), REGULATION_VIEW.key).isEmpty()
    exposure_df = built.read(tables.EXPOSURE)
    filings_df = built.read(tables.RELATED_FILINGS)
    duplicates_df = find_duplicate_keys(
        exposure_df, EXPOSURE_VIEW.key, group_count="sec_industry_group"
    )
    assert_matches_sql(duplicates_df, "exposure_key_audit", awkward)
    duplicates_df = find_duplicate_keys(
        filings_df, FILING_VIEW.key, form_count="form_type"
    )
    assert_matches_sql(duplicates_df, "filing_key_audit", awkward)


@pytest.mark.parametrize("limit", [1, 4])
def test_top_n_results_are_prefix_of_full_results(built, awkward, limit):
    documents_df = built.read(tables.DOCUMENTS)
    market = Market.read(built)
    results_by_query = {
        "affected_companies": regulation_pages.get_first_companies(
            documents_df, market.members, limit
        ),
        "regulation_filings": regulation_pages.get_latest_filings(
            documents_df, market, limit
        ),
        "company_directory": company_pages.build_company_directory(
            documents_df, market.members, limit
        ),
        "company_filings": company_pages.filings_by_ticker(documents_df, market, limit),
    }
    for name, df in results_by_query.items():
        assert_rows_equal(
            df, run_sql(awkward, f"FROM ({build_sql(name)}) WHERE position <= {limit}")
        )


def test_approx_distinct_counts_are_within_tolerance(spark, data_root):
    input_dir = str(data_root / "sf0.01")
    exact_counts = run_sql(input_dir, build_sql("exposure_by_period"))
    exact_rows = [tuple(row.values()) for row in exact_counts.to_pylist()]
    estimates = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(approx_exposure_metrics(spark, input_dir))
    }
    assert len(estimates) == len(exact_rows)
    for row in exact_rows:
        assert estimates[row[:3]] == pytest.approx(row[3:], rel=0.05, abs=1)


def walk_chains(links: dict) -> list[tuple]:
    results = []
    for first_page in set(links) - set(links.values()):
        visited = [first_page]
        while (next_page := links[visited[-1]]) in links and next_page not in visited:
            visited.append(next_page)
        status = (
            "complete"
            if next_page is None
            else "loop" if next_page in visited else "broken"
        )
        resume_page = next_page if status == "broken" else None
        results.append((first_page, status, len(visited), visited[-1], resume_page))
    return sorted(results, key=repr)


def test_page_chain_audit_matches_reference_traversal(spark):
    rng = random.Random(5)
    links = {
        f"r{n}": rng.choice([f"r{rng.randrange(210)}"] * 30 + [None])
        for n in range(200)
    }
    chain_specs = [
        ("long", 300, None),
        ("tail", 70, 68),
        ("ring", 70, 1),
        ("self", 2, 1),
    ]
    for name, length, cycle_start in chain_specs:
        pages = [f"{name}{n}" for n in rng.sample(range(length), length)]
        links |= dict(
            zip(pages, [*pages[1:], cycle_start and pages[cycle_start]], strict=True)
        )
    links |= {"closed1": "closed2", "closed2": "closed1"}
    audit_df = audit_page_chains(
        create_local_dataframe(spark, "page string, link string", list(links.items()))
    )
    assert collect_sorted_rows(audit_df) == walk_chains(links)
