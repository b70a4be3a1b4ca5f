"""Exposure and filing metrics computed from the join inputs, without reading the joined tables.

The results match ``EXPOSURE_VIEW`` and ``FILING_VIEW`` over the stored tables, which are hundreds
of times larger than the documents and members they are built from.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rulescope.operators.exposure import CATEGORY, select_document_metadata
from rulescope.operators.filings import (
    Market,
    count_documents_per_filing_day,
    join_filings_in_window,
)
from rulescope.operators.joins import join_lookup, union_by_name
from rulescope.operators.spans import Span, totals_by_day
from rulescope.reports.views import EXPOSURE_VIEW, FILING_VIEW, Breakdown, assign_groups
from rulescope.storage.scratch import materialize

_DOCUMENT_COLUMNS = (
    "document_number",
    "regulation_title",
    "publication_date",
    "regulation_date",
)
_COMPANY_COLUMNS = [
    c for c in EXPOSURE_VIEW.dimensions if c not in (*_DOCUMENT_COLUMNS, CATEGORY)
]
_FILING_COLUMNS = [
    c for c in FILING_VIEW.dimensions if c not in (*_DOCUMENT_COLUMNS, CATEGORY)
]


def summarize_exposure(
    documents: DataFrame,
    members: DataFrame,
    breakdowns: Sequence[Breakdown],
    metrics: Sequence[str] = (),
) -> DataFrame:
    """Count distinct companies and regulations for each exposure breakdown.

    A document group's companies depend only on its set of categories, and there are few distinct
    sets. A company group's regulation count is the sum of its categories' document counts, which
    are additive because each document has only one category.
    """
    metrics = EXPOSURE_VIEW.check(breakdowns, metrics)
    groups = _document_groups(select_document_metadata(documents), breakdowns)
    grouped_members = assign_groups(
        members, breakdowns, _COMPANY_COLUMNS, "company_group"
    )
    company_counts = (
        join_lookup(grouped_members, _category_sets(groups), ["breakdown", CATEGORY])
        .groupBy("breakdown", "categories", "company_group")
        .agg(
            F.count_distinct("company_id").alias("company_count"),
            F.collect_set(CATEGORY).alias("reached"),
        )
    )
    matched = F.filter(
        "shares", lambda entry: F.array_contains("reached", entry[CATEGORY])
    )
    doc_count = F.aggregate(
        matched, F.lit(0).cast("bigint"), lambda acc, x: acc + x["documents"]
    )
    aggregated = join_lookup(
        groups, company_counts, ["breakdown", "categories"]
    ).select("*", "group.*", "company_group.*", doc_count.alias("regulation_count"))
    return EXPOSURE_VIEW.finish(aggregated, breakdowns, metrics)


def summarize_filings(
    documents: DataFrame,
    market: Market,
    breakdowns: Sequence[Breakdown],
    metrics: Sequence[str] = (),
) -> DataFrame:
    """Count related filing rows and distinct filers for each breakdown."""
    metrics = FILING_VIEW.check(breakdowns, metrics)
    required_columns = {
        column for b in breakdowns for column in (*b.dimensions, *b.only)
    } | {"cik"}
    detail_columns = [
        c for c in _FILING_COLUMNS if c in required_columns and c != "filed_date"
    ]
    filings = materialize(market.daily_filings(*detail_columns))
    metadata = materialize(select_document_metadata(documents))
    metadata = metadata.withColumn("regulation_date", F.col("publication_date"))

    by_aggregator = {}
    for breakdown in breakdowns:
        by_aggregator.setdefault(
            _choose_filing_aggregator(set(breakdown.dimensions)), []
        ).append(breakdown)
    results = [
        func(metadata, filings, market, subset)
        for func, subset in by_aggregator.items()
    ]
    return FILING_VIEW.finish(union_by_name(*results), breakdowns, metrics)


def _choose_filing_aggregator(dimensions: set[str]) -> Callable[..., DataFrame]:
    if dimensions.isdisjoint(_DOCUMENT_COLUMNS):
        return _aggregate_by_filing
    single_day_keys = dimensions & {"regulation_date", "document_number"}
    return (
        _aggregate_by_publication
        if single_day_keys and dimensions.isdisjoint(_FILING_COLUMNS)
        else _aggregate_by_document_and_filing
    )


def _aggregate_by_filing(
    documents: DataFrame,
    filings: DataFrame,
    market: Market,
    breakdowns: Sequence[Breakdown],
) -> DataFrame:
    """Aggregate by filing dimensions, weighting each filing by its related document count."""
    keys = ["breakdown", CATEGORY]
    filtered_documents = assign_groups(documents, breakdowns, _DOCUMENT_COLUMNS)
    weights = count_documents_per_filing_day(filtered_documents, market.window, keys)
    grouped_filings = assign_groups(filings, breakdowns, [CATEGORY, *_FILING_COLUMNS])
    return _aggregate_pairs(
        join_lookup(grouped_filings, weights, [*keys, "filed_date"]), "group"
    )


def _aggregate_by_publication(
    documents: DataFrame,
    filings: DataFrame,
    market: Market,
    breakdowns: Sequence[Breakdown],
) -> DataFrame:
    """Compute both metrics for same-day document groups as totals over that day's filing window."""
    date_col = "publication_date"
    groups = _document_groups(documents, breakdowns, date_col)
    filtered = assign_groups(filings, breakdowns, _FILING_COLUMNS)
    filing_totals = totals_by_day(
        filtered,
        ["breakdown", CATEGORY],
        date_col,
        {"filing_rows": market.reach(F.col("filing_rows"))},
    )

    # Count each filer once per day by excluding the days already covered by its previous filing.
    set_keys = ["breakdown", "categories"]
    filer_days = (
        join_lookup(filtered, _category_sets(groups), ["breakdown", CATEGORY])
        .select(*set_keys, "cik", "filed_date")
        .distinct()
    )
    previous = F.lag("filed_date").over(
        Window.partitionBy(*set_keys, "cik").orderBy("filed_date")
    )
    span = market.reach(F.lit(1))
    first_uncovered_day = F.date_add(
        market.window.last_publication(F.col("previous")), 1
    )
    trimmed_span = Span(
        F.greatest(span.first, first_uncovered_day), span.last, span.weight
    )
    filer_counts = totals_by_day(
        filer_days.withColumn("previous", previous),
        set_keys,
        date_col,
        {"company_count": trimmed_span},
    )

    doc_counts = groups.select(
        "breakdown", "group", "categories", date_col, F.inline("shares")
    )
    filing_counts = (
        join_lookup(doc_counts, filing_totals, ["breakdown", CATEGORY, date_col])
        .groupBy("breakdown", "group", "categories", date_col)
        .agg(F.sum(F.col("documents") * F.col("filing_rows")).alias("filing_count"))
    )
    return join_lookup(filing_counts, filer_counts, [*set_keys, date_col]).select(
        "breakdown", "group.*", *FILING_VIEW.metrics
    )


def _aggregate_by_document_and_filing(
    documents: DataFrame,
    filings: DataFrame,
    market: Market,
    breakdowns: Sequence[Breakdown],
) -> DataFrame:
    """Handle all other breakdowns by pre-aggregating each side per group and day, then joining."""
    keys = ["breakdown", CATEGORY]
    daily_publications = (
        assign_groups(documents, breakdowns, [CATEGORY, *_DOCUMENT_COLUMNS])
        .groupBy(*keys, "group", "publication_date")
        .agg(F.count("*").alias("documents"))
    )
    daily_filings = (
        assign_groups(filings, breakdowns, _FILING_COLUMNS, "filing_group")
        .groupBy(*keys, "filing_group", "cik", "filed_date")
        .agg(F.sum("filing_rows").alias("filing_rows"))
    )
    pairs = join_filings_in_window(
        daily_publications, daily_filings, market.window, keys
    )
    return _aggregate_pairs(pairs, "group", "filing_group")


def _aggregate_pairs(pairs: DataFrame, *group_columns: str) -> DataFrame:
    aggregated = pairs.groupBy("breakdown", *group_columns).agg(
        F.sum(F.col("documents") * F.col("filing_rows")).alias("filing_count"),
        F.count_distinct("cik").alias("company_count"),
    )
    return aggregated.select(
        "breakdown", *[f"{c}.*" for c in group_columns], *FILING_VIEW.metrics
    )


def _document_groups(
    documents: DataFrame, breakdowns: Sequence[Breakdown], *extra_keys: str
) -> DataFrame:
    """Return each group's sorted ``categories`` and per-category document counts (``shares``)."""
    keys = ["breakdown", "group", *extra_keys]
    doc_counts = (
        assign_groups(documents, breakdowns, [CATEGORY, *_DOCUMENT_COLUMNS])
        .groupBy(*keys, CATEGORY)
        .agg(F.count("*").alias("documents"))
        .groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list(F.struct(CATEGORY, "documents"))).alias(
                "shares"
            )
        )
    )
    return materialize(doc_counts.withColumn("categories", F.col("shares")[CATEGORY]))


def _category_sets(groups: DataFrame) -> DataFrame:
    """Explode each distinct set of ``categories`` into one row per category."""
    distinct_sets = groups.select("breakdown", "categories").distinct()
    return distinct_sets.withColumn(CATEGORY, F.explode("categories"))
