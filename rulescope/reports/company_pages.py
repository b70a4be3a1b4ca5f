"""Company explorer reports for all tickers. For a single page, pass only that ticker's members."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulescope.functions.expressions import zero_if_null
from rulescope.operators.exposure import (
    CATEGORY,
    collect_categories,
    count_documents_per_category,
    select_document_metadata,
    join_categories,
)
from rulescope.operators.filings import (
    Market,
    count_documents_per_filing_day,
    join_filings_in_window,
)
from rulescope.operators.joins import fan_out, join_lookup, union_by_name
from rulescope.operators.ranking import (
    ascending,
    count_preceding_rows,
    top_overall,
    top_per_group,
)
from rulescope.reports.overview import newest_first
from rulescope.reports.regulation_pages import FILINGS_SHOWN, expand_filing_counts
from rulescope.storage.scratch import materialize

DIRECTORY_SIZE = 1_000
TOP_COMPANIES_SHOWN = 15
LABEL_SEPARATOR = " - "

TICKER = "primary_ticker"


def company_label(ticker: Column | str, name: Column | str) -> Column:
    """Build a company picker label from the ticker and name, omitting the name if it is null."""
    return F.concat_ws(LABEL_SEPARATOR, ticker, name)


def split_label(label: Column | str) -> Column:
    """Split a picker label into ticker and name, preserving any separators within the name."""
    parts = F.split(label, LABEL_SEPARATOR, 2)
    return F.struct(parts[0].alias(TICKER), F.get(parts, 1).alias("company_name"))


def build_company_directory(
    documents: DataFrame, members: DataFrame, limit: int = DIRECTORY_SIZE
) -> DataFrame:
    """Return the first ``limit`` exposed companies by name, with their picker labels."""
    companies = _exposed_companies(documents, members).select("company_name", TICKER)
    directory = top_overall(companies, ascending("company_name", TICKER), limit)
    return directory.withColumn("label", company_label(TICKER, "company_name"))


def most_exposed(
    documents: DataFrame, members: DataFrame, limit: int = TOP_COMPANIES_SHOWN
) -> DataFrame:
    """Return the top ``limit`` companies by regulation count."""
    sort_order = [F.desc("regulation_count"), *ascending("company_name", TICKER)]
    return top_overall(_exposed_companies(documents, members), sort_order, limit)


def _exposed_companies(documents: DataFrame, members: DataFrame) -> DataFrame:
    """Count the distinct regulations and categories for each exposed company.

    Each document has one category, so summing per-category counts does not double count.
    """
    company_categories = members.select("company_name", TICKER, CATEGORY).distinct()
    return (
        join_categories(company_categories, count_documents_per_category(documents))
        .groupBy("company_name", TICKER)
        .agg(
            F.sum("documents").alias("regulation_count"),
            F.count("*").alias("category_count"),
        )
    )


def compute_ticker_metrics(
    documents: DataFrame, market: Market, display_limit: int = FILINGS_SHOWN
) -> DataFrame:
    """Count the exposure rows, related filing rows and displayed filings for each ticker."""
    document_dates = materialize(documents.select(CATEGORY, "publication_date"))
    exposure = join_categories(
        market.members, count_documents_per_category(document_dates)
    )
    filings = _with_related_filing_counts(
        market.daily_filings(TICKER), document_dates, market
    )
    return (
        union_by_name(
            exposure.select(TICKER, "documents"), filings.select(TICKER, "related")
        )
        .groupBy(TICKER)
        .agg(
            F.sum("documents").alias("regulation_rows"),
            zero_if_null(F.sum("related")).alias("filing_rows"),
        )
        .withColumn("filings_shown", F.least("filing_rows", F.lit(display_limit)))
    )


def _with_related_filing_counts(
    daily_filings: DataFrame, documents: DataFrame, market: Market
) -> DataFrame:
    """Add each row's (filing, document) pair count as ``related``, dropping unmatched rows."""
    document_counts = count_documents_per_filing_day(documents, market.window)
    joined = join_lookup(daily_filings, document_counts, [CATEGORY, "filed_date"])
    return joined.withColumn("related", F.col("filing_rows") * F.col("documents"))


def regulations_by_ticker(documents: DataFrame, members: DataFrame) -> DataFrame:
    """Return every exposure row with its ``position`` within its ticker, newest first.

    Sorting the exposure would shuffle the full join output and send each ticker's rows to one task.
    Instead, sort only the documents and count the preceding ones in each category. Weighting these
    counts by the ticker's membership count in each category gives the document's row offset.
    """
    metadata = select_document_metadata(documents)
    categories = collect_categories(members) or [None]
    category_filters = {
        f"_{i}": F.col(CATEGORY) == category for i, category in enumerate(categories)
    }
    preceding_counts = count_preceding_rows(metadata, newest_first(), category_filters)

    ticker_window = Window.partitionBy(TICKER)
    group_window = Window.partitionBy(TICKER, CATEGORY).orderBy("sec_industry_group")
    weights = [
        zero_if_null(
            F.sum(F.when(condition, F.col("count"))).over(ticker_window)
        ).alias(f"weight{name}")
        for name, condition in category_filters.items()
    ]
    weighted_members = (
        members.groupBy(TICKER, CATEGORY, "sec_industry_group")
        .count()
        .select(
            "*",
            *weights,
            (F.sum("count").over(group_window) - F.col("count")).alias("before_group"),
        )
    )

    offset = F.col("before_group") + sum(
        F.col(name) * F.col(f"weight{name}") for name in category_filters
    )
    return fan_out(preceding_counts, weighted_members, [CATEGORY]).select(
        TICKER,
        F.explode(F.sequence(offset + 1, offset + F.col("count"))).alias("position"),
        *metadata.columns,
        "sec_industry_group",
    )


def filings_by_ticker(
    documents: DataFrame, market: Market, limit: int = FILINGS_SHOWN
) -> DataFrame:
    """Return the latest ``limit`` (filing, related document) pairs for each ticker.

    Cumulative counts identify the filing dates needed to reach the limit. For each date, only the
    ``limit`` lowest-numbered related documents can appear, so the rest are pruned before the join.
    """
    metadata = materialize(select_document_metadata(documents))
    filings = _with_related_filing_counts(
        market.daily_filings(TICKER, "form_type", "filing_company"), metadata, market
    )
    # Rows with the same category and date match the same documents, and each matches at least one,
    # so only the first ``limit`` rows per ticker and category can appear in the result.
    tiebreakers = ascending("form_type", "filing_company")
    latest_filings = top_per_group(
        filings, [TICKER, CATEGORY], [F.desc("filed_date"), *tiebreakers], limit
    )
    date_window = Window.partitionBy(TICKER).orderBy(-F.unix_date("filed_date"))
    newer_pair_count = F.sum("related").over(
        date_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    candidate_filings = materialize(
        latest_filings.withColumn("taken", zero_if_null(newer_pair_count)).filter(
            F.col("taken") < limit
        )
    )

    join_keys = [CATEGORY, "filed_date"]
    pruned_documents = top_per_group(
        metadata, [CATEGORY, "publication_date"], ["document_number"], limit
    )
    matches = join_filings_in_window(
        pruned_documents.drop("position"),
        candidate_filings.select(*join_keys).distinct(),
        market.window,
    )
    candidate_documents = top_per_group(
        matches, join_keys, ["document_number"], limit
    ).drop("position")

    pairs = expand_filing_counts(
        join_lookup(candidate_filings, candidate_documents, join_keys), limit
    )
    sort_order = [F.desc("filed_date"), "document_number", *tiebreakers]
    output_columns = (
        "document_number",
        "regulation_title",
        "form_type",
        "filed_date",
        "filing_company",
    )
    return top_per_group(pairs, [TICKER], sort_order, limit).select(
        TICKER, "position", *output_columns
    )


def aggregate_hits_by_ticker(hits: DataFrame, market: Market) -> DataFrame:
    """Compute the hit count, best rank and related filing count per search request and ticker.

    ``hits`` must have ``request_id``, ``rank``, and each document's category and publication date.
    """
    materialized_hits = materialize(
        hits.select("request_id", "rank", CATEGORY, "publication_date")
    )
    hits_by_category = materialized_hits.groupBy("request_id", CATEGORY).agg(
        F.count("*").alias("documents"), F.min("rank").alias("best_rank")
    )
    tickers = market.members.select(CATEGORY, TICKER).distinct()
    exposure = fan_out(hits_by_category, tickers, [CATEGORY])
    filings = join_filings_in_window(
        materialized_hits, market.daily_filings(TICKER), market.window
    )
    return (
        union_by_name(exposure, filings)
        .groupBy("request_id", TICKER)
        .agg(
            F.sum("documents").alias("regulation_count"),
            F.min("best_rank").alias("best_rank"),
            zero_if_null(F.sum("filing_rows")).alias("filing_count"),
        )
    )
