"""Queries for regulation detail pages. To build a single page, pass only that document."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rulescope.operators.exposure import CATEGORY, expand_by_document
from rulescope.operators.filings import Market, get_latest_filing_day
from rulescope.operators.joins import fan_out, join_lookup
from rulescope.operators.ranking import ascending, top_per_group
from rulescope.storage.scratch import materialize

COMPANIES_SHOWN = 100
FILINGS_SHOWN = 50


def look_up_documents(enriched: DataFrame, requested: DataFrame) -> DataFrame:
    """Look up documents by exact ``document_number``, ignoring duplicate requests."""
    document_numbers = requested.select("document_number").distinct()
    return join_lookup(enriched, document_numbers, ["document_number"], "left_semi")


def get_first_companies(
    documents: DataFrame, members: DataFrame, limit: int = COMPANIES_SHOWN
) -> DataFrame:
    """Return each document's first ``limit`` exposure rows by name, ranked once per category."""
    columns = ("company_name", "primary_ticker", "sec_industry_group")
    ranked = top_per_group(
        members.select(CATEGORY, *columns), [CATEGORY], ascending(*columns), limit
    )
    return expand_by_document(documents, ranked).select(
        "document_number", "position", *columns
    )


def expand_filing_counts(daily_filings: DataFrame, limit: int) -> DataFrame:
    """Explode each aggregated row into ``filing_rows`` copies, capped at ``limit``."""
    copies = F.sequence(F.lit(1), F.least("filing_rows", F.lit(limit)))
    return daily_filings.withColumn("copy", F.explode(copies))


def get_latest_filings(
    documents: DataFrame, market: Market, limit: int = FILINGS_SHOWN
) -> DataFrame:
    """Return the latest related filings for each document.

    Filings are ranked newest first within each category, so a document's results are a contiguous
    range of ranks starting at the last filing day in its window. Only the first ``limit`` rows per
    day can be returned, so the number of ranked rows is bounded by the date range.
    """
    detail_columns = ("filing_company", "form_type", "primary_ticker")
    output_columns = ("filing_company", "form_type", "filed_date", "primary_ticker")
    filings = expand_filing_counts(market.daily_filings(*detail_columns), limit)
    candidates = top_per_group(
        filings, [CATEGORY, "filed_date"], ascending(*detail_columns), limit
    )
    rank_window = Window.partitionBy(CATEGORY).orderBy(F.desc("filed_date"), "position")
    rank = F.row_number().over(rank_window).alias("place")
    ranked = materialize(candidates.select(CATEGORY, *output_columns, rank))

    daily_min_ranks = ranked.groupBy(CATEGORY, "filed_date").agg(
        F.min("place").alias("first_place")
    )
    start_ranks = get_latest_filing_day(daily_min_ranks, market.window).drop(
        "filed_date"
    )
    document_dates = documents.select("document_number", CATEGORY, "publication_date")
    document_ranks = (
        fan_out(document_dates, start_ranks, [CATEGORY, "publication_date"])
        .withColumn("oldest", market.window.start("publication_date"))
        .withColumn("position", F.explode(F.sequence(F.lit(1), F.lit(limit))))
        .withColumn("place", F.col("first_place") + F.col("position") - 1)
    )
    return (
        join_lookup(document_ranks, ranked, [CATEGORY, "place"])
        .filter(F.col("filed_date") >= F.col("oldest"))
        .select("document_number", "position", *output_columns)
    )
