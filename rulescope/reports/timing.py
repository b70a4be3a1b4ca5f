"""Timing reports on filings around a regulation's publication and its compliance deadlines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rulescope.operators.exposure import CATEGORY
from rulescope.operators.filings import Market, join_filings_in_window
from rulescope.operators.joins import join_lookup
from rulescope.operators.spans import Span, totals_by_day

LAG_PERCENTILES = (10, 50, 90)


def filing_lags(
    documents: DataFrame, market: Market, percentiles: Sequence[int] = LAG_PERCENTILES
) -> DataFrame:
    """Compute percentiles of the days from publication to filing, per category and form type.

    Both sides are pre-aggregated by day. Joining them gives the full lag histogram, whose size
    depends only on the date range, so the percentiles are exact and no sketch is needed.
    """
    keys = [CATEGORY, "form_type"]
    daily_publications = documents.groupBy(CATEGORY, "publication_date").count()
    histogram = (
        join_filings_in_window(
            daily_publications, market.daily_filings("form_type"), market.window
        )
        .groupBy(*keys, F.datediff("filed_date", "publication_date").alias("lag"))
        .agg(F.sum(F.col("count") * F.col("filing_rows")).alias("pairs"))
    )
    window = Window.partitionBy(*keys)
    cumulative_share = F.sum("pairs").over(window.orderBy("lag")) / F.sum("pairs").over(
        window
    )
    percentile_exprs = [
        F.min(F.when(F.col("share") >= percent / 100, F.col("lag"))).alias(
            f"lag_p{percent}"
        )
        for percent in percentiles
    ]
    return (
        histogram.withColumn("share", cumulative_share)
        .groupBy(*keys)
        .agg(F.sum("pairs").alias("filing_count"), *percentile_exprs)
    )


def filings_around_publication(documents: DataFrame, market: Market) -> DataFrame:
    """Count filing rows before, on and after the publication date, per document and form type.

    Also counts the distinct tickers that filed after publication.
    """
    keys = [CATEGORY, "form_type"]
    filed_date = F.col("filed_date")
    row_count = F.col("filing_rows")
    previous = F.lag(filed_date).over(
        Window.partitionBy(*keys, "primary_ticker").orderBy(filed_date)
    )
    filings = market.daily_filings("form_type", "primary_ticker").withColumn(
        "previous", previous
    )

    # Each span is the range of publication dates for which a filing contributes to that metric.
    start, end, _ = market.reach(row_count)
    spans = {
        "filed_before": Span(F.date_add(filed_date, 1), end, row_count),
        "filed_same_day": Span(filed_date, filed_date, row_count),
        "filed_after": Span(start, F.date_sub(filed_date, 1), row_count),
        # Count each ticker once, using only its first filing after publication.
        "tickers_after": Span(
            F.greatest(start, F.col("previous")), F.date_sub(filed_date, 1), F.lit(1)
        ),
    }
    totals = totals_by_day(filings, keys, "publication_date", spans)
    document_dates = documents.select("document_number", CATEGORY, "publication_date")
    return join_lookup(document_dates, totals, [CATEGORY, "publication_date"]).select(
        "document_number", "form_type", *spans
    )


def deadline_calendar(documents: DataFrame, members: DataFrame) -> DataFrame:
    """Return the number of regulations due and the earliest one, per listed company and month.

    ``documents`` must have a ``compliance_deadline`` column.
    """
    deadline = F.struct(
        F.col("compliance_deadline").alias("first_deadline"),
        F.col("document_number").alias("first_document_number"),
    )
    monthly_deadlines = (
        documents.groupBy(
            CATEGORY, F.trunc("compliance_deadline", "month").alias("deadline_month")
        )
        .agg(
            F.count("compliance_deadline").alias("due"), F.min(deadline).alias("first")
        )
        .filter(F.col("due") > 0)
    )
    companies = members.select("company_id", "primary_ticker", CATEGORY).distinct()
    return (
        join_lookup(companies, monthly_deadlines, [CATEGORY])
        .groupBy("company_id", "deadline_month", "primary_ticker")
        .agg(F.sum("due").alias("regulation_count"), F.min("first").alias("first"))
        .select(
            "company_id",
            "deadline_month",
            "primary_ticker",
            "regulation_count",
            "first.*",
        )
    )
