"""Build the dashboard's main table: documents with their market impact metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulescope.operators.exposure import with_company_counts, with_first_tickers
from rulescope.operators.filings import Market, with_filing_counts


def with_market_impact(documents: DataFrame, market: Market) -> DataFrame:
    """Add each document's company count, related filing count and first tickers."""
    with_counts = with_filing_counts(
        with_company_counts(documents, market.members), market
    )
    return with_first_tickers(with_counts, market.members)


def format_tickers_for_export(enriched: DataFrame) -> DataFrame:
    """Convert ``top_affected_tickers`` to a comma-separated string for flat exports."""
    return enriched.withColumn(
        "top_affected_tickers", F.array_join("top_affected_tickers", ",")
    )
