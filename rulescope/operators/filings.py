"""Match regulations to securities filings within a window around the publication date.

A document's related filings depend only on its category and publication date. Only
``link_filings`` materializes them per document; all counts are pre-aggregated by category and day.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulescope.functions.dates import FilingWindow
from rulescope.functions.expressions import zero_if_null
from rulescope.operators.exposure import CATEGORY, select_document_metadata
from rulescope.operators.joins import fan_out, join_lookup
from rulescope.operators.spans import Span, totals_by_day
from rulescope.storage.tables import LISTED_MEMBERS, LISTED_REPORTS, RELATED_FILINGS
from rulescope.storage.warehouse import Warehouse
from rulescope.taxonomy import RELATED_FORMS

CIK_LENGTH = 10


def pad_cik(cik: Column | str) -> Column:
    """Zero-pad a report's CIK to the company index format. Whitespace is not trimmed."""
    return F.lpad(cik, CIK_LENGTH, "0")


def filter_forms(reports: DataFrame, forms: Sequence[str] = RELATED_FORMS) -> DataFrame:
    """Keep reports whose form type exactly matches one of ``forms``."""
    return reports.filter(F.col("form_type").isin(*forms))


def match_filers(reports: DataFrame, companies: DataFrame) -> DataFrame:
    """Left-join reports to companies on padded CIK. Unmatched reports get null company columns."""
    filings = reports.select(
        "cik", pad_cik("cik").alias("padded_cik"), "form_type", "filed_date"
    )
    filers = companies.select(
        F.col("cik").alias("padded_cik"), "company_id", "primary_ticker"
    )
    matched = join_lookup(
        filings, filers.dropna(subset="padded_cik"), ["padded_cik"], "left"
    )
    return matched.select(*filings.columns, "company_id", "primary_ticker")


@dataclass(frozen=True)
class Market:
    """The listed members of each category, the filing index, and the filing match criteria."""

    members: DataFrame
    reports: DataFrame
    window: FilingWindow = FilingWindow()
    forms: Sequence[str] = RELATED_FORMS

    @classmethod
    def read(cls, warehouse: Warehouse) -> "Market":
        """Read the listed members and their reports as of the last build or refresh."""
        return cls(warehouse.read(LISTED_MEMBERS), warehouse.read(LISTED_REPORTS))

    def listed_reports(self) -> DataFrame:
        """Return listed members' reports that have a filing date and an eligible form type."""
        filers = self.members.select(F.col("cik").alias("_filer")).distinct()
        listed = join_lookup(self._dated_reports(), filers, ["_filer"], "left_semi")
        return listed.select(*LISTED_REPORTS.columns)

    def filings(self) -> DataFrame:
        """Return one row per member and report that it filed."""
        filers = self.members.select(
            F.col("cik").alias("_filer"), CATEGORY, "primary_ticker"
        )
        return join_lookup(self._dated_reports(), filers, ["_filer"]).drop(
            "_filer", "company_name"
        )

    def daily_filings(self, *columns: str) -> DataFrame:
        """Count ``filings()`` rows as ``filing_rows``, grouped by category, day and ``columns``.

        Members are pre-aggregated, so duplicates increase the count without fanning out the join.
        """
        ticker_columns = [column for column in columns if column == "primary_ticker"]
        filers = self.members.groupBy(
            F.col("cik").alias("_filer"), CATEGORY, *ticker_columns
        ).count()
        return (
            join_lookup(self._dated_reports(), filers, ["_filer"])
            .groupBy(CATEGORY, "filed_date", *columns)
            .agg(F.sum("count").alias("filing_rows"))
        )

    def reach(self, weight: Column) -> Span:
        """Return the weighted span of publication dates whose window contains ``filed_date``."""
        filed_date = F.col("filed_date")
        start = self.window.first_publication(filed_date)
        end = self.window.last_publication(filed_date)
        return Span(start, end, weight)

    def _dated_reports(self) -> DataFrame:
        valid_reports = filter_forms(self.reports, self.forms).filter(
            F.col("filed_date").isNotNull()
        )
        return valid_reports.withColumns(
            {"_filer": pad_cik("cik"), "filing_company": F.col("company_name")}
        )


def join_filings_in_window(
    publications: DataFrame,
    filings: DataFrame,
    window: FilingWindow,
    join_keys: Sequence[str] = (CATEGORY,),
) -> DataFrame:
    """Join each publication to the filings that match on ``join_keys`` and fall in its window.

    Publications are exploded to one row per month in their window, turning the range join into an
    equi-join on month with few false positives. A publication's rows stay in one task, so each
    output file holds few distinct publications and Parquet can dictionary-encode their text.
    """
    publication_month = F.trunc("publication_date", "month")
    months = [
        F.add_months(publication_month, n)
        for n in range(-window.months, window.months + 1)
    ]

    def explode_window_months(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                "_start": window.start("publication_date"),
                "_end": window.end("publication_date"),
            }
        ).withColumn("_month", F.explode(F.array(*months)))

    filings_by_month = filings.withColumn("_month", F.trunc("filed_date", "month"))
    return (
        fan_out(
            publications,
            filings_by_month,
            [*join_keys, "_month"],
            ordered=True,
            expand=explode_window_months,
        )
        .filter(F.col("filed_date").between(F.col("_start"), F.col("_end")))
        .drop("_month", "_start", "_end")
    )


def link_filings(documents: DataFrame, market: Market) -> DataFrame:
    """Build the related filings table: one row per exposure row and report in its window."""
    pairs = join_filings_in_window(
        select_document_metadata(documents), market.filings(), market.window
    )
    return pairs.withColumnRenamed("publication_date", "regulation_date").select(
        *RELATED_FILINGS.columns
    )


def count_filings_per_publication_day(
    daily_filings: DataFrame, market: Market
) -> DataFrame:
    """Compute ``related_filing_count`` per category and publication date."""
    spans = {"related_filing_count": market.reach(F.col("filing_rows"))}
    return totals_by_day(daily_filings, [CATEGORY], "publication_date", spans)


def count_documents_per_filing_day(
    documents: DataFrame, window: FilingWindow, keys: Sequence[str] = (CATEGORY,)
) -> DataFrame:
    """Count the ``documents`` related to a filing, by ``keys`` and ``filed_date``."""
    daily_counts = documents.groupBy(*keys, "publication_date").count()
    span = Span(
        window.start("publication_date"), window.end("publication_date"), F.col("count")
    )
    return totals_by_day(daily_counts, keys, "filed_date", {"documents": span})


def get_latest_filing_day(filing_days: DataFrame, window: FilingWindow) -> DataFrame:
    """Return the latest in-window filing day's row for each category and ``publication_date``.

    ``filing_days`` must have one row per category and ``filed_date``. A filing day remains the
    latest until the next one enters the window.
    """
    filed_date = F.col("filed_date")
    next_filed_date = F.lead(filed_date).over(
        Window.partitionBy(CATEGORY).orderBy(filed_date)
    )
    start = window.first_publication(filed_date)
    day_before_next_start = F.date_sub(window.first_publication(F.col("_following")), 1)
    end = F.least(window.last_publication(filed_date), day_before_next_start)
    return (
        filing_days.withColumn("_following", next_filed_date)
        .filter(start <= end)
        .select(
            *filing_days.columns,
            F.explode(F.sequence(start, end)).alias("publication_date")
        )
    )


def with_filing_counts(documents: DataFrame, market: Market) -> DataFrame:
    """Add ``related_filing_count``: the number of related filing rows, including duplicates."""
    counts = count_filings_per_publication_day(market.daily_filings(), market)
    return join_lookup(
        documents, counts, [CATEGORY, "publication_date"], "left"
    ).select(
        *documents.columns,
        zero_if_null("related_filing_count").alias("related_filing_count")
    )
