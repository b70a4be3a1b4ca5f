"""Streaming jobs for company data: industry changes and newly filed reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rulescope.functions.expressions import zero_if_null
from rulescope.operators.company_changes import (
    get_latest_changes,
    resolve_membership_changes,
)
from rulescope.operators.exposure import CATEGORY
from rulescope.operators.filings import (
    Market,
    count_filings_per_publication_day,
    get_latest_filing_day,
)
from rulescope.operators.industries import count_companies, select_industry_memberships
from rulescope.operators.joins import join_large, join_lookup, union_by_name
from rulescope.storage import tables
from rulescope.storage.scratch import materialize
from rulescope.storage.warehouse import Warehouse
from rulescope.streaming.feed import Batch, Feed
from rulescope.streaming.merge import (
    PARTITION_COLUMN,
    merge,
    read_partitions,
    with_partitioning,
    get_affected_partitions,
)

FILING_COUNTS = with_partitioning(tables.FILING_COUNTS, "year(publication_date)")
MEMBERSHIPS_PER_PARTITION = 250_000

_CATEGORY_DATE_KEY = [CATEGORY, "publication_date"]


def start_industries_stream(
    warehouse: Warehouse,
    changes: Feed,
    characteristics: DataFrame,
    memberships_per_partition: int = MEMBERSHIPS_PER_PARTITION,
) -> StreamingQuery:
    """Maintain the membership and industry tables, initialized from ``characteristics``.

    Removals are stored as timestamped tombstones, so late-arriving older additions cannot undo them.
    Memberships are partitioned by company, so company counts are additive and only affected
    partitions are recounted. The first batch sets the partition count based on the data size.
    """

    def process_batch(batch: Batch) -> None:
        initial = select_industry_memberships(characteristics).withColumn(
            "is_member", F.lit(True)
        )
        if batch.is_first:
            layout = [(initial.count() // memberships_per_partition + 1,)]
            warehouse.replace_with(tables.MEMBERSHIP_LAYOUT, layout)
        (partition_count,) = warehouse.read(tables.MEMBERSHIP_LAYOUT).first()
        partition_expr = f"pmod(hash(company_id), {partition_count})"
        membership_table = with_partitioning(tables.MEMBERSHIPS, partition_expr)

        updates = materialize(resolve_membership_changes(batch.rows))
        partitions = get_affected_partitions(membership_table, updates, batch)

        def upsert_memberships(existing: DataFrame) -> DataFrame:
            combined = union_by_name(initial if batch.is_first else existing, updates)
            return get_latest_changes(combined, "company_id", "sec_industry_group")

        def recount_companies(_: DataFrame) -> DataFrame:
            members = read_partitions(warehouse, membership_table, partitions).filter(
                "is_member"
            )
            return count_companies(
                members.withColumn(PARTITION_COLUMN, F.expr(partition_expr)),
                within=[PARTITION_COLUMN],
            )

        merge(warehouse, membership_table, batch, partitions, upsert_memberships)
        merge(
            warehouse,
            with_partitioning(tables.MEMBERSHIP_COUNTS, PARTITION_COLUMN),
            batch,
            partitions,
            recount_companies,
        )
        grouped = warehouse.read(tables.MEMBERSHIP_COUNTS).groupBy(
            CATEGORY, "sec_industry_group"
        )
        industries = grouped.agg(F.sum("company_count").alias("company_count"))
        warehouse.replace(tables.INDUSTRIES, industries)

    return changes.start(warehouse, "industries", process_batch)


def start_filing_counts_stream(
    warehouse: Warehouse, reports: Feed, members: DataFrame
) -> StreamingQuery:
    """Incrementally update related filing counts from incoming reports.

    A filing relates to every document in a category over a six-month window. Counts are therefore
    aggregated by category and publication date, making batch cost independent of document count.
    """

    def process_batch(batch: Batch) -> None:
        market = Market(members, batch.rows)
        daily_filings = materialize(market.daily_filings())
        new_counts = join_large(
            count_filings_per_publication_day(daily_filings, market),
            get_latest_filing_day(daily_filings, market.window),
            _CATEGORY_DATE_KEY,
        ).withColumnRenamed("filed_date", "latest_filed_date")

        def merge_counts(existing: DataFrame) -> DataFrame:
            grouped = union_by_name(existing, new_counts).groupBy(*_CATEGORY_DATE_KEY)
            return grouped.agg(
                F.sum("related_filing_count").alias("related_filing_count"),
                F.max("latest_filed_date").alias("latest_filed_date"),
            )

        merge(
            warehouse,
            FILING_COUNTS,
            batch,
            get_affected_partitions(FILING_COUNTS, new_counts, batch),
            merge_counts,
        )

    return reports.start(warehouse, "filing_counts", process_batch)


def get_filing_counts(warehouse: Warehouse, documents: DataFrame) -> DataFrame:
    """Return each document's current related filing count and latest filing date."""
    document_keys = documents.select("document_number", *_CATEGORY_DATE_KEY)
    return join_lookup(
        document_keys, warehouse.read(FILING_COUNTS), _CATEGORY_DATE_KEY, "left"
    ).select(
        "document_number",
        zero_if_null("related_filing_count").alias("related_filing_count"),
        "latest_filed_date",
    )
