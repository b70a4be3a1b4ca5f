"""Apply a change log to the company tables.

Each change sets an absolute state rather than a delta, so only the latest change per membership or
ticker matters. Duplicate, late-arriving and replayed changes are therefore safe to apply.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulescope.operators.joins import join_lookup
from rulescope.operators.ranking import first_per_group
from rulescope.taxonomy import INDUSTRY_RELATIONSHIP

ADD_INDUSTRY = "add_industry"
DROP_INDUSTRY = "drop_industry"
SET_TICKER = "set_ticker"


def get_latest_changes(changes: DataFrame, *keys: str) -> DataFrame:
    """Return the latest change per key, by timestamp and then id. Nulls rank as oldest."""
    order = [F.desc_nulls_last("changed_at"), F.desc_nulls_last("change_id")]
    return first_per_group(changes, keys, order)


def resolve_membership_changes(changes: DataFrame) -> DataFrame:
    """Return the final ``is_member`` state for each changed company and industry group pair."""
    membership_changes = changes.filter(
        F.col("change_type").isin(ADD_INDUSTRY, DROP_INDUSTRY)
        & F.col("value").isNotNull()
    ).select(
        "company_id",
        F.col("value").alias("sec_industry_group"),
        (F.col("change_type") == ADD_INDUSTRY).alias("is_member"),
        "changed_at",
        "change_id",
    )
    return get_latest_changes(membership_changes, "company_id", "sec_industry_group")


def apply_industry_changes(characteristics: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert one characteristics row per added membership and delete dropped memberships."""
    columns = characteristics.columns
    resolved = resolve_membership_changes(changes).withColumns(
        {
            "relationship_type": F.lit(INDUSTRY_RELATIONSHIP),
            "value": F.col("sec_industry_group"),
        }
    )
    unchanged = join_lookup(
        characteristics, resolved.select(*columns), columns, "left_anti"
    )
    return unchanged.unionByName(resolved.filter("is_member").select(*columns))


def apply_ticker_changes(companies: DataFrame, changes: DataFrame) -> DataFrame:
    """Update companies to their latest ticker. A null ticker delists; no company is inserted."""
    latest = get_latest_changes(
        changes.filter(F.col("change_type") == SET_TICKER), "company_id"
    )
    ticker_updates = latest.select("company_id", "change_id", "value")
    ticker = F.when(F.col("change_id").isNull(), F.col("primary_ticker")).otherwise(
        F.col("value")
    )
    return (
        join_lookup(companies, ticker_updates, ["company_id"], "left")
        .withColumn("primary_ticker", ticker)
        .select(*companies.columns)
    )
