"""Regulation trends over time and agency comparisons."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulescope.functions.expressions import zero_if_null
from rulescope.operators.bronze import extract_agency_names

GRAINS = ("week", "month", "quarter", "year")
TREND_DIMENSIONS = {"topic": "primary_topic", "agency": "agency_name"}


def explode_periods(date_col: Column | str, grains: Sequence[str]) -> Column:
    """Return a generator expression that emits a date's ``period_start`` for each ``grain``."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"), F.trunc(date_col, grain).alias("period_start")
        )
        for grain in grains
    ]
    return F.inline(F.array(*periods))


def compute_trends(
    gold: DataFrame,
    grains: Sequence[str] = GRAINS,
    dimensions: Mapping[str, str] = TREND_DIMENSIONS,
) -> DataFrame:
    """Count regulations and agencies per period and dimension value, with the prior period's total.

    Weeks start on Monday. ``dimensions`` maps each output label to a string column of ``gold``.
    """
    dimension_structs = [
        F.struct(F.lit(name).alias("dimension"), F.col(column).alias("dimension_value"))
        for name, column in dimensions.items()
    ]
    totals = (
        gold.filter(F.col("publication_date").isNotNull())
        .select("*", explode_periods("publication_date", grains))
        .select("*", F.inline(F.array(*dimension_structs)))
        .groupBy("grain", "period_start", "dimension", "dimension_value")
        .agg(
            F.sum("regulation_count").alias("total_regulations"),
            F.count_distinct("agency_name").alias("unique_agencies"),
        )
    )
    window = Window.partitionBy("grain", "dimension", "dimension_value").orderBy(
        "period_start"
    )
    previous_period = F.call_function(
        "trunc", F.date_sub("period_start", 1), F.col("grain")
    )
    is_consecutive = F.lag("period_start").over(window) == previous_period
    previous_total = F.when(is_consecutive, F.lag("total_regulations").over(window))
    return totals.withColumn("previous_total", zero_if_null(previous_total))


def agency_profiles(current_silver: DataFrame) -> DataFrame:
    """Return each agency's document counts and top topic, including documents it does not lead."""
    count_conditions = {
        "document_count": F.lit(True),
        "lead_count": F.col("agency") == F.col("agency_name"),
        "joint_count": F.size("agencies") > 1,
        "rule_count": F.col("regulation_type") == "Rule",
        "proposed_rule_count": F.col("regulation_type") == "Proposed Rule",
        "notice_count": F.col("regulation_type") == "Notice",
    }
    topic_counts = (
        current_silver.withColumn("agencies", extract_agency_names("agencies_json"))
        .withColumn("agency", F.explode_outer("agencies"))
        .filter(F.col("agency").isNotNull())
        .groupBy("agency", "primary_topic")
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
    )
    top_topic = F.min_by(
        "primary_topic", F.struct(-F.col("document_count"), "primary_topic")
    )
    return topic_counts.groupBy(F.col("agency").alias("agency_name")).agg(
        *[F.sum(name).alias(name) for name in count_conditions],
        top_topic.alias("top_topic")
    )
