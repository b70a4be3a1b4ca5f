"""Compact, mergeable HyperLogLog sketches of exposure, since distinct counts are not additive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulescope.operators.exposure import CATEGORY
from rulescope.operators.joins import join_lookup
from rulescope.reports.trends import explode_periods
from rulescope.storage.tables import EXPOSURE_SKETCHES

# 2**13 HyperLogLog registers give a standard error of about 1.2%.
PRECISION_BITS = 13
SKETCH_GRAINS = ("month", "quarter", "year")


def sketch_exposure(documents: DataFrame, members: DataFrame) -> DataFrame:
    """Build sketches of exposed ``companies`` and ``regulations`` per month and industry group.

    Within a category, documents vary only by month and companies only by industry group. Each
    side is therefore sketched once before the join, without generating the exposure rows.
    """
    regulation_sketches = (
        documents.filter(F.col("publication_date").isNotNull())
        .groupBy(CATEGORY, F.trunc("publication_date", "month").alias("month"))
        .agg(_sketch("document_number").alias("regulations"))
    )
    company_sketches = members.groupBy(CATEGORY, "sec_industry_group").agg(
        _sketch("company_id").alias("companies")
    )
    return join_lookup(regulation_sketches, company_sketches, [CATEGORY]).select(
        *EXPOSURE_SKETCHES.columns
    )


def estimate_exposure(
    sketches: DataFrame, grains: Sequence[str] = SKETCH_GRAINS
) -> DataFrame:
    """Estimate distinct counts per period and industry group, with totals under a null group."""

    def estimate_distinct(column: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(column))

    return (
        sketches.select("*", explode_periods("month", grains))
        .withColumn(
            "sec_industry_group", F.explode(F.array("sec_industry_group", F.lit(None)))
        )
        .groupBy("grain", "period_start", "sec_industry_group")
        .agg(
            estimate_distinct("companies").alias("company_count"),
            estimate_distinct("regulations").alias("regulation_count"),
        )
    )


def _sketch(column: str) -> Column:
    """Build an HLL sketch, hashing values first because the sketch would skip empty strings."""
    return F.hll_sketch_agg(F.xxhash64(column), PRECISION_BITS)
