"""Industry groups, their regulatory categories and their member companies."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulescope.functions.expressions import first_match
from rulescope.operators.joins import join_large, join_lookup
from rulescope.storage.tables import LISTED_MEMBERS
from rulescope.taxonomy import (
    CATEGORY_SUBSTRINGS,
    INDUSTRY_RELATIONSHIP,
    OTHER_CATEGORY,
)

CategoryRules = Mapping[str, Sequence[str]]


def categorize_industry(
    group: Column | str, rules: CategoryRules = CATEGORY_SUBSTRINGS
) -> Column:
    """Return the first category with a substring match in the lowercased group name, or 'Other'."""
    group_name = F.lower(group)
    patterns = {
        category: "|".join(map(re.escape, terms)) for category, terms in rules.items()
    }
    return first_match(
        [
            (group_name.rlike(pattern), category)
            for category, pattern in patterns.items()
        ],
        OTHER_CATEGORY,
    )


def select_industry_memberships(characteristics: DataFrame) -> DataFrame:
    """Select ``company_id`` and ``sec_industry_group`` from the industry characteristics."""
    return characteristics.filter(
        F.col("relationship_type") == INDUSTRY_RELATIONSHIP
    ).select("company_id", F.col("value").alias("sec_industry_group"))


def filter_regulated_industries(
    df: DataFrame, rules: CategoryRules = CATEGORY_SUBSTRINGS
) -> DataFrame:
    """Add ``regulatory_category`` and drop rows whose industry group matches no category."""
    category = categorize_industry("sec_industry_group", rules)
    return df.withColumn("regulatory_category", category).filter(
        category != OTHER_CATEGORY
    )


def filter_listed_companies(companies: DataFrame) -> DataFrame:
    """Keep companies with a non-null ticker. An empty string counts as a ticker."""
    return companies.filter(F.col("primary_ticker").isNotNull())


def count_companies(
    memberships: DataFrame,
    rules: CategoryRules = CATEGORY_SUBSTRINGS,
    within: Sequence[str] = (),
) -> DataFrame:
    """Build the industry table by counting distinct companies, listed or not, per regulated group.

    ``within`` specifies additional grouping columns.
    """
    return (
        filter_regulated_industries(memberships, rules)
        .groupBy(*within, "regulatory_category", "sec_industry_group")
        .agg(F.count_distinct("company_id").alias("company_count"))
    )


def get_listed_members(
    characteristics: DataFrame,
    companies: DataFrame,
    rules: CategoryRules = CATEGORY_SUBSTRINGS,
) -> DataFrame:
    """Return one row per characteristic that links a listed company to a regulated industry.

    This is the company side of every exposure join: a document matches all rows in its category.
    Duplicates are preserved because they must also appear in the exposure table.
    """
    memberships = filter_regulated_industries(
        select_industry_memberships(characteristics), rules
    )
    members = join_lookup(
        memberships, filter_listed_companies(companies), ["company_id"]
    )
    return members.select(*LISTED_MEMBERS.columns)


def get_all_members(
    characteristics: DataFrame,
    companies: DataFrame,
    rules: CategoryRules = CATEGORY_SUBSTRINGS,
) -> DataFrame:
    """Return every company in each regulated group, labeled 'listed', 'unlisted' or 'unknown'."""
    memberships = (
        filter_regulated_industries(select_industry_memberships(characteristics), rules)
        .filter(F.col("company_id").isNotNull())
        .groupBy("sec_industry_group", "company_id", "regulatory_category")
        .agg(F.count("*").alias("membership_rows"))
    )
    listing_status = F.when(F.col("primary_ticker").isNull(), "unlisted").otherwise(
        "listed"
    )
    known_companies = companies.withColumn("listing", listing_status)
    return join_large(memberships, known_companies, ["company_id"], "left").select(
        *memberships.columns,
        F.coalesce("listing", F.lit("unknown")).alias("listing"),
        "company_name",
        "primary_ticker",
    )
