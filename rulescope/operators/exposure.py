"""Compute which listed companies are exposed to each regulation.

Exposure is the cross product of two small inputs: a category's documents and its listed members.
Only ``link_companies`` materializes it. Counts and lists are aggregated once per category and then
joined to the documents, so their cost scales with the sum of the input sizes, not their product.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulescope.functions.expressions import zero_if_null
from rulescope.operators.documents import repartition_by_document_number
from rulescope.operators.joins import fan_out, join_lookup, sort_before_join
from rulescope.operators.ranking import top_per_group
from rulescope.storage.tables import EXPOSURE

CATEGORY = "regulatory_category"
MAX_TICKERS_SHOWN = 10


def select_document_metadata(documents: DataFrame) -> DataFrame:
    """Select the document columns that are denormalized into exposure rows."""
    title = F.col("title").alias("regulation_title")
    return documents.select("document_number", title, CATEGORY, "publication_date")


def expand_by_document(documents: DataFrame, category_rows: DataFrame) -> DataFrame:
    """Fan out each category's rows to every ``document_number`` in that category."""
    return fan_out(
        documents.select("document_number", CATEGORY), category_rows, [CATEGORY]
    )


def join_categories(
    df: DataFrame, category_lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Broadcast-join a lookup with one row per category. The category rules bound its size."""
    return df.join(F.broadcast(category_lookup), CATEGORY, how)


def collect_categories(df: DataFrame) -> list[str]:
    """Collect the sorted distinct categories. The category rules keep the result small."""
    return sorted(df.agg(F.collect_set(CATEGORY)).first()[0])


def count_documents_per_category(documents: DataFrame) -> DataFrame:
    """Count the ``documents`` in each category."""
    return documents.groupBy(CATEGORY).agg(F.count("*").alias("documents"))


def link_companies(
    documents: DataFrame, members: DataFrame, partition_by: Column | str = CATEGORY
) -> DataFrame:
    """Build the exposure table: one row per document and listed member of its category.

    Documents are range-partitioned by number because category cardinality is too low. The joined
    rows are never shuffled, and lookups by document number can skip most files. Rows are ordered
    by ``partition_by``, which determines a document's partition in the stored table.
    """
    partitioned = repartition_by_document_number(select_document_metadata(documents))
    ordered = sort_before_join(partitioned, partition_by, "document_number")
    return join_lookup(ordered, members, [CATEGORY]).select(*EXPOSURE.columns)


def link_industries(documents: DataFrame, industries: DataFrame) -> DataFrame:
    """Return one row per document and industry group in its category, with the company count."""
    return expand_by_document(documents, industries).select(
        "document_number", "sec_industry_group", CATEGORY, "company_count"
    )


def with_company_counts(documents: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``affected_company_count``: the number of distinct listed companies per document."""
    counts = members.groupBy(CATEGORY).agg(
        F.count_distinct("company_id").alias("_companies")
    )
    return join_categories(documents, counts, "left").select(
        *documents.columns, zero_if_null("_companies").alias("affected_company_count")
    )


def with_first_tickers(
    documents: DataFrame, members: DataFrame, limit: int = MAX_TICKERS_SHOWN
) -> DataFrame:
    """Add ``top_affected_tickers``: the first ``limit`` sorted distinct tickers, null if none."""
    tickers = members.select(CATEGORY, "primary_ticker").distinct()
    tickers_by_category = (
        top_per_group(tickers, [CATEGORY], ["primary_ticker"], limit)
        .groupBy(CATEGORY)
        .agg(
            F.sort_array(F.collect_list("primary_ticker")).alias("top_affected_tickers")
        )
    )
    return join_categories(documents, tickers_by_category, "left").select(
        *documents.columns, "top_affected_tickers"
    )


def diff_exposure(
    documents: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Return the links whose exposure row count differs between two listed member snapshots."""
    link_keys = ["company_id", "primary_ticker", "sec_industry_group"]
    snapshots = before.withColumn("is_new", F.lit(False)).unionByName(
        after.withColumn("is_new", F.lit(True))
    )
    changed = (
        snapshots.groupBy(CATEGORY, *link_keys)
        .agg(
            F.count_if(~F.col("is_new")).alias("rows_before"),
            F.count_if("is_new").alias("rows_after"),
        )
        .filter(F.col("rows_before") != F.col("rows_after"))
    )
    return expand_by_document(documents, changed).select(
        "document_number", *link_keys, "rows_before", "rows_after"
    )
