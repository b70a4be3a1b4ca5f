"""Match ingested documents against saved searches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulescope.functions import text
from rulescope.operators.joins import join_lookup
from rulescope.search.filters import ATTRIBUTES, filter_columns, passes


def match_requests(silver: DataFrame, requests: DataFrame) -> DataFrame:
    """Return an alert per request and document where some version matches all filters and terms.

    Since every term must match, only one is needed as the join key: the longest, which is the most
    likely to be rare. The remaining terms and the filters are checked per row after the join.
    """
    by_length = F.transform(
        "wanted", lambda term: F.struct(F.length(term), term.alias("term"))
    )
    queries = requests.withColumn("wanted", text.distinct_tokens("query_text")).select(
        "request_id",
        "wanted",
        F.array_max(by_length)["term"].alias("term"),
        F.struct(*filter_columns(requests)[0]).alias("filters"),
    )
    versions = silver.filter(F.isnotnull("document_number")).select(
        "document_number",
        F.col("_ingested_at").alias("first_ingested_at"),
        *ATTRIBUTES,
        text.distinct_tokens("abstract").alias("held"),
    )
    candidates = join_lookup(
        versions.withColumn("term", F.explode_outer("held")), queries, ["term"]
    )
    has_all_terms = F.size(F.array_except("wanted", "held")) == 0
    return deduplicate_alerts(
        candidates.filter(passes(F.col("filters")) & has_all_terms)
    )


def deduplicate_alerts(alerts: DataFrame) -> DataFrame:
    """Keep one alert per request and document, with the earliest matching ingestion time."""
    return alerts.groupBy("request_id", "document_number").agg(
        F.min("first_ingested_at").alias("first_ingested_at")
    )
