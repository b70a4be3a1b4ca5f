"""Detect incomplete fetches by following pagination links.

Chains are traversed by pointer doubling: each iteration replaces a page's pointer with its
successor's pointer. The number of joins is logarithmic in the chain length, and a chain is never
collected into a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulescope.functions.expressions import first_match
from rulescope.functions.payloads import get_field_string, result_count
from rulescope.operators.joins import join_large, join_lookup
from rulescope.storage.scratch import materialize, materialize_with_metrics


def extract_page_links(landing: DataFrame) -> DataFrame:
    """Return each ingested ``page`` URL and the ``link`` from its latest payload with results."""
    link = get_field_string("raw_json", "next_page_url").alias("link")
    version = F.when(
        F.isnotnull(result_count("raw_json")), F.struct("_ingested_at", link)
    )
    return (
        landing.filter(F.col("_source_file").isNotNull())
        .withColumn("version", version)
        .groupBy(F.col("_source_file").alias("page"))
        .agg(F.max("version").alias("latest"))
        .filter(F.col("latest").isNotNull())
        .select("page", "latest.link")
    )


def audit_page_chains(links: DataFrame) -> DataFrame:
    """Classify the chain from each page with no incoming link as complete, broken or a loop."""
    links = materialize(links)
    targets = links.select(F.col("page").alias("link"), F.lit(True).alias("continues"))
    pages = materialize(join_large(links, targets, ["link"], "left"))
    cycle_pages = _find_cycle_pages(pages.filter("continues"))

    status = first_match(
        [
            (F.isnull("link"), "complete"),
            (F.isnull("continues"), "broken"),
            (F.isnotnull("loop_length"), "loop"),
        ],
        None,
    )
    # Terminal and cycle pages are already resolved. The rest start with a count of 1 and a pointer.
    chains = join_large(pages, cycle_pages, ["page"], "left").select(
        "page",
        F.col("link").alias("ahead"),
        status.alias("status"),
        F.coalesce("loop_length", F.lit(1)).alias("page_count"),
        F.coalesce("closes_loop", "page").alias("last_page"),
    )
    referenced_pages = links.select(F.col("link").alias("page")).distinct()
    return join_large(
        _resolve_chains(chains), referenced_pages, ["page"], "left_anti"
    ).select(
        F.col("page").alias("first_page"),
        "status",
        "page_count",
        "last_page",
        F.when(F.col("status") == "broken", F.col("ahead")).alias("resume_url"),
    )


def _resolve_chains(chains: DataFrame) -> DataFrame:
    """Extend each unresolved chain with its successor's chain until all have a ``status``."""
    unresolved_count = F.count_if(F.isnull("status"))
    current, metrics = materialize_with_metrics(chains, unfinished=unresolved_count)
    resolved = current.filter(F.isnotnull("status"))
    while metrics["unfinished"]:
        unresolved = current.filter(F.isnull("status"))
        extended = _join_next_page(unresolved, resolved.unionByName(unresolved)).select(
            "page",
            "next.ahead",
            "next.status",
            (F.col("page_count") + F.col("next.page_count")).alias("page_count"),
            "next.last_page",
        )
        current, metrics = materialize_with_metrics(
            extended, unfinished=unresolved_count
        )
        resolved = resolved.unionByName(current.filter(F.isnotnull("status")))
    return resolved


def _find_cycle_pages(links: DataFrame) -> DataFrame:
    """Return each page in a cycle with its ``loop_length`` and predecessor (``closes_loop``).

    Each iteration drops pages that point past the end of a chain or have no incoming pointer. At
    convergence only cycles remain, each labelled with its minimum page URL.
    """
    state = links.select(
        "page", "link", F.col("link").alias("ahead"), F.col("page").alias("loop")
    )
    previous_page_count = None
    while True:
        targets = state.select(F.col("ahead").alias("page")).distinct()
        referenced_pages = join_large(state, targets, ["page"], "left_semi")
        doubled = _join_next_page(
            referenced_pages, state.select("page", "ahead", "loop")
        ).select(
            "page",
            "link",
            "next.ahead",
            F.least("loop", "next.loop").alias("loop"),
            (F.col("next.loop") < F.col("loop")).alias("renamed"),
        )
        state, metrics = materialize_with_metrics(
            doubled, pages=F.count("*"), renamed=F.count_if("renamed")
        )
        if metrics["pages"] in (0, previous_page_count) and not metrics["renamed"]:
            break
        previous_page_count = metrics["pages"]
    cycle_lengths = state.groupBy("loop").agg(F.count("*").alias("loop_length"))
    return join_lookup(state, cycle_lengths, ["loop"]).select(
        F.col("link").alias("page"), F.col("page").alias("closes_loop"), "loop_length"
    )


def _join_next_page(df: DataFrame, pages: DataFrame) -> DataFrame:
    """Join each row to its successor in ``pages``, added as the struct column ``next``."""
    successors = pages.select(F.col("page").alias("ahead"), F.struct("*").alias("next"))
    return join_large(df, successors, ["ahead"])
