"""The gold table: counts and document lists per publication date, type, topic and agency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulescope.operators.joins import join_lookup, union_by_name, get_partition_count
from rulescope.storage.scratch import materialize_with_metrics
from rulescope.storage.tables import GOLD

GOLD_KEY = ("publication_date", "regulation_type", "primary_topic", "agency_name")
ENTRY_FIELDS = ("document_number", "title", "summary", "pdf_url")

# About 25 MB of entries, the practical limit for a single Parquet row.
ENTRIES_PER_ROW = 50_000


def count_groups(silver: DataFrame) -> DataFrame:
    """Count silver rows per gold key, including null keys.

    Skips the document lists, which metrics and trends do not need.
    """
    return silver.groupBy(*GOLD_KEY).agg(F.count("*").alias("regulation_count"))


def roll_up(silver: DataFrame, entries_per_row: int = ENTRIES_PER_ROW) -> DataFrame:
    """Aggregate silver by gold key, collecting one entry per silver row, including duplicates.

    A group normally produces one row with ``part`` 0. A group larger than ``entries_per_row`` is
    split into parts 1, 2, ..., built by separate tasks, whose counts sum to the group total.
    ``silver`` is read twice, first for its keys only, so it should be materialized.
    """
    entries = silver.select(
        F.struct(*GOLD_KEY).alias("key"), F.struct(*ENTRY_FIELDS).alias("entry")
    )
    part_counts = entries.groupBy("key").agg(
        F.ceil(F.count("*") / entries_per_row).alias("parts")
    )
    oversized, metrics = materialize_with_metrics(
        part_counts.filter(F.col("parts") > 1), groups=F.count("*")
    )
    with_parts = entries.withColumn("part", F.lit(0))
    if metrics["groups"]:
        with_parts = join_lookup(
            with_parts, oversized, ["key"], "left_anti"
        ).unionByName(_assign_parts(join_lookup(entries, oversized, ["key"])))
    aggregated = with_parts.groupBy("key", "part").agg(
        F.count("*").alias("regulation_count"),
        F.sort_array(F.collect_list("entry")).alias("regulations"),
    )
    return aggregated.select("key.*", "*").select(*GOLD.columns)


def _assign_parts(entries: DataFrame) -> DataFrame:
    """Assign each entry a ``part`` by hash, distributing duplicates round-robin across parts."""
    entry_counts = entries.groupBy("key", "parts", "entry").agg(
        F.count("*").alias("copies")
    )
    offset = F.explode(F.sequence(F.lit(1), F.least("copies", "parts"))).alias("turn")
    part = (
        (F.pmod(F.hash("entry") + F.col("turn"), F.col("parts")) + 1)
        .cast("int")
        .alias("part")
    )
    assignments = (
        entry_counts.select("*", offset).select("*", part).repartition("key", "part")
    )
    copy_index = F.explode(F.sequence("turn", "copies", "parts")).alias("copy")
    return assignments.select("key", "entry", "part", copy_index).drop("copy")


def explode_entries(gold: DataFrame) -> DataFrame:
    """Explode gold into one row per entry with its group key. The inverse of ``roll_up``."""
    return gold.select(*GOLD_KEY, F.inline("regulations"))


def format_gold_for_export(gold: DataFrame) -> DataFrame:
    """Flatten gold to one row per group, with its entries as sorted, tab-separated lines.

    Only the lines of oversized groups are shuffled. They are sorted across partitions, so the final
    aggregation only has to concatenate presorted chunks.
    """
    text = F.array_join(F.sort_array(_format_entry_lines()), "\n").alias("regulations")
    unsplit_groups = gold.filter(F.col("part") == 0).select(
        *GOLD_KEY, "regulation_count", text
    )
    sorted_chunks = F.sort_array(F.collect_list(F.struct("piece", "text")))
    merged_groups = (
        build_sorted_chunks(gold.filter(F.col("part") > 0))
        .groupBy(*GOLD_KEY)
        .agg(
            F.sum("regulation_count").alias("regulation_count"),
            F.array_join(sorted_chunks["text"], "\n").alias("regulations"),
        )
    )
    return union_by_name(unsplit_groups, merged_groups)


def build_sorted_chunks(gold: DataFrame) -> DataFrame:
    """Split each group's sorted lines into ``text`` chunks whose order is given by ``piece``."""
    lines = gold.select(
        *GOLD_KEY, "part", F.explode(_format_entry_lines()).alias("line")
    )
    # Use the part as a tiebreaker so that duplicate lines can span multiple partitions.
    partitioned = lines.repartitionByRange(
        get_partition_count(gold.sparkSession), *GOLD_KEY, "line", "part"
    )
    with_chunk_id = partitioned.withColumn("piece", F.spark_partition_id())
    return with_chunk_id.groupBy(*GOLD_KEY, "piece").agg(
        F.count("*").alias("regulation_count"),
        F.array_join(F.sort_array(F.collect_list("line")), "\n").alias("text"),
    )


def _format_entry_lines() -> Column:
    def format_line(entry: Column) -> Column:
        return F.concat_ws(
            "\t", *[F.coalesce(entry[name], F.lit("")) for name in ENTRY_FIELDS]
        )

    return F.transform("regulations", format_line)
