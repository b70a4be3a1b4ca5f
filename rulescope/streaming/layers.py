"""Streaming jobs that incrementally load the landing, bronze, silver and gold layers."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rulescope.operators.bronze import parse_documents
from rulescope.operators.documents import Enricher, enrich_documents
from rulescope.operators.joins import join_large
from rulescope.operators.rollup import ENTRY_FIELDS, GOLD_KEY, explode_entries, roll_up
from rulescope.sources.landing import read_empty_payloads, land, load_time
from rulescope.storage import files, tables
from rulescope.storage.scratch import materialize
from rulescope.storage.warehouse import Warehouse
from rulescope.streaming.feed import Batch, Feed
from rulescope.streaming.merge import (
    PUBLICATION_MONTH,
    merge,
    with_partitioning,
    get_affected_partitions,
)

GOLD = with_partitioning(tables.GOLD, PUBLICATION_MONTH)

_LOAD_PREFIX = "stream-"


def start_landing_stream(warehouse: Warehouse, response_feed: Feed) -> StreamingQuery:
    """Append each incoming response to the landing or quarantine table exactly once."""

    def process_batch(batch: Batch) -> None:
        land(warehouse, batch.rows, f"{_stream_name(warehouse, batch)}-{batch.number}")

    return response_feed.start(warehouse, "landing", process_batch)


def watch_folder(
    warehouse: Warehouse, folder: str, every: str | None = None
) -> StreamingQuery:
    """Run ``start_landing_stream`` on response files added to a folder, including empty ones."""

    def with_new_empty_files(responses_df: DataFrame) -> DataFrame:
        quarantined_df = warehouse.read_loads(tables.QUARANTINE, _LOAD_PREFIX).filter(
            "raw_json = ''"
        )
        empty_files_df = read_empty_payloads(warehouse.spark, folder)
        new_files_df = join_large(
            empty_files_df, quarantined_df, ["_source_file"], "left_anti"
        )
        return responses_df.unionByName(new_files_df.select("*", load_time()))

    response_feed = Feed.of_responses(warehouse.spark, folder, every)
    return start_landing_stream(warehouse, response_feed.map(with_new_empty_files))


def start_silver_stream(
    warehouse: Warehouse, landing_feed: Feed, enricher: Enricher
) -> StreamingQuery:
    """Append newly landed documents to bronze and silver. Only new documents are enriched."""

    def process_batch(batch: Batch) -> None:
        stream_name = _stream_name(warehouse, batch)
        load_id = f"{stream_name}-{batch.number}"
        if warehouse.has_load(tables.SILVER, load_id):
            return
        if batch.is_first:
            for table in filter(warehouse.has, (tables.BRONZE, tables.SILVER)):
                warehouse.replace_with(table, [])
        elif not warehouse.has_load(tables.SILVER, f"{stream_name}-{batch.number - 1}"):
            raise batch.lost_table(tables.SILVER)
        bronze_df = warehouse.append(
            tables.BRONZE, parse_documents(batch.rows), load_id
        )
        warehouse.append(tables.SILVER, enrich_documents(bronze_df, enricher), load_id)

    return landing_feed.start(warehouse, "silver", process_batch)


def start_gold_stream(warehouse: Warehouse, silver_feed: Feed) -> StreamingQuery:
    """Merge new silver rows, however late, into the gold rollups for their publication months."""

    def process_batch(batch: Batch) -> None:
        new_entries_df = materialize(batch.rows.select(*GOLD_KEY, *ENTRY_FIELDS))

        def add_entries(existing_df: DataFrame) -> DataFrame:
            return roll_up(explode_entries(existing_df).unionByName(new_entries_df))

        merge(
            warehouse,
            GOLD,
            batch,
            get_affected_partitions(GOLD, new_entries_df, batch),
            add_entries,
        )

    return silver_feed.start(warehouse, "gold", process_batch)


def enriched_feed(landing_feed: Feed, enricher: Enricher) -> Feed:
    """Derive silver rows directly from landed pages, for jobs without a stored silver table."""
    return landing_feed.map(
        lambda pages_df: enrich_documents(parse_documents(pages_df), enricher)
    )


def _stream_name(warehouse: Warehouse, batch: Batch) -> str:
    """Build the load ID prefix from the query ID, since batch IDs reset with a new checkpoint."""
    metadata_path = files.join(batch.checkpoint, "metadata")
    return (
        _LOAD_PREFIX
        + warehouse.spark.read.schema("id string").json(metadata_path).first().id
    )
