"""Streaming jobs keyed by document: current versions, derived tables and search alerts."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rulescope.learning.embedding import TextEmbedder
from rulescope.operators.documents import (
    SILVER_TO_DOCUMENT_COLUMNS,
    DOCUMENT_TO_SILVER_COLUMNS,
    to_document_schema,
    get_current_versions,
    repartition_by_document_number,
)
from rulescope.operators.exposure import CATEGORY, link_companies
from rulescope.operators.joins import join_large, join_lookup, filter_by_keys
from rulescope.search.alerts import deduplicate_alerts, match_requests
from rulescope.search.index import corpus_of, postings_of, statistics_of, with_vectors
from rulescope.storage import tables
from rulescope.storage.scratch import materialize, materialize_with_metrics
from rulescope.storage.tables import Table
from rulescope.storage.warehouse import Warehouse
from rulescope.streaming.feed import Batch, Feed
from rulescope.streaming.merge import (
    PARTITION_COLUMN,
    is_stream_managed,
    merge,
    build_range_partition_expr,
    materialize_once_per_batch,
    read_partitions,
    with_partitioning,
    get_affected_partitions,
)

# The ingestion time is also stored because it determines whether an incoming version replaces a row.
_VERSIONS = Table(
    tables.DOCUMENTS.name, {**tables.DOCUMENTS.types, "_ingested_at": "timestamp_ntz"}
)
_CHANGES = Table("document_changes", {**_VERSIONS.types, "changed": "array<string>"})

# Approximate size of a document in each table, in narrow-row equivalents. Used to size partitions.
_ROWS_PER_DOCUMENT = {
    tables.DOCUMENTS.name: 10,
    tables.SEARCH_DOCUMENTS.name: 10,
    tables.LEARNED_VECTORS.name: 10,
    tables.SEARCH_POSTINGS.name: 50,
    tables.EXPOSURE.name: 150,
}


@dataclass(frozen=True)
class Revision:
    """The ``documents`` inserted or updated by one batch, with the names of their ``changed`` columns.

    If ``is_whole`` is set, the revision is a full snapshot that overwrites the target table.
    """

    warehouse: Warehouse
    batch: Batch
    first_documents: int
    documents: DataFrame
    is_whole: bool = False

    def whole(self) -> "Revision":
        """Return a full snapshot of the current documents, for initializing a table."""
        return replace(self, documents=self.warehouse.read(_VERSIONS), is_whole=True)

    def of_columns(self, *columns: str) -> "Revision":
        """Filter to documents that are new or changed in ``columns``. Snapshots are not filtered."""
        if self.is_whole:
            return self
        has_relevant_change = F.arrays_overlap(
            "changed", F.lit(["document_number", *columns])
        )
        return replace(self, documents=self.documents.filter(has_relevant_change))

    def slicing(self, table: Table) -> str:
        """Return the SQL expression that assigns a document to a partition of the table."""
        return build_range_partition_expr(
            _ROWS_PER_DOCUMENT[table.name], self.first_documents
        )

    def layout(self, table: Table) -> tuple[Table, Sequence[int] | None]:
        """Return the partitioned table and the affected partitions (None for a full snapshot)."""
        target = with_partitioning(table, self.slicing(table))
        return target, (
            None
            if self.is_whole
            else get_affected_partitions(target, self.documents, self.batch)
        )

    def replace_rows(
        self, table: Table, df: DataFrame, clustered: bool = False
    ) -> None:
        """Delete the table's existing rows for these documents and insert ``df``."""

        def delete_and_insert(existing: DataFrame) -> DataFrame:
            if self.is_whole:
                return df
            document_keys = self.documents.select("document_number")
            unchanged = join_lookup(
                existing, document_keys, ["document_number"], "left_anti"
            )
            return unchanged.unionByName(df.select(*table.columns))

        target, partitions = self.layout(table)
        merge(
            self.warehouse, target, self.batch, partitions, delete_and_insert, clustered
        )


# Callback that keeps a derived table in sync with the current documents.
RevisionHandler = Callable[[Revision], None]


def start_documents_stream(
    warehouse: Warehouse, silver: Feed, handlers: Sequence[RevisionHandler] = ()
) -> StreamingQuery:
    """Upsert incoming versions into the document table, then run each revision handler.

    A version replaces the stored one only if it ranks higher in the standard version ordering. Stale
    and duplicate versions cause no rewrite. Pass the same handlers on every run, including the first.
    """

    def process_batch(batch: Batch) -> None:
        versions = to_document_schema(batch.rows).select(*_VERSIONS.columns)
        incoming, metrics = materialize_with_metrics(versions, rows=F.count("*"))
        if batch.is_first:
            warehouse.replace_with(tables.DOCUMENT_LAYOUT, [(metrics["rows"],)])
        (initial_count,) = warehouse.read(tables.DOCUMENT_LAYOUT).first()
        revision = Revision(
            warehouse,
            batch,
            initial_count,
            _get_latest_versions(incoming),
            batch.is_first,
        )
        if not batch.is_first:
            revision = replace(revision, documents=_detect_changes(revision))
        revision.replace_rows(_VERSIONS, revision.documents)
        for handler in handlers:
            handler(revision.whole() if batch.is_first else revision)

    return silver.start(warehouse, "documents", process_batch)


def make_exposure_handler(members: DataFrame) -> RevisionHandler:
    """Create a handler that replaces a changed document's exposure rows with its new ones, if any."""

    def update_exposure(revision: Revision) -> None:
        changes = revision.of_columns("title", CATEGORY, "publication_date")
        partition_expr = F.expr(revision.slicing(tables.EXPOSURE))
        links = link_companies(changes.documents, members, partition_expr)
        changes.replace_rows(tables.EXPOSURE, links, clustered=True)

    return update_exposure


def make_search_handler(vectors: DataFrame | None = None) -> RevisionHandler:
    """Create a handler that updates the search index and each affected partition's statistics."""

    def update_search_index(revision: Revision) -> None:
        columns = [
            SILVER_TO_DOCUMENT_COLUMNS.get(name, name)
            for name in tables.SEARCH_DOCUMENTS.columns
        ]
        document_changes = revision.of_columns(*columns)
        search_documents = with_vectors(corpus_of(document_changes.documents), vectors)
        document_changes.replace_rows(tables.SEARCH_DOCUMENTS, search_documents)

        abstract_changes = revision.of_columns("abstract")
        postings = postings_of(
            corpus_of(repartition_by_document_number(abstract_changes.documents))
        )
        abstract_changes.replace_rows(tables.SEARCH_POSTINGS, postings, clustered=True)

        corpus_table, partitions = abstract_changes.layout(tables.SEARCH_DOCUMENTS)
        indexed = read_partitions(revision.warehouse, corpus_table, partitions)
        with_partition_key = indexed.withColumn(
            PARTITION_COLUMN, F.expr(corpus_table.partition_by[PARTITION_COLUMN])
        )
        statistics = statistics_of(with_partition_key, PARTITION_COLUMN)
        statistics_table = with_partitioning(
            tables.SEARCH_STATISTICS, PARTITION_COLUMN, slice="int"
        )
        merge(
            revision.warehouse,
            statistics_table,
            revision.batch,
            partitions,
            lambda _: statistics,
        )

    return update_search_index


def make_vector_handler(embedder: TextEmbedder) -> RevisionHandler:
    """Create a handler that updates the learned vectors, embedding only new and changed abstracts.

    It can be added to an existing stream, and rebuilds the table if the vectors have been retrained.
    """

    def update_vectors(revision: Revision) -> None:
        if not is_stream_managed(revision.warehouse, tables.LEARNED_VECTORS):
            revision = revision.whole()
        abstract_changes = revision.of_columns("abstract")
        abstract_changes.replace_rows(
            tables.LEARNED_VECTORS, embedder.embed_abstracts(abstract_changes.documents)
        )

    return update_vectors


def start_alerts_stream(
    warehouse: Warehouse, silver: Feed, requests: DataFrame
) -> StreamingQuery:
    """Emit one alert per saved search and matching document. Later versions never retract it."""
    alerts_table = with_partitioning(
        tables.SEARCH_ALERTS, build_range_partition_expr(rows_per_document=2)
    )

    def process_batch(batch: Batch) -> None:
        new_alerts = materialize(match_requests(batch.rows, requests))

        def merge_alerts(existing: DataFrame) -> DataFrame:
            return deduplicate_alerts(existing.unionByName(new_alerts))

        merge(
            warehouse,
            alerts_table,
            batch,
            get_affected_partitions(alerts_table, new_alerts, batch),
            merge_alerts,
        )

    return silver.start(warehouse, "alerts", process_batch)


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    latest = get_current_versions(
        versions.withColumnsRenamed(DOCUMENT_TO_SILVER_COLUMNS)
    )
    return latest.withColumnsRenamed(SILVER_TO_DOCUMENT_COLUMNS)


def _detect_changes(incoming: Revision) -> DataFrame:
    """Return new or superseding versions, each with the names of its ``changed`` columns.

    Changes are persisted before any table is updated, as a replayed batch would otherwise find none.
    """
    warehouse = incoming.warehouse
    batch = incoming.batch
    if not is_stream_managed(warehouse, _VERSIONS):
        raise batch.lost_table(_VERSIONS)

    def compute_changes() -> DataFrame:
        partition_rows = read_partitions(warehouse, *incoming.layout(_VERSIONS))
        existing = filter_by_keys(partition_rows, incoming.documents, "document_number")
        latest = _get_latest_versions(existing.unionByName(incoming.documents))
        before = existing.select("document_number", F.struct("*").alias("before"))
        changed_columns = [
            F.when(~F.col(c).eqNullSafe(F.col("before")[c]), c)
            for c in _VERSIONS.columns
        ]
        joined = join_large(latest, before, ["document_number"], "left")
        changes = joined.withColumn(
            "changed", F.array_compact(F.array(*changed_columns))
        )
        return changes.filter(F.size("changed") > 0)

    return materialize_once_per_batch(warehouse, _CHANGES, batch, compute_changes).read(
        _CHANGES
    )
