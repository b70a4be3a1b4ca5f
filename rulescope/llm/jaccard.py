"""Cluster near-duplicate documents with an exact Jaccard similarity join on word shingles.

1. Count the segment subsets (see ``signatures``) across the corpus and prune documents with too
   many unique subsets to have a match. Link exact duplicates among the rest and keep one of each.
2. Count again, including one-deletion neighbourhoods, and use these costs to allocate each
   document's probes. Join the probes to the inverted index and assign the documents in each probed
   posting list to a cell keyed by the list's minimum id. Merge cells that mostly overlap.
3. Pack cells into blocks and verify the candidates exactly (see ``block_join``). Split any cell
   larger than a block into overlapping partitions, which connect a large group of near duplicates
   at a cost linear in its size.
4. In each oversized cell, compare the documents outside its largest cluster with all the others,
   block by block. No edge that could merge two clusters is missed, and candidate pairs are never
   materialized as rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulescope.llm.arrays import lengths_to_offsets, iter_batch_slices
from rulescope.llm.block_join import count_block_links, link_block
from rulescope.llm.census import Census, Lookup, Measures
from rulescope.llm.checkpoints import checkpoint_with_metrics
from rulescope.llm.components import connected_components, attach_leaves
from rulescope.llm.groups import (
    group_round_robin,
    compute_num_groups,
    hash_bucket,
    with_group_aggregates,
)
from rulescope.llm.shingles import RaggedSets, hash_shingles
from rulescope.llm.signatures import Keys, Signatures
from rulescope.llm.texts import SLICE_BYTES, sanitize_text
from rulescope.operators.joins import join_large, join_lookup

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BLOCK_BYTES = 1 << 20

_CHUNK_BYTES = 4 << 20
# Per-document overhead added to the text size. This also bounds the number of documents in a block.
_DOCUMENT_OVERHEAD_BYTES = 256
_SCREENED_SCHEMA = "doc_id bigint, n_shingles bigint, text string"
_ALLOCATED_SCHEMA = (
    "doc_id bigint, text string, probed array<bigint>, listed array<bigint>"
)


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its cluster's minimum id).

    Each document is represented by its set of word shingles, after splitting on ASCII whitespace
    and lowercasing A-Z. A text shorter than ``shingle_words`` yields one shingle. Two documents are
    linked if their exact Jaccard similarity is at least ``threshold``. A null or blank text has an
    empty set and no links. Rows sharing an id are treated as one document with the union of their
    links. Rows with a null id are dropped, other columns are ignored, and empty input returns no
    rows. ``block_bytes`` sets how much text a task compares at once and does not affect the result.
    """
    screened, edges = _Join.of(shingle_words, threshold, block_bytes).run(docs)
    return _with_components(screened.select("doc_id", "n_shingles"), edges)


def count_near_duplicate_links(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``cluster_near_duplicates`` output plus ``n_links``, the count of other matching rows.

    Duplicate rows count each other, and a text with no words has 0 links. Exact duplicates add no
    comparisons, but the distinct texts in a cluster are compared pairwise, block by block, so the
    cost is quadratic in their number. Prefer ``cluster_near_duplicates`` if counts are not needed.
    """
    join = _Join.of(shingle_words, threshold, block_bytes)
    screened, edges = join.run(docs)
    link_counts = join.count_links(
        _with_components(screened.dropna(subset="text"), edges)
    )
    clusters = _with_components(screened.drop("text"), edges)
    with_counts = join_lookup(clusters, link_counts, ["digest"], "left")
    n_links = F.zeroifnull("n_links").alias("n_links")
    return with_counts.select("doc_id", "n_shingles", "component_id", n_links)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the minimum-id row of each ``cluster_near_duplicates`` cluster, with all its columns.

    Ties on id are broken by ascending text. All rows with a null id are kept.
    """
    _, edges = _Join.of(shingle_words, threshold, BLOCK_BYTES).run(docs)
    has_id = F.col("doc_id").isNotNull()
    node = F.col("doc_id").cast("bigint").alias("node")
    rows = docs.filter(has_id).select(node, F.struct("*").alias("row"))
    row_number = F.row_number().over(Window.partitionBy("node").orderBy("row.text"))
    ranked = join_large(rows, edges, ["node"], "left_anti").withColumn(
        "place", row_number
    )
    return ranked.filter("place = 1").select("row.*").union(docs.filter(~has_id))


@dataclass(frozen=True)
class _Join:
    width: int
    threshold: Fraction
    block_bytes: int

    @classmethod
    def of(cls, width: int, threshold: float, block_bytes: int) -> "_Join":
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must be above 0 and up to 1"
            )
        return cls(width, Fraction(threshold).limit_denominator(1_000_000), block_bytes)

    def run(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the screened documents and edges from duplicates to their cluster's minimum id."""
        screened, size = self._screen(docs)
        leaf_edges, duplicate_edges, representatives = self._link_copies(
            screened.filter(F.col("text").isNotNull())
        )
        candidates = self._allocate(representatives, size)
        members, cell_metrics = checkpoint_with_metrics(
            _merge_cells(self._cell_members(candidates)),
            size=F.zeroifnull(F.sum("size")),
        )
        cells = members.groupBy("cell").agg(F.sum("size").alias("cell_size"))
        oversized = cells.filter(F.col("cell_size") > self.block_bytes)
        oversized, oversized_metrics = checkpoint_with_metrics(
            oversized, size=F.zeroifnull(F.sum("cell_size"))
        )
        members = join_lookup(members, oversized, ["cell"], "left")

        size = cell_metrics["size"] + oversized_metrics["size"]
        edges = self._verify(self._overlapping_parts(members), size, candidates)
        edges = connected_components(
            checkpoint_with_metrics(edges.union(duplicate_edges).distinct())[0]
        )
        if not oversized_metrics["count"]:
            return screened, attach_leaves(edges, leaf_edges)

        assignments, metrics = checkpoint_with_metrics(
            self._remaining_meetings(
                _with_components(members.dropna(subset="cell_size"), edges)
            ),
            size=F.sum(F.col("size") * F.size("blocks")),
        )
        if metrics["count"]:
            new_edges = self._verify(assignments, metrics["size"], candidates)
            edges = connected_components(
                checkpoint_with_metrics(edges.union(new_edges).distinct())[0]
            )
        return screened, attach_leaves(edges, leaf_edges)

    def count_links(self, candidates: DataFrame) -> DataFrame:
        """Compute ``n_links`` per ``digest``, comparing each pair of a cluster's partitions once."""
        texts, _ = checkpoint_with_metrics(
            candidates.groupBy("component_id", "digest")
            .agg(F.count("*").alias("copies"), F.any_value("text").alias("text"))
            .withColumn("size", _estimate_document_bytes("text"))
        )
        with_sizes = with_group_aggregates(
            texts, ["component_id"], "digest", class_size=(F.sum, "size")
        )
        num_parts = F.ceil(2 * F.col("class_size") / self.block_bytes)
        with_sizes, metrics = checkpoint_with_metrics(
            with_sizes, size=F.zeroifnull(F.sum(F.col("size") * num_parts))
        )
        assignments = with_sizes.withColumn("part", hash_bucket(num_parts, "digest"))
        assignments = assignments.withColumn(
            "meets", F.explode(F.sequence(F.lit(0), num_parts - 1))
        )

        num_shards = compute_num_groups(
            candidates.sparkSession, metrics["size"], self.block_bytes
        )
        block_key = (
            "component_id",
            F.least("part", "meets"),
            F.greatest("part", "meets"),
        )
        grouped = group_round_robin(
            assignments.withColumn("shard", hash_bucket(num_shards, *block_key)),
            "shard",
        )
        counts = grouped.applyInArrow(
            lambda block: count_block_links(block, self.width, self.threshold),
            "digest binary, n_links bigint",
        )
        return counts.groupBy("digest").agg(F.sum("n_links").alias("n_links"))

    def _screen(self, docs: DataFrame) -> tuple[DataFrame, int]:
        """Return shingle counts, with text for candidates only, and the candidates' total bytes."""
        texts = docs.filter(F.col("doc_id").isNotNull()).select(
            F.col("doc_id").cast("bigint").alias("doc_id"),
            sanitize_text("text").alias("text"),
        )

        def emit_hashes(chunk: pa.Table) -> tuple[np.ndarray, Measures]:
            subsets = np.concatenate(
                [signatures.subsets for _, _, signatures in self._signed(chunk)]
            )
            return subsets, {"sets": np.ones(len(subsets), bool)}

        def screen_chunk(chunk: pa.Table, lookup: Lookup) -> pa.Table:
            screened = []
            for batch, shingle_sets, signatures in self._signed(chunk):
                row_indices = np.arange(len(batch))
                candidates = signatures.lacking_free_steps(
                    lookup(signatures.subsets)["sets"] == 0
                )
                text = batch["text"].take(
                    pa.array(row_indices, mask=~np.isin(row_indices, candidates))
                )
                columns = {
                    "doc_id": batch["doc_id"],
                    "n_shingles": shingle_sets.sizes,
                    "text": text,
                }
                screened.append(pa.table(columns))
            return pa.concat_tables(screened)

        total_bytes = F.zeroifnull(F.sum(_estimate_document_bytes("text")))
        num_chunks = compute_num_groups(
            docs.sparkSession, texts.agg(total_bytes).first()[0], 2 * _CHUNK_BYTES
        )
        counter = Census(
            num_chunks, {"sets": np.add}, wanted=lambda counts: counts["sets"] > 1
        )
        screened = counter.run(texts, emit_hashes, screen_chunk, _SCREENED_SCHEMA)
        digest = F.unhex(F.sha2("text", 256))
        screened, metrics = checkpoint_with_metrics(
            screened.withColumn("digest", digest), weight=total_bytes
        )
        return screened, metrics["weight"]

    def _allocate(self, docs: DataFrame, weight: int) -> DataFrame:
        """Return the remaining candidate documents with their probe keys and index keys."""

        def emit_hashes(chunk: pa.Table) -> tuple[np.ndarray, Measures]:
            batch_signatures = [signatures for _, _, signatures in self._signed(chunk)]
            hashes = np.concatenate(
                [s.subsets for s in batch_signatures]
                + [s.deletions for s in batch_signatures]
            )
            is_full_subset = np.arange(len(hashes)) < sum(
                len(s.subsets) for s in batch_signatures
            )
            return hashes, {"whole": is_full_subset, "deleted": ~is_full_subset}

        def allocate_probes(chunk: pa.Table, lookup: Lookup) -> pa.Table:
            candidates = []
            for batch, _, signatures in self._signed(chunk):
                probe_keys, index_keys = signatures.allocate(
                    lambda hashes: tuple(lookup(hashes).values())
                )
                key_columns = {
                    "probed": _group_keys_by_row(probe_keys, batch),
                    "listed": _group_keys_by_row(index_keys, batch),
                }
                allocated = pa.table(
                    {"doc_id": batch["doc_id"], "text": batch["text"], **key_columns}
                )
                candidates.append(allocated.take(np.unique(probe_keys.sets)))
            return pa.concat_tables(candidates)

        counter = Census(
            compute_num_groups(docs.sparkSession, weight, _CHUNK_BYTES),
            measures={"whole": np.add, "deleted": np.add},
            wanted=lambda counts: (counts["whole"] > 1)
            | (counts["whole"] > 0) & (counts["deleted"] > 0),
        )
        candidates = counter.run(
            docs.select("doc_id", "text"),
            emit_hashes,
            allocate_probes,
            _ALLOCATED_SCHEMA,
        )
        return checkpoint_with_metrics(
            candidates.withColumn("size", _estimate_document_bytes("text"))
        )[0]

    def _signed(
        self, chunk: pa.Table
    ) -> Iterator[tuple[pa.Table, RaggedSets, Signatures]]:
        """Yield batches of the chunk, each with its shingle sets and their signatures."""
        for batch_slice in iter_batch_slices(
            pc.binary_length(chunk["text"]).to_numpy(), SLICE_BYTES
        ):
            shingle_sets = hash_shingles(
                chunk["text"][batch_slice].combine_chunks(), self.width
            )
            yield chunk[batch_slice], shingle_sets, Signatures.of(
                shingle_sets, self.threshold
            )

    def _link_copies(
        self, candidates: DataFrame
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Link each exact duplicate to its representative, the minimum-id document with its text.

        Return leaf edges, non-leaf edges and the representatives. Most duplicates are leaves with
        no other edge. A duplicate whose id appears in multiple rows may connect clusters.
        """
        digests = candidates.select("doc_id", "digest")
        with_roots = with_group_aggregates(
            digests, ["digest"], "doc_id", root=(F.min, "doc_id")
        )
        is_leaf = F.count("*").over(Window.partitionBy("doc_id")) == 1
        duplicates, _ = checkpoint_with_metrics(
            with_roots.withColumn("is_leaf", is_leaf).filter("doc_id > root")
        )
        representatives = join_large(
            candidates, duplicates, ["doc_id", "digest"], "left_anti"
        )
        edge_columns = F.col("doc_id").alias("node"), "root"
        leaves = duplicates.filter("is_leaf")
        non_leaves = duplicates.filter("NOT is_leaf")
        return (
            leaves.select(*edge_columns),
            non_leaves.select(*edge_columns),
            representatives,
        )

    def _cell_members(self, candidates: DataFrame) -> DataFrame:
        """Join probes to the index and return each member's ``cell``, ``doc_id`` and ``size``."""
        keys = F.posexplode(F.concat("probed", F.array_except("listed", "probed")))
        postings = candidates.select(
            "doc_id",
            "size",
            F.size("probed").alias("probes"),
            keys.alias("place", "key"),
        )
        postings = with_group_aggregates(
            postings,
            ["key"],
            "doc_id",
            cell=(F.min, "doc_id"),
            last=(F.max, "doc_id"),
            is_probed=(F.max, F.col("place") < F.col("probes")),
        )
        return postings.filter("is_probed AND cell < last").select(
            "cell", "doc_id", "size"
        )

    def _overlapping_parts(self, members: DataFrame) -> DataFrame:
        """Hash each member of an oversized cell to two partitions, so the overlap connects them."""
        num_parts = F.coalesce(
            F.ceil(2 * F.col("cell_size") / self.block_bytes), F.lit(1)
        )
        part_ids = [
            hash_bucket(num_parts, "cell", "doc_id", F.lit(salt)) for salt in range(2)
        ]
        blocks = F.array(*[F.xxhash64("cell", part_id) for part_id in part_ids])
        return members.withColumns({"component_id": F.col("doc_id"), "blocks": blocks})

    def _remaining_meetings(self, members: DataFrame) -> DataFrame:
        """Pair each half block outside a cell's largest cluster with all the cell's half blocks."""
        with_sizes = with_group_aggregates(
            members, ["cell", "component_id"], "doc_id", class_size=(F.sum, "size")
        )
        with_largest = with_group_aggregates(
            checkpoint_with_metrics(with_sizes)[0],
            ["cell"],
            "doc_id",
            largest=(F.max, F.struct("class_size", "component_id")),
        )
        largest_size = F.col("largest.class_size")
        num_remaining_parts = F.ceil(
            2 * (F.col("cell_size") - largest_size) / self.block_bytes
        )
        num_largest_parts = F.ceil(2 * largest_size / self.block_bytes)
        is_outside_largest = F.col("component_id") != F.col("largest.component_id")
        part_id = F.when(
            is_outside_largest, hash_bucket(num_remaining_parts, "doc_id")
        ).otherwise(num_remaining_parts + hash_bucket(num_largest_parts, "doc_id"))
        num_paired_parts = num_remaining_parts + F.when(
            is_outside_largest, num_largest_parts
        ).otherwise(0)
        blocks = F.transform(
            F.sequence(F.lit(0), num_paired_parts - 1),
            lambda other_id: F.xxhash64(
                "cell", F.least(part_id, other_id), F.greatest(part_id, other_id)
            ),
        )
        unresolved = with_largest.filter(num_remaining_parts > 0)
        return unresolved.select(
            "doc_id", "component_id", "size", blocks.alias("blocks")
        )

    def _verify(
        self, members: DataFrame, size: int, candidates: DataFrame
    ) -> DataFrame:
        """Shuffle texts to their ``blocks``, packing small blocks together, and verify matches."""
        num_shards = compute_num_groups(members.sparkSession, size, self.block_bytes)
        assignments = members.select(
            "doc_id", "component_id", F.explode("blocks").alias("block")
        )
        assignments = assignments.select(
            "doc_id", "component_id", hash_bucket(num_shards, "block").alias("shard")
        )
        with_text = join_large(
            assignments.distinct(), candidates.select("doc_id", "text"), ["doc_id"]
        )
        return group_round_robin(with_text, "shard").applyInArrow(
            lambda block: link_block(block, self.width, self.threshold),
            "node bigint, root bigint",
        )


def _merge_cells(members: DataFrame) -> DataFrame:
    """Merge a cell into another that is the minimum-id cell for at least half of its members.

    A large group of near duplicates shares many posting lists and would otherwise be compared once
    per list.
    """
    min_cell = F.min("cell").over(Window.partitionBy("doc_id"))
    members, _ = checkpoint_with_metrics(
        members.repartition("doc_id").distinct().withColumn("home", min_cell)
    )
    most_common_cell = F.min_by("home", F.struct(-F.col("count"), "home"))
    target = F.when(2 * F.max("count") >= F.sum("count"), most_common_cell).alias(
        "target"
    )
    merge_targets = members.groupBy("cell", "home").count().groupBy("cell").agg(target)
    with_targets = join_lookup(
        members, merge_targets.filter("target < cell"), ["cell"], "left"
    )
    return with_targets.select(
        F.coalesce("target", "cell").alias("cell"), "doc_id", "size"
    ).distinct()


def _estimate_document_bytes(text: str) -> Column:
    return F.octet_length(text).cast("bigint") + _DOCUMENT_OVERHEAD_BYTES


def _group_keys_by_row(keys: Keys, rows: pa.Table) -> pa.ListArray:
    offsets = lengths_to_offsets(np.bincount(keys.sets, minlength=len(rows)))
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), keys.keys.view(np.int64)
    )


def _with_components(docs: DataFrame, edges: DataFrame) -> DataFrame:
    with_roots = join_large(
        docs, edges.withColumnRenamed("node", "doc_id"), ["doc_id"], "left"
    )
    return with_roots.withColumn("component_id", F.coalesce("root", "doc_id")).drop(
        "root"
    )
