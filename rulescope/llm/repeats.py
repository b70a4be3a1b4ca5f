"""Exact substring deduplication across documents, using sharded suffix arrays.

Candidate spans that may contain identical byte windows are routed to the same shard (see
``anchors``). Within a shard, the suffix array makes identical windows adjacent and the longest
common prefix (LCP) array marks the group boundaries. Occurrences outside a group's earliest
document are duplicates. Matches are based on byte comparison, never on hash equality.

A skewed route that is too large for one shard (e.g. a passage found in a third of all documents) is
split into partitions. Each partition deduplicates locally and forwards only its first occurrences
to the next pass. Later passes use the full window as the anchor, so distinct windows are routed
apart and fewer identical windows remain after each pass.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulescope.llm.anchors import find_candidate_spans
from rulescope.llm.arrays import flatten_bytes, ragged_range, find_runs
from rulescope.llm.checkpoints import checkpoint_with_metrics
from rulescope.llm.groups import group_round_robin, compute_num_groups, hash_bucket
from rulescope.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from rulescope.operators.joins import join_lookup, union_by_name

MIN_BYTES = 50
SHARD_BYTES = 2 << 20

_MIN_PARTITION_BYTES = 128 << 10
_SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"
_MATCHES_SCHEMA = (
    "doc_id bigint, version bigint, start bigint, stop bigint, content binary"
)
_CUT_SHORT, _FIRST, _REPEATED = range(3)


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that also occur under a smaller ``doc_id``.

    The original texts are compared as UTF-8 bytes, before any removal. Every input row is returned
    with the following columns added or replaced:

    - ``removed_spans``: the merged removed ranges, as ``[start, stop)`` byte offsets;
    - ``kept_bytes``: the remaining bytes, concatenated;
    - ``kept_text``: the remaining text, excluding any partially removed character.

    A null text yields empty ``kept_bytes`` and a null ``kept_text``. Rows with the same ID are not
    deduplicated against each other, and rows with a null ID are excluded from matching. Empty input
    yields empty output. ``shard_bytes`` controls the suffix array size (about 60 bytes of memory
    per input byte) and does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    keyed_df = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("version"),
        F.struct("*").alias("row"),
    )
    text = F.col("row.text")
    content = F.coalesce(text, F.lit("")).cast("binary")
    fragments_df = keyed_df.filter(F.col("doc_id").isNotNull()).select(
        "doc_id",
        "version",
        F.lit(0).cast("bigint").alias("start"),
        content.alias("content"),
    )
    ranges_df = _find_repeated_ranges(fragments_df, min_bytes, shard_bytes).groupBy(
        "doc_id", "version"
    )
    ranges_df = ranges_df.agg(
        F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("ranges")
    )

    has_duplicates = F.col("ranges").isNotNull()
    deduplicated_df = keyed_df.join(
        ranges_df.hint("merge"), ["doc_id", "version"], "left"
    ).withColumn(
        "cut", _remove_ranges(F.when(has_duplicates, content), F.col("ranges"))
    )
    output_row = (
        F.col("row")
        .withField(
            "removed_spans", F.coalesce("cut.spans", F.array().cast(_SPANS_TYPE))
        )
        .withField("kept_bytes", F.coalesce("cut.bytes", content))
        .withField("kept_text", F.coalesce("cut.text", text))
    )
    return deduplicated_df.select(output_row.alias("row")).select("row.*")


def _find_repeated_ranges(
    fragments_df: DataFrame, width: int, shard_bytes: int
) -> DataFrame:
    """Return byte ranges, possibly overlapping, whose union is exactly the repeated windows."""
    total_bytes = F.zeroifnull(F.sum(F.octet_length("content")))
    unresolved_bytes = fragments_df.agg(total_bytes).first()[0]
    pass_results = []
    while unresolved_bytes or not pass_results:
        anchor_bytes = width if pass_results else max(1, width // 2 - 1)
        candidates_df = find_candidate_spans(
            fragments_df, unresolved_bytes, width, anchor_bytes
        )
        candidates_df, candidate_metrics = checkpoint_with_metrics(
            candidates_df, size=total_bytes
        )
        sharded_df = _assign_shards(
            candidates_df,
            candidate_metrics["size"],
            shard_bytes,
            seed=len(pass_results),
        )
        matches_df = group_round_robin(sharded_df, "shard").applyInArrow(
            lambda shard: _search_shard(shard, width), _MATCHES_SCHEMA
        )
        matches_df, match_metrics = checkpoint_with_metrics(
            matches_df, size=total_bytes
        )
        pass_results.append(matches_df.filter(F.col("content").isNull()))
        fragments_df = matches_df.filter(F.col("content").isNotNull()).drop("stop")
        unresolved_bytes = match_metrics["size"]
    return union_by_name(*pass_results)


def _assign_shards(
    candidates_df: DataFrame, size: int, shard_bytes: int, seed: int
) -> DataFrame:
    """Assign each span a ``shard``, salting skewed routes and flagging them as ``split``."""
    num_shards = compute_num_groups(candidates_df.sparkSession, size, shard_bytes)
    partition_bytes = min(shard_bytes, max(size // num_shards, _MIN_PARTITION_BYTES))
    num_partitions = F.ceil(F.sum(F.octet_length("content")) / partition_bytes).alias(
        "parts"
    )
    skewed_routes_df = (
        candidates_df.groupBy("route").agg(num_partitions).filter("parts > 1")
    )
    salt = hash_bucket(F.coalesce("parts", F.lit(1)), "doc_id", "start", F.lit(seed))
    return join_lookup(candidates_df, skewed_routes_df, ["route"], "left").withColumns(
        {
            "shard": hash_bucket(num_shards, "route", salt),
            "split": F.col("parts").isNotNull(),
        }
    )


def _search_shard(shard: pa.Table, width: int) -> pa.Table:
    """Return a shard's repeated ranges (null ``content``) and unresolved ranges (with content)."""
    doc_ids = shard["doc_id"].to_numpy()
    encoded = pc.dictionary_encode(shard["content"].combine_chunks())
    content_ids = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), doc_ids.max())
    np.minimum.at(min_doc_ids, content_ids, doc_ids)
    data, offsets = flatten_bytes(encoded.dictionary)
    window_states = _classify_windows(data, offsets, min_doc_ids, width)

    # Split a span into runs of windows for its earliest document. Later copies are removed in full.
    run_starts, run_lengths = find_runs(
        window_states, np.repeat(offsets[:-1], np.diff(offsets))
    )
    run_offsets = np.searchsorted(run_starts, offsets)
    is_duplicate = doc_ids > min_doc_ids[content_ids]
    run_counts = np.where(is_duplicate, 1, np.diff(run_offsets)[content_ids])
    row_ids = np.repeat(np.arange(len(content_ids)), run_counts)
    run_ids = ragged_range(run_offsets[content_ids], run_counts)
    starts = run_starts[run_ids]
    run_states = np.where(is_duplicate[row_ids], _REPEATED, window_states[starts])
    run_stops = starts + run_lengths[run_ids] + width - 1
    stops = np.where(
        is_duplicate[row_ids], offsets[content_ids[row_ids] + 1], run_stops
    )

    unresolved = (run_states == _FIRST) & shard["split"].to_numpy()[row_ids]
    mask = unresolved | (run_states == _REPEATED)
    row_ids, starts, stops, unresolved = (
        row_ids[mask],
        starts[mask],
        stops[mask],
        unresolved[mask],
    )
    shift = shard["start"].to_numpy()[row_ids] - offsets[content_ids[row_ids]]
    contents = [
        data[start:stop].tobytes() if is_unresolved else None
        for start, stop, is_unresolved in zip(starts, stops, unresolved)
    ]
    return pa.table(
        {
            "doc_id": doc_ids[row_ids],
            "version": shard["version"].take(row_ids),
            "start": starts + shift,
            "stop": stops + shift,
            "content": pa.array(contents, pa.binary()),
        }
    )


def _classify_windows(
    data: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray, width: int
) -> np.ndarray:
    """Classify the window starting at each byte as truncated, a first occurrence or repeated."""
    lengths = np.diff(offsets)
    doc_ranks = np.unique(doc_ids, return_inverse=True)[1].astype(np.int32)
    truncated_starts = ragged_range(
        offsets[1:] - width + 1, np.full(len(lengths), width - 1)
    )
    window_doc_ranks = np.repeat(doc_ranks, lengths)
    window_doc_ranks[truncated_starts] = len(doc_ranks)

    suffix_array = build_suffix_array(data)
    group_starts = np.flatnonzero(
        compute_permuted_lcp(data, suffix_array)[suffix_array] < width
    )
    window_doc_ranks = window_doc_ranks[suffix_array]
    min_ranks = np.repeat(
        np.minimum.reduceat(window_doc_ranks, group_starts),
        np.diff(group_starts, append=len(data)),
    )
    states = np.full(len(data), _FIRST, np.int8)
    states[suffix_array[window_doc_ranks > min_ranks]] = _REPEATED
    states[truncated_starts] = _CUT_SHORT
    return states


def _remove_ranges(content: Column, ranges: Column) -> Column:
    """Return the merged ``spans`` and remaining ``bytes`` and ``text``, or null if no ranges."""
    span_type = pa.struct({"start": pa.int64(), "stop": pa.int64()})
    result_type = pa.struct(
        {"spans": pa.list_(span_type), "bytes": pa.binary(), "text": pa.string()}
    )

    def remove_from_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for content_batch, ranges_batch in batches:
            results = map(
                _remove_ranges_from_bytes,
                content_batch.to_pylist(),
                ranges_batch.to_pylist(),
            )
            yield pa.array(list(results), result_type)

    remove_udf = F.arrow_udf(
        remove_from_batches, f"spans {_SPANS_TYPE}, bytes binary, text string"
    )
    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it twice.
    return remove_udf.asNondeterministic()(content, ranges)


def _remove_ranges_from_bytes(
    content: bytes | None, ranges: list[dict] | None
) -> tuple | None:
    if not ranges:
        return None
    merged_spans = ranges[:1]
    for next_range in ranges[1:]:
        if next_range["start"] <= merged_spans[-1]["stop"]:
            merged_spans[-1]["stop"] = max(merged_spans[-1]["stop"], next_range["stop"])
        else:
            merged_spans.append(next_range)
    boundaries = [
        0,
        *(span[key] for span in merged_spans for key in ("start", "stop")),
        len(content),
    ]
    kept_chunks = [
        content[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
    ]
    return (
        merged_spans,
        b"".join(kept_chunks),
        "".join(chunk.decode(errors="ignore") for chunk in kept_chunks),
    )
