"""Split a corpus into spans, partitioned so that identical windows always go to the same shard.

A window's anchor (minimizer) is the minimum hash of its fixed-length substrings, so identical
windows have the same anchor. Each passage of a document gets a pseudorandom priority, and an
anchor's partition key (``route``) is the minimum priority of the passages containing it. Adjacent
anchors in duplicated text occur in the same passages and thus share a key, so the duplicate can be
shuffled as a single span. A window whose anchor occurs in no other document cannot be a duplicate
and is filtered out.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rulescope.llm.arrays import (
    flatten_bytes,
    read_uint64_words,
    pack,
    ragged_range,
    find_runs,
    splitmix64,
)
from rulescope.llm.census import Census, Lookup, Measures
from rulescope.llm.groups import compute_num_groups

_CHUNK_BYTES = 8 << 20
_PASSAGE_WINDOWS = 8 << 10
_HASH_BATCH_SIZE = 32 << 10
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_candidate_spans(
    segments: DataFrame, size: int, width: int, anchor_bytes: int
) -> DataFrame:
    """Find the spans of ``segments`` that may share a ``width``-byte window with another document.

    The input has ``doc_id``, ``version``, ``start`` and ``content`` columns and totals ``size``
    bytes. The result adds a ``route`` partition key shared by all spans containing a given window.
    """
    splitter = _AnchorSplitter(width, anchor_bytes)
    census = Census(
        compute_num_groups(
            segments.sparkSession, size, _CHUNK_BYTES // splitter.relative_density
        ),
        measures={"route": np.minimum, "holders": np.add},
        wanted=lambda anchor_stats: anchor_stats["holders"] > 1,
    )
    schema = "doc_id bigint, version bigint, start bigint, content binary, route int"
    return census.run(segments, splitter.declare, splitter.cut, schema)


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an anchor. ``first`` is a byte offset in the chunk."""

    anchor: np.ndarray
    row: np.ndarray
    passage: np.ndarray
    first: np.ndarray
    windows: np.ndarray


@dataclass(frozen=True)
class _AnchorSplitter:
    width: int
    anchor_bytes: int

    @property
    def relative_density(self) -> int:
        """The approximate number of anchors per 12 bytes of text, with a minimum of 1."""
        return max(1, 24 // (self.width - self.anchor_bytes + 2))

    def declare(self, chunk: pa.Table) -> tuple[np.ndarray, Measures]:
        """Return each document's distinct anchors with their minimum passage priority."""
        runs = self._runs(*flatten_bytes(chunk["content"]))
        doc_hashes = splitmix64(chunk["doc_id"].to_numpy())[runs.row]
        passage_offsets = (
            chunk["start"].to_numpy()[runs.row] + runs.passage * _PASSAGE_WINDOWS
        )
        priorities = (
            splitmix64(doc_hashes + passage_offsets.astype(np.uint64)) >> np.uint64(33)
        ).astype(np.int32)
        order = np.argsort(runs.anchor ^ doc_hashes)
        starts, _ = find_runs(runs.anchor[order], doc_hashes[order])
        routes = np.minimum.reduceat(priorities[order], starts)
        return runs.anchor[order[starts]], {
            "route": routes,
            "holders": np.ones_like(routes),
        }

    def cut(self, chunk: pa.Table, lookup: Lookup) -> pa.Table:
        """Merge adjacent runs into spans if they have cross-document anchors and the same route."""
        data, offsets = flatten_bytes(chunk["content"])
        runs = self._runs(data, offsets)
        anchor_stats = lookup(runs.anchor)
        is_shared = anchor_stats["holders"] > 0
        first_runs, _ = find_runs(
            runs.row, runs.passage, is_shared, anchor_stats["route"]
        )
        lengths = (
            np.add.reduceat(runs.windows, first_runs)[is_shared[first_runs]]
            + self.width
            - 1
        )
        first_runs = first_runs[is_shared[first_runs]]
        rows = runs.row[first_runs]
        starts = runs.first[first_runs]
        contents = [
            data[start : start + length] for start, length in zip(starts, lengths)
        ]
        return pa.table(
            {
                "doc_id": chunk["doc_id"].take(rows),
                "version": chunk["version"].take(rows),
                "start": chunk["start"].to_numpy()[rows] + starts - offsets[rows],
                "content": pack(np.concatenate([data[:0], *contents]), lengths),
                "route": anchor_stats["route"][first_runs],
            }
        )

    def _runs(self, data: np.ndarray, offsets: np.ndarray) -> _AnchorRuns:
        window_counts = np.maximum(np.diff(offsets) - self.width + 1, 0)
        passage_counts = -(-window_counts // _PASSAGE_WINDOWS)
        passage_starts = ragged_range(0, passage_counts) * _PASSAGE_WINDOWS
        is_run_start = np.zeros(len(data) + 1, bool)
        is_run_start[np.repeat(offsets[:-1], passage_counts) + passage_starts] = True
        is_run_start[offsets[:-1] + window_counts] = True
        is_run_start[::_HASH_BATCH_SIZE] = True

        stop = max(len(data) - self.width + 1, 0)
        anchors = [np.zeros(0, np.uint64)]
        for start in range(0, stop, _HASH_BATCH_SIZE):
            min_hashes = self._anchors(
                data[start : start + _HASH_BATCH_SIZE + self.width - 1]
            )
            is_run_start[start + 1 : start + len(min_hashes)] |= (
                min_hashes[1:] != min_hashes[:-1]
            )
            anchors.append(min_hashes[is_run_start[start : start + len(min_hashes)]])

        run_starts = np.flatnonzero(is_run_start[:stop])
        rows = np.searchsorted(offsets, run_starts, "right") - 1
        relative_offsets = run_starts - offsets[rows]
        runs = _AnchorRuns(
            anchor=splitmix64(np.concatenate(anchors)),
            row=rows,
            passage=relative_offsets // _PASSAGE_WINDOWS,
            first=run_starts,
            windows=np.diff(run_starts, append=stop),
        )
        is_within_segment = relative_offsets < window_counts[rows]
        return _AnchorRuns(*(column[is_within_segment] for column in runs))

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Compute the anchor of each sliding window over ``data``."""
        word_bytes = min(self.anchor_bytes, 8)
        words = read_uint64_words(data) & np.uint64(2 ** (8 * word_bytes) - 1)
        last_word_offset = self.anchor_bytes - word_bytes
        hashes = np.zeros(len(data) - self.anchor_bytes + 1, np.uint64)
        for offset in [*range(0, last_word_offset, 8), last_word_offset]:
            hashes ^= hashes >> np.uint64(29)
            hashes ^= words[offset : offset + len(hashes)]
            hashes *= _HASH_MULTIPLIER
        covered = 1
        hashes_per_window = self.width - self.anchor_bytes + 1
        while covered < hashes_per_window:
            offset = min(covered, hashes_per_window - covered)
            hashes = np.minimum(hashes[:-offset], hashes[offset:])
            covered += offset
        return hashes
