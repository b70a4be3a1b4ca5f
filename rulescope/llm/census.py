"""Corpus-wide aggregation of hashed keys that far outnumber the documents.

Documents are hash-partitioned into chunks of bounded size. Each chunk pre-aggregates its keys and
shuffles them to their buckets, packed into one row per bucket. Each bucket computes the final
totals and replies to each chunk with only the few keys that pass the ``wanted`` filter.

With more than ``FAN_OUT`` chunks, the packed rows would be nearly empty, and a hot key present in
every chunk would overload its bucket. Keys then go through a tree aggregation, in which each
intermediate group combines a range of keys from a subset of the chunks. At any scale, a group
therefore exchanges rows with at most about ``FAN_OUT`` others.

Hashes are truncated before the shuffle, so distinct keys may collide and share a total. Callers
must use totals only to select candidates for comparison, where an overestimate costs time but never
changes a result.
"""

import itertools
import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from rulescope.llm.arrays import flatten_bytes, lengths_to_segment_ids, pack, find_runs
from rulescope.llm.groups import group_round_robin, hash_bucket

Measures = dict[str, np.ndarray]
Lookup = Callable[[np.ndarray], Measures]

FAN_OUT = 8_192

_HALF_WORD_BITS = np.uint64(32)
_MAX_MEASURE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Census:
    """An aggregation by key, with one ufunc per measure and a ``wanted`` filter on the totals.

    ``fan_out`` must be at least 2 and affects only how keys are routed.
    """

    chunks: int
    measures: Mapping[str, np.ufunc]
    wanted: Callable[[Measures], np.ndarray]
    fan_out: int = FAN_OUT

    def run(
        self,
        df: DataFrame,
        extract_keys: Callable[[pa.Table], tuple[np.ndarray, Measures]],
        build_result: Callable[[pa.Table, Lookup], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Partition ``df`` into chunks by ``doc_id`` and make two passes over each chunk.

        ``extract_keys`` returns a chunk's 64-bit hashes and their measures, which are non-negative
        31-bit integers. ``build_result`` produces the output and can look up any extracted hash to
        get its totals over all chunks, or zeros if ``wanted`` filtered it out.
        """
        depth = next(n for n in itertools.count(1) if self.fan_out**n >= self.chunks)
        radix = math.ceil(self.chunks ** (1 / depth))
        hops = [
            _Hop(radix**level, tuple(self.measures)) for level in reversed(range(depth))
        ]

        def truncate_hashes(hashes: np.ndarray) -> np.ndarray:
            buckets = (
                (hashes >> _HALF_WORD_BITS) * np.uint64(radix**depth)
            ) >> _HALF_WORD_BITS
            return (buckets << _HALF_WORD_BITS) | hashes.astype(np.uint32)

        def aggregate_chunk(group_key: tuple, chunk: pa.Table) -> pa.Table:
            hashes, measures = extract_keys(chunk)
            return self._send(
                hops[0], group_key[0].as_py(), truncate_hashes(hashes), measures
            )

        def finalize_chunk(chunk: pa.Table, replies: pa.Table) -> pa.Table:
            look_up_totals = hops[0].lookup(replies)
            return build_result(
                chunk, lambda hashes: look_up_totals(truncate_hashes(hashes))
            )

        chunked_df = df.withColumn("chunk", hash_bucket(self.chunks, "doc_id"))
        chunks = group_round_robin(chunked_df, "chunk")
        replies = self._answers(
            chunks.applyInArrow(aggregate_chunk, hops[0].schema), *hops
        )
        return chunks.cogroup(replies).applyInArrow(finalize_chunk, schema)

    def _answers(
        self, messages_df: DataFrame, hop: "_Hop", *next_hops: "_Hop"
    ) -> GroupedData:
        """Return the corpus-wide totals of the keys that pass ``wanted``, grouped by sender."""

        def aggregate_bucket(received: pa.Table) -> pa.Table:
            keys, senders, measures = hop.unpack(received)
            _, totals, inverse = self._total(keys, measures)
            mask = self.wanted(totals)[inverse]
            return hop.pack(
                keys[mask], senders[mask], _select_measures(totals, inverse[mask])
            )

        def relay_keys(group_key: tuple, received: pa.Table) -> pa.Table:
            keys, _, measures = hop.unpack(received)
            return self._send(next_hops[0], group_key[0].as_py(), keys, measures)

        def relay_replies(received: pa.Table, replies: pa.Table) -> pa.Table:
            keys, senders, _ = hop.unpack(received)
            totals = next_hops[0].lookup(replies)(keys)
            mask = self.wanted(totals)
            return hop.pack(keys[mask], senders[mask], _select_measures(totals, mask))

        receivers = group_round_robin(messages_df, "receiver")
        if next_hops:
            relayed = self._answers(
                receivers.applyInArrow(relay_keys, hop.schema), *next_hops
            )
            replies_df = receivers.cogroup(relayed).applyInArrow(
                relay_replies, hop.schema
            )
        else:
            replies_df = receivers.applyInArrow(aggregate_bucket, hop.schema)
        return group_round_robin(replies_df, "sender")

    def _send(
        self, hop: "_Hop", sender: int, keys: np.ndarray, measures: Measures
    ) -> pa.Table:
        keys, totals, _ = self._total(keys, measures)
        return hop.pack(keys, np.full(len(keys), sender, np.int32), totals)

    def _total(
        self, keys: np.ndarray, measures: Measures
    ) -> tuple[np.ndarray, Measures, np.ndarray]:
        """Return the sorted distinct keys, their totals, and each input key's index among them."""
        order = np.argsort(keys)
        starts, lengths = find_runs(keys[order])
        inverse = np.empty(len(keys), np.int32)
        inverse[order] = lengths_to_segment_ids(lengths)
        totals = {}
        for name, ufunc in self.measures.items():
            total = ufunc.reduceat(measures[name][order], starts, dtype=np.int64)
            totals[name] = np.minimum(total, _MAX_MEASURE).astype(np.int32)
        return keys[order[starts]], totals, inverse


@dataclass(frozen=True)
class _Hop:
    """One shuffle stage. Keys hold a bucket id in the high 32 bits and a fingerprint in the low 32.

    A key's receiver id takes its digits down to ``stride`` from the bucket id, and its lower digits
    from the sender id. At stride 1 the receiver is the bucket, so only the fingerprint is shuffled.
    """

    stride: int
    measures: tuple[str, ...]

    @property
    def schema(self) -> str:
        """The message schema. A reply keeps the ``sender`` and ``receiver`` of its request."""
        packed = ", ".join(f"{name} binary" for name in ("keys", *self.measures))
        return f"receiver int, sender int, {packed}"

    def pack(
        self, keys: np.ndarray, senders: np.ndarray, measures: Measures
    ) -> pa.Table:
        """Build one message per sender and receiver. A sender's keys must be contiguous and sorted."""
        receivers = (keys >> _HALF_WORD_BITS).astype(np.int32)
        if self.stride == 1:
            keys = keys.astype(np.uint32)
        else:
            receivers += senders % self.stride - receivers % self.stride
        starts, lengths = find_runs(receivers, senders)
        columns = {"keys": keys, **measures}
        packed = {name: pack(values, lengths) for name, values in columns.items()}
        return pa.table(
            {"receiver": receivers[starts], "sender": senders[starts], **packed}
        )

    def unpack(self, messages: pa.Table) -> tuple[np.ndarray, np.ndarray, Measures]:
        """Unpack messages into parallel arrays of keys, senders and measures."""
        packed, offsets = flatten_bytes(messages["keys"])
        keys = packed.view(np.uint32 if self.stride == 1 else np.uint64)
        lengths = np.diff(offsets) // keys.itemsize
        if self.stride == 1:
            buckets = np.repeat(
                messages["receiver"].to_numpy().astype(np.uint64), lengths
            )
            keys = (buckets << _HALF_WORD_BITS) | keys
        measures = {
            name: flatten_bytes(messages[name])[0].view(np.int32)
            for name in self.measures
        }
        return keys, np.repeat(messages["sender"].to_numpy(), lengths), measures

    def lookup(self, replies: pa.Table) -> Lookup:
        """Build a key-to-totals lookup from the replies to one sender. Missing keys get zeros."""
        keys, _, totals = self.unpack(replies.sort_by("receiver"))
        keys = np.append(keys, np.uint64(2**64 - 1))
        totals = {
            name: np.append(values, np.int32(0)) for name, values in totals.items()
        }

        def look_up_totals(query_keys: np.ndarray) -> Measures:
            indices = np.searchsorted(keys, query_keys)
            indices[keys[indices] != query_keys] = -1
            return _select_measures(totals, indices)

        return look_up_totals


def _select_measures(measures: Measures, indexer: np.ndarray) -> Measures:
    return {name: values[indexer] for name, values in measures.items()}
