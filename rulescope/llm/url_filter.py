"""URL allow/block filtering by host and path rules, stored in memory-mapped sorted digest arrays.

Spark builds the index from a rules table and each executor fetches it once. Tasks memory-map it, so
each machine keeps one copy in its page cache regardless of the number of rules. Keys are looked up
in batches by binary search on their 64-bit digests, then verified against the stored strings. Pages
are never shuffled, so host skew has no effect.
"""

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulescope.llm.arrays import lengths_to_segment_ids, ragged_range
from rulescope.llm.checkpoints import checkpoint_with_metrics
from rulescope.llm.groups import group_round_robin
from rulescope.llm.texts import ascii_lower, sanitize_text
from rulescope.storage import files
from rulescope.storage.scratch import scratch_folder

ALLOW, BLOCK = "allow", "block"
MAX_INDEX_BYTES = 8 << 30

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# Key suffix for the entry that lists a host's path lengths. It cannot occur in a host or path.
_HOST_MARKER = "#"
_SPARK_HASH_SEED = 42
_ENTRY_OVERHEAD_BYTES = 32


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, or an empty string if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    return ascii_lower(F.regexp_extract(sanitize_text(url), _HOST_AND_PATH, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path, up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return F.regexp_extract(sanitize_text(url), _HOST_AND_PATH, 2)


@dataclass(frozen=True)
class UrlFilter:
    """A sharded rule index distributed to the current application's executors."""

    shard_files: dict[int, str]
    shard_count: int
    longest_host: int
    digest_bits: int

    @classmethod
    def build(
        cls,
        rules: DataFrame,
        max_index_bytes: int = MAX_INDEX_BYTES,
        shard_bytes: int = 64 << 20,
        digest_bits: int = 64,
    ) -> "UrlFilter":
        """Build an index from rules with a ``host``, ``path`` and ``verdict`` (allow or block).

        A null path is treated as empty and matches every path. Block overrides allow for the same
        host and path. Rules that cannot match any URL, or have another verdict, are ignored.
        Raises ``ValueError`` if the index exceeds ``max_index_bytes``, since every executor stores
        it. Reducing ``digest_bits`` only increases hash collisions.
        """
        spark = rules.sparkSession
        entries, metrics = checkpoint_with_metrics(
            _build_index_entries(rules),
            size=F.zeroifnull(F.sum(F.octet_length("key") + _ENTRY_OVERHEAD_BYTES)),
            longest_host=F.zeroifnull(
                F.max(F.length(F.substring_index("key", "/", 1)))
            ),
        )
        if metrics["size"] > max_index_bytes:
            raise ValueError(
                f"The rules need {metrics['size']} bytes, over {max_index_bytes}"
            )
        folder = scratch_folder(spark, "url-rules")
        prefix = uuid.uuid4().hex
        files.make_folder(spark, folder)

        def write_shard(key: tuple, shard: pa.Table) -> pa.Table:
            name = f"{prefix}-{key[0].as_py()}.arrow"
            buffer = pa.BufferOutputStream()
            with pa.ipc.new_file(buffer, shard.schema) as writer:
                writer.write_table(shard.sort_by("digest").combine_chunks())
            files.TaskFolder(folder).write(name, buffer.getvalue())
            return pa.table({"shard": shard["shard"][:1], "name": [name]})

        shard_count = max(1, math.ceil(metrics["size"] / shard_bytes))
        digest = F.shiftright(F.xxhash64("key"), 64 - digest_bits)
        shard_id = F.pmod(digest, F.lit(shard_count)).cast("int")
        shards = group_round_robin(
            entries.withColumns({"digest": digest, "shard": shard_id}), "shard"
        )
        shard_files = dict(
            shards.applyInArrow(write_shard, "shard int, name string").collect()
        )
        for name in shard_files.values():
            spark.sparkContext.addFile(files.join(folder, name))
        return cls(shard_files, shard_count, metrics["longest_host"], digest_bits)

    def judge(self, pages: DataFrame, default: str = ALLOW) -> DataFrame:
        """Add the ``host``, ``path``, ``rule`` and ``verdict`` of each row's ``url``.

        A rule matches its host and all subdomains when its path is a prefix of the URL's path. The
        longest rule wins, with ties going to the longer host. If no rule matches, as for a null or
        malformed URL, ``rule`` is null and the verdict is ``default``. All rows are preserved,
        including duplicates, and existing columns with these four names are overwritten.
        """

        def match_rules(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            shards = {
                shard_id: pa.ipc.open_file(
                    pa.memory_map(SparkFiles.get(name))
                ).get_batch(0)
                for shard_id, name in self.shard_files.items()
            }
            for hosts, paths in batches:
                yield self._best_rules(shards, hosts.to_pylist(), paths.to_pylist())

        parsed = pages.withColumns(
            {"host": extract_host("url"), "path": extract_path("url")}
        )
        best_match = F.arrow_udf(match_rules, "rule string, verdict string")(
            "host", "path"
        )
        verdict = F.coalesce(best_match["verdict"], F.lit(default))
        return parsed.withColumns({"rule": best_match["rule"], "verdict": verdict})

    def _best_rules(self, shards: dict, hosts: list[str], paths: list[str]) -> pa.Array:
        """Find each URL's longest matching rule by looking up its domains, then path prefixes."""
        domains = [
            (row, name)
            for row, host in enumerate(hosts)
            for name in self._domains(host)
        ]
        candidates = []
        for i, lengths in self._find(
            shards, [d + _HOST_MARKER for _, d in domains], "path_lengths"
        ):
            row, domain = domains[i]
            path = paths[row]
            candidates += [
                (row, domain, domain + path[:n]) for n in lengths if n <= len(path)
            ]

        matches = []
        for i, verdict in self._find(
            shards, [rule for _, _, rule in candidates], "verdict"
        ):
            row, domain, rule = candidates[i]
            matches.append((len(rule), len(domain), row, rule, verdict))
        best_by_row = {
            row: (rule, verdict) for _, _, row, rule, verdict in sorted(matches)
        }
        result_type = pa.struct({"rule": pa.string(), "verdict": pa.string()})
        return pa.array(
            [best_by_row.get(row) for row in range(len(hosts))], result_type
        )

    def _domains(self, host: str) -> list[str]:
        """Return the host and its parent domains, skipping any longer than ``longest_host``."""
        start = max(len(host) - self.longest_host, 0)
        return [
            host[i:] for i in range(start, len(host)) if i == 0 or host[i - 1] == "."
        ]

    def _find(
        self, shards: dict, keys: list[str], column: str
    ) -> Iterator[tuple[int, object]]:
        """Yield the position in ``keys`` and the ``column`` value of each key in the index."""
        digests = [
            xxhash.xxh64_intdigest(key.encode(), _SPARK_HASH_SEED) for key in keys
        ]
        digests = np.array(digests, np.uint64).view(np.int64) >> (64 - self.digest_bits)
        key_array = pa.array(keys, pa.string())
        for shard_id, shard in shards.items():
            shard_digests = shard["digest"].to_numpy()
            key_indices = np.flatnonzero(digests % self.shard_count == shard_id)
            starts = np.searchsorted(shard_digests, digests[key_indices])
            counts = (
                np.searchsorted(shard_digests, digests[key_indices], "right") - starts
            )
            key_indices = key_indices[lengths_to_segment_ids(counts)]
            entry_indices = ragged_range(starts, counts)
            is_match = pc.equal(
                shard["key"].take(entry_indices), key_array.take(key_indices)
            )
            is_match = is_match.to_numpy(zero_copy_only=False)
            values = shard[column].take(entry_indices[is_match]).to_pylist()
            yield from zip(key_indices[is_match].tolist(), values)


def _build_index_entries(rules: DataFrame) -> DataFrame:
    """Build one entry per rule with its verdict, and one per host with its path lengths."""
    valid_rules = rules.select(
        ascii_lower(sanitize_text("host")).alias("host"),
        sanitize_text("path").alias("path"),
        "verdict",
    ).filter(
        F.col("host").rlike(r"\A[^/?#]+\z")
        & F.col("path").rlike(r"\A(/[^?#]*)?\z")
        & F.col("verdict").isin(ALLOW, BLOCK)
    )
    is_blocked = F.bool_or(F.col("verdict") == BLOCK)
    rule_entries = valid_rules.groupBy(F.concat("host", "path").alias("key")).agg(
        F.when(is_blocked, BLOCK).otherwise(ALLOW).alias("verdict")
    )
    host_entries = valid_rules.groupBy(
        F.concat("host", F.lit(_HOST_MARKER)).alias("key")
    ).agg(F.collect_set(F.length("path")).alias("path_lengths"))
    return rule_entries.unionByName(host_entries, allowMissingColumns=True)
