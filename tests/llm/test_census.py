"""Test direct and multi-stage corpus-wide aggregation against plain Python counts."""

from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from rulescope.llm import anchors
from rulescope.llm.arrays import splitmix64
from rulescope.llm.census import Census
from rulescope.llm.repeats import remove_repeated_substrings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    collect_values,
)
from tests.support import CallLog

NUM_CHUNKS = 25


def make_doc_keys(doc_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Give each document three keys: one shared by all, one shared by a few and one unique."""
    keys = np.concatenate([0 * doc_ids, 1 + doc_ids % 170, 1_000 + doc_ids])
    return np.tile(doc_ids, 3), keys


def declare(chunk: pa.Table):
    doc_ids, keys = make_doc_keys(chunk["doc_id"].to_numpy())
    return splitmix64(keys), {"holders": np.ones(len(keys), bool), "first": doc_ids}


def resolve(chunk: pa.Table, look_up) -> pa.Table:
    doc_ids, keys = make_doc_keys(chunk["doc_id"].to_numpy())
    return pa.table({"doc_id": doc_ids, "key": keys, **look_up(splitmix64(keys))})


@pytest.mark.parametrize("fan_out", [NUM_CHUNKS, 5, 3])
def test_totals_are_exact_and_fan_in_per_key_is_bounded(spark, tmp_path, fan_out):
    fan_in_log = CallLog(tmp_path / "entries")

    class InstrumentedCensus(Census):
        def _total(self, keys, measures):
            is_partial_aggregate = measures["holders"].dtype != bool
            if is_partial_aggregate:
                fan_in_log.add(int(np.unique(keys, return_counts=True)[1].max()))
            return super()._total(keys, measures)

    measures = {"holders": np.add, "first": np.minimum}
    census = InstrumentedCensus(
        NUM_CHUNKS, measures, lambda totals: totals["holders"] > 1, fan_out
    )
    schema = "doc_id bigint, key bigint, holders int, first int"
    actual = census.run(
        spark.range(300).toDF("doc_id"), declare, resolve, schema
    ).collect()

    doc_ids_by_key = defaultdict(list)
    for doc_id, key in zip(*make_doc_keys(np.arange(300))):
        doc_ids_by_key[key].append(doc_id)
    assert sorted(actual) == sorted(
        (doc_id, key, *((len(doc_ids), min(doc_ids)) if len(doc_ids) > 1 else (0, 0)))
        for key, doc_ids in doc_ids_by_key.items()
        for doc_id in doc_ids
    )
    assert max(fan_in_log.values()) == fan_out


def test_removes_repeated_substrings_with_multi_stage_aggregation(spark, monkeypatch):
    monkeypatch.setattr(anchors, "Census", partial(Census, fan_out=2))
    passage = generate_text(60, seed=0)
    texts = [
        *EDGE_CASE_TEXTS[:4],
        *(f"{marker}{passage}{marker}" for marker in "ABCDEFGH"),
    ]
    deduplicated_texts = collect_values(
        remove_repeated_substrings(make_corpus(spark, texts)), "kept_text"
    )
    assert deduplicated_texts == [*texts[:5], *(marker * 2 for marker in "BCDEFGH")]
