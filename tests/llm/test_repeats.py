"""Test suffix arrays against naive sorting, and substring deduplication against brute force."""

import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rulescope.llm import queries, repeats
from rulescope.llm.repeats import remove_repeated_substrings
from rulescope.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    make_corpus,
    fail_first_attempt,
    make_documents,
    generate_text,
    collect_values,
    with_conflicting_columns,
)
from tests.support import CallLog, collect_sorted_rows, run_sql


def assert_suffix_and_lcp_arrays(text: bytes) -> None:
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert (
        compute_permuted_lcp(data, suffix_array)[suffix_array].tolist()
        == [0, *expected_lcp][: len(text)]
    )


def brute_force_deduplicate(
    texts: list[str | None], width: int
) -> list[tuple[bytes, int]]:
    """Return the remaining bytes and the number of removed spans for each text."""
    seen, results = set(), []
    for text in texts:
        content = (text or "").encode()
        windows = [content[i : i + width] for i in range(len(content) - width + 1)]
        removed_offsets = {
            i + n
            for i, window in enumerate(windows)
            if window in seen
            for n in range(width)
        }
        kept_bytes = bytes(
            byte for i, byte in enumerate(content) if i not in removed_offsets
        )
        results.append(
            (kept_bytes, sum(i - 1 not in removed_offsets for i in removed_offsets))
        )
        seen.update(windows)
    return results


def collect_dedup_results(cleaned_df) -> list[tuple[bytes, int]]:
    rows = sorted(cleaned_df.collect(), key=lambda row: row.doc_id)
    return [(bytes(row.kept_bytes), len(row.removed_spans)) for row in rows]


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(st.binary(max_size=5), st.integers(1, 60)), max_size=6))
def test_suffix_array_sorts_repetitive_bytes(runs):
    assert_suffix_and_lcp_arrays(b"".join(chunk * count for chunk, count in runs))


@pytest.mark.parametrize("alphabet", [b"\x00\xff", b"abc", bytes(range(256))])
def test_suffix_array_sorts_long_texts(alphabet):
    text = bytes(random.Random(1).choices(alphabet, k=6_000))
    assert_suffix_and_lcp_arrays(text + text[:700])


@pytest.mark.parametrize("width", [1, 9, 50])
def test_substring_deduplication_matches_brute_force(spark, width):
    rng = random.Random(width)
    fragments = [
        generate_text(rng.randint(1, 16), seed, vocabulary=9) for seed in range(12)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=4)) for _ in range(60)),
        *EDGE_CASE_TEXTS,
    ]
    assert collect_dedup_results(
        remove_repeated_substrings(make_corpus(spark, texts), width)
    ) == brute_force_deduplicate(texts, width)


def test_long_texts_are_fully_searched_and_matches_do_not_span_documents(spark):
    long_text = generate_text(60_000, seed=1)
    suffix = "0123456789" * 5
    texts = [
        long_text + suffix,
        suffix[:49],
        suffix[1:] + "!",
        "<" + suffix,
        long_text[-9_000:] + long_text[:70_000],
    ]
    cleaned_df = remove_repeated_substrings(
        fail_first_attempt(make_corpus(spark, texts))
    )
    assert collect_dedup_results(cleaned_df) == [
        *((text.encode(), 0) for text in texts[:3]),
        (b"<", 1),
        (b"", 1),
    ]


def test_shard_size_stays_bounded_when_all_documents_share_a_passage(
    spark, monkeypatch, tmp_path
):
    shard_sizes = CallLog(tmp_path / "sizes")
    original_search = repeats._search_shard

    def search_shard_spy(shard, width):
        shard_sizes.add(sum(map(len, shard["content"].to_pylist())))
        return original_search(shard, width)

    monkeypatch.setattr(repeats, "_search_shard", search_shard_spy)
    passage = generate_text(100, seed=0)
    texts = [
        f"{generate_text(6, n % 300 + 1)} {passage} {generate_text(6, n + 1_000)}"
        for n in range(900)
    ]
    cleaned_df = remove_repeated_substrings(
        make_corpus(spark, texts), shard_bytes=20_000
    )
    assert collect_dedup_results(cleaned_df) == brute_force_deduplicate(texts, 50)
    assert max(shard_sizes.values()) < len(texts) * len(passage) / 4


def test_edge_case_rows_preserve_columns_and_produce_valid_text(spark):
    shared_text = "x" * 50
    rows = [
        (1, f"é{shared_text}é"),
        (1, f"é{shared_text}é"),
        (None, shared_text),
        (-5, None),
    ]
    # The non-ASCII characters differ in only one of their two UTF-8 bytes, so removal splits them.
    rows += [(2, f"a©{shared_text}èb")] * 2 + [(2, "unrelated")]
    cleaned_df = remove_repeated_substrings(
        with_conflicting_columns(make_documents(spark, rows), "kept_text")
    )
    added_columns = ["kept_text", "removed_spans", "kept_bytes"]
    assert cleaned_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        *added_columns,
    ]
    assert collect_sorted_rows(
        cleaned_df, "doc_id", "kept_text", "removed_spans.start", "row"
    ) == [
        (-5, None, [], "row"),
        *[(1, f"é{shared_text}é", [], "row")] * 2,
        *[(2, "ab", [2], "row")] * 2,
        (2, "unrelated", [], "row"),
        (None, shared_text, [], "row"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_values(remove_repeated_substrings(make_corpus(spark, [])), "kept_text")
        == []
    )


def test_repeat_removal_query_matches_brute_force(spark, data_root):
    input_dir = data_root / "sf0.001"
    texts = run_sql(input_dir, "SELECT text FROM documents ORDER BY doc_id")[
        "text"
    ].to_pylist()
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            n_spans,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for text, (kept_bytes, n_spans) in zip(
            texts, brute_force_deduplicate(texts, 50), strict=True
        )
    ]
    actual = sorted(queries.query_repeat_removal(spark, str(input_dir)).collect())
    assert [row[1:] for row in actual] == expected
