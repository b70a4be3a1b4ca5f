"""Test near-duplicate clustering against brute-force pairwise comparison."""

import itertools
import random
import re
from fractions import Fraction

import pyarrow as pa
import pytest

from rulescope.llm import jaccard, queries
from rulescope.llm.block_join import link_block
from rulescope.llm.components import connected_components
from rulescope.llm.definitions import get_query_sql
from rulescope.llm.jaccard import (
    drop_near_duplicates,
    cluster_near_duplicates,
    count_near_duplicate_links,
)
from rulescope.storage.scratch import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    fail_first_attempt,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import CallLog, assert_rows_equal, collect_sorted_rows, run_sql


def shingle_sets(texts: list[str | None], width: int) -> list[set]:
    sets = []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        sets.append({tuple(words[start : start + width]) for start in starts})
    return sets


def brute_force_clusters(
    texts: list[str | None], width: int, threshold: Fraction
) -> list[tuple]:
    sets, roots = shingle_sets(texts, width), list(range(len(texts)))
    for (i, left), (j, right) in itertools.combinations(enumerate(sets), 2):
        if (
            roots[i] != roots[j]
            and left
            and len(left & right) >= threshold * len(left | right)
        ):
            low, high = sorted([roots[i], roots[j]])
            roots = [low if root == high else root for root in roots]
    return [
        (doc_id, len(shingles), roots[doc_id]) for doc_id, shingles in enumerate(sets)
    ]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = [
            f"new{rng.randrange(999)}"
        ] * rng.randrange(2)
    return " ".join(words)


def families(seed: int) -> list[str]:
    """Generate chains of edited texts, starting at sizes on both sides of the band boundaries."""
    rng, texts = random.Random(seed), []
    for size in (2, 5, 9, 12, 17, 19, 33, 36, 66, 70, 132):
        variants = [generate_text(size, rng.random(), vocabulary=40)]
        for _ in range(11):
            variants.append(
                apply_random_edits(
                    rng.choice(variants), rng.randint(1, 1 + size // 20), rng
                )
            )
        texts += variants
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("threshold", ["3/10", "2/3", "4/5", "9/10", "1"])
@pytest.mark.parametrize("width", [1, 3, 5])
def test_block_join_matches_brute_force(width, threshold):
    for texts in map(families, range(3)):
        ids = list(range(len(texts)))
        block = pa.table({"doc_id": ids, "component_id": ids, "text": texts})
        links = link_block(block, width, Fraction(threshold)).to_pydict()
        expected = brute_force_clusters(texts, width, Fraction(threshold))
        assert dict(zip(*links.values())) == {
            doc_id: root for doc_id, _, root in expected if root != doc_id
        }


@pytest.mark.parametrize(
    ("width", "threshold", "block_bytes"),
    [(1, "0.9", 2_000), (3, "0.9", 10**6), (5, "0.8", 2_000)],
)
def test_clusters_match_brute_force(spark, width, threshold, block_bytes):
    texts = [*EDGE_CASE_TEXTS, *families(width), *EDGE_CASE_TEXTS, "ONE", "É", "é"]
    docs_df = with_conflicting_columns(make_corpus(spark, texts), "component_id")
    clusters_df = cluster_near_duplicates(docs_df, width, float(threshold), block_bytes)
    assert sorted(clusters_df.collect()) == brute_force_clusters(
        texts, width, Fraction(threshold)
    )


def test_link_counts_match_brute_force_across_split_blocks_and_duplicates(spark):
    rng = random.Random(4)
    original = generate_text(60, seed=4)
    near_duplicates = [
        apply_random_edits(original, rng.randrange(4), rng) for _ in range(120)
    ]
    texts = [*EDGE_CASE_TEXTS, *families(0), *near_duplicates, *EDGE_CASE_TEXTS]
    docs_df = with_conflicting_columns(
        make_corpus(spark, texts), "n_links", "digest", "part"
    )
    actual_df = count_near_duplicate_links(docs_df, 3, 0.8, block_bytes=12_000)

    sets = shingle_sets(texts, 3)
    threshold = Fraction(4, 5)
    link_counts = [
        (
            sum(len(left & right) >= threshold * len(left | right) for right in sets)
            - 1
            if left
            else 0
        )
        for left in sets
    ]
    clusters = brute_force_clusters(texts, 3, threshold)
    assert sorted(actual_df.collect()) == [
        (*row, count) for row, count in zip(clusters, link_counts)
    ]


def test_link_counts_include_duplicate_rows_and_exclude_null_ids(spark):
    rows = [
        (5, "twice"),
        (5, "twice"),
        (5, "other"),
        (6, "OTHER"),
        (None, "twice"),
        (7, None),
    ]
    link_counts_df = count_near_duplicate_links(make_documents(spark, rows))
    actual = collect_sorted_rows(link_counts_df, "doc_id", "component_id", "n_links")
    assert actual == [(5, 5, 1)] * 3 + [(6, 5, 1), (7, 7, 0)]
    assert count_near_duplicate_links(make_corpus(spark, [])).isEmpty()


def test_large_near_duplicate_group_is_compared_in_bounded_blocks(
    spark, monkeypatch, tmp_path
):
    block_sizes = CallLog(tmp_path / "sizes")

    def link_block_spy(block, *args):
        block_sizes.add(len(block))
        return link_block(block, *args)

    monkeypatch.setattr(jaccard, "link_block", link_block_spy)
    rng = random.Random(3)
    original = generate_text(90, seed=3)
    texts = [
        apply_random_edits(original, rng.choice([0, 1, 1, 2, 4]), rng)
        for _ in range(700)
    ]
    clusters_df = cluster_near_duplicates(
        make_corpus(spark, texts), 3, 0.9, block_bytes=40_000
    )
    assert sorted(clusters_df.collect()) == brute_force_clusters(
        texts, 3, Fraction(9, 10)
    )
    assert max(block_sizes.values()) < len(texts) / 3


def test_keeps_one_complete_row_per_cluster_despite_task_failures(spark):
    long_text = generate_text(200_000, seed=1)
    rows = [
        (7, long_text),
        (-2, long_text + " more"),
        (9, generate_text(80_000, seed=2) + long_text),
    ]
    rows += [(3, None), (4, None), (5, "twice"), (5, "twice"), (None, long_text)]
    docs_df = with_conflicting_columns(fail_first_attempt(make_documents(spark, rows)))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "node") == [
        (n, "node") for n in (-2, 3, 4, 5, 9, None)
    ]


def test_exact_duplicates_inherit_cluster_and_only_shared_ids_are_iterated(
    spark, monkeypatch
):
    link_counts = []

    def connected_components_spy(links_df):
        link_counts.append(links_df.count())
        return connected_components(links_df)

    monkeypatch.setattr(jaccard, "connected_components", connected_components_spy)
    text = generate_text(90, seed=6)
    other_text = generate_text(90, seed=7)
    rows = [
        (0, text + " more"),
        (1, other_text),
        (99, other_text),
        *((n, text) for n in range(2, 100)),
    ]
    assert (
        collect_sorted_rows(
            cluster_near_duplicates(make_documents(spark, rows)), "component_id"
        )
        == [(0,)] * 101
    )
    assert link_counts == [3]


def test_empty_input_has_no_clusters(spark):
    assert cluster_near_duplicates(make_corpus(spark, [])).isEmpty()


def test_long_shuffled_chain_forms_one_component(spark):
    nodes = random.Random(0).sample(range(100), 100)
    links = [(max(pair), min(pair)) for pair in itertools.pairwise(nodes)] + [
        (501, 500)
    ] * 2
    components_df = connected_components(
        create_local_dataframe(spark, "node bigint, root bigint", links)
    )
    assert sorted(components_df.collect()) == [(node, 0) for node in range(1, 100)] + [
        (501, 500)
    ]


def test_query_matches_reference_sql_on_generated_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected = run_sql(data_dir, get_query_sql("jaccard_classes"))
    assert_rows_equal(queries.jaccard_classes(spark, data_dir), expected)
