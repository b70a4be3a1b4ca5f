"""Test BPE token IDs against tiktoken, and token counts against the tokenizers library."""

import base64
import hashlib
import itertools
import json
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rulescope.llm import queries
from rulescope.llm.bpe import ByteBpe, RankQueue
from rulescope.llm.inputs import (
    BYTE_VOCABULARY,
    WORD_VOCABULARY,
    resolve_vocabulary_path,
)
from rulescope.llm.pair_ranks import NO_MERGE, SPLIT_PATTERN
from rulescope.llm.token_counts import TokenCounter
from rulescope.storage.scratch import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    collect_values,
    with_conflicting_columns,
)
from tests.support import run_sql

LONG_WORD = "".join(random.Random(0).choices("etaoinshrdlu", k=20_000))
TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
    LONG_WORD,
    " " * 5_000 + "x",
    "word " * 50_000,
]
BATCHES = st.lists(
    st.text("aelnrst AÉΣ'.,\n\t19é😀\u0301", max_size=40), min_size=1, max_size=30
)


def make_tiktoken_encoder(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def load_ranks(vocabulary_name: str) -> dict[bytes, int]:
    lines = map(
        bytes.split, resolve_vocabulary_path(vocabulary_name).read_bytes().splitlines()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def reference_token_counts(tokenizer: Tokenizer, texts: list[str | None]) -> list[int]:
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@pytest.fixture(scope="module", params=[BYTE_VOCABULARY, "byte_bpe_multi_50k.tiktoken"])
def encoders(request):
    vocabulary_name = request.param
    return ByteBpe.from_file(
        resolve_vocabulary_path(vocabulary_name)
    ), make_tiktoken_encoder(load_ranks(vocabulary_name))


@pytest.fixture(scope="module", params=[WORD_VOCABULARY, "byte_bpe_50k.json"])
def counters(request):
    path = resolve_vocabulary_path(request.param)
    return TokenCounter.from_file(path), Tokenizer.from_file(str(path))


def test_rank_queue_pops_lowest_rank_even_when_pushed_later():
    queue = RankQueue(300_000)
    queue.push(np.array([299_999, 64, NO_MERGE, 64, 4_096]), np.array([0, 9, 1, 2, 3]))
    popped = [queue.pop()]
    queue.push(np.array([0, 4_096]), np.array([7, 1]))
    while queue:
        popped.append(queue.pop())
    buckets = [(rank, positions.tolist()) for rank, positions in popped]
    assert buckets == [(64, [2, 9]), (0, [7]), (4_096, [1, 3]), (299_999, [0])]


def test_bpe_matches_tiktoken_and_round_trips_on_edge_cases(spark, encoders):
    bpe, reference = encoders
    encoded_df = with_conflicting_columns(make_corpus(spark, TEXTS)).withColumn(
        "ids", bpe.encode("text")
    )
    assert collect_values(encoded_df, "ids") == [
        reference.encode_ordinary(text or "") for text in TEXTS
    ]
    assert collect_values(encoded_df, bpe.decode("ids")) == [
        (text or "").encode() for text in TEXTS
    ]
    assert collect_values(make_corpus(spark, []), bpe.encode("text")) == []


@settings(max_examples=40, deadline=None, derandomize=True, database=None)
@given(BATCHES)
def test_bpe_matches_tiktoken_on_random_texts(encoders, texts):
    bpe, reference = encoders
    expected = list(map(reference.encode_ordinary, texts))
    assert bpe.encode_batch(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("seed", range(20))
def test_bpe_matches_tiktoken_with_arbitrary_merge_ranks(seed):
    rng = random.Random(seed)
    multibyte_tokens = [
        bytes(t) for size in range(2, 6) for t in itertools.product(b"ab", repeat=size)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(multibyte_tokens, 35)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    texts = ["".join(rng.choices("aaab ", k=rng.randrange(60))) for _ in range(60)]
    expected = list(map(make_tiktoken_encoder(ranks).encode_ordinary, texts))
    assert ByteBpe(ranks).encode_batch(pa.array(texts)).to_pylist() == expected


def test_million_byte_pre_token_round_trips(spark):
    bpe = ByteBpe.from_file(resolve_vocabulary_path(BYTE_VOCABULARY))
    encoded_df = make_corpus(spark, [LONG_WORD * 50]).withColumn(
        "ids", bpe.encode("text")
    )
    assert collect_values(encoded_df, bpe.decode("ids")) == [LONG_WORD.encode() * 50]


def test_invalid_token_ids_decode_to_null(spark):
    bpe = ByteBpe({bytes([byte]): byte for byte in range(256)})
    token_id_lists = [[104, 105], None, [], [104, None], [256], [-2], [195]]
    df = create_local_dataframe(
        spark, "doc_id int, ids array<int>", list(enumerate(token_id_lists))
    )
    assert collect_values(df, bpe.decode("ids")) == [
        b"hi",
        None,
        b"",
        None,
        None,
        None,
        b"\xc3",
    ]
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpe({b"a": 0})


def test_token_counts_match_tokenizers_on_edge_cases(spark, counters):
    counter, reference = counters
    docs = with_conflicting_columns(make_corpus(spark, TEXTS))
    assert collect_values(docs, counter.count("text")) == reference_token_counts(
        reference, TEXTS
    )
    assert collect_values(make_corpus(spark, []), counter.count("text")) == []


@settings(max_examples=40, deadline=None, derandomize=True, database=None)
@given(BATCHES)
def test_token_counts_match_tokenizers_on_random_texts(counters, texts):
    counter, reference = counters
    assert counter.count_batch(pa.array(texts)).to_pylist() == reference_token_counts(
        reference, texts
    )


@pytest.mark.parametrize(
    ("part", "change"),
    [
        ("normalizer", {"type": "X"}),
        ("pre_tokenizer", {"type": "X"}),
        ("model", {"dropout": 1}),
    ],
)
def test_unsupported_tokenizer_config_raises(tmp_path, part, change):
    config = json.loads(
        resolve_vocabulary_path(WORD_VOCABULARY).read_text(encoding="utf-8")
    )
    config[part] |= change
    (tmp_path / "changed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="Unsupported"):
        TokenCounter.from_file(tmp_path / "changed.json")


def test_token_queries_match_reference_tokenizers(spark, data_root):
    input_dir = data_root / "sf0.001"
    texts = run_sql(input_dir, "SELECT text FROM documents ORDER BY doc_id")[
        "text"
    ].to_pylist()

    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected_ids = map(
        make_tiktoken_encoder(load_ranks(BYTE_VOCABULARY)).encode_ordinary, texts
    )
    assert [
        row[1:]
        for row in sorted(queries.query_bpe_round_trip(spark, str(input_dir)).collect())
    ] == [
        (len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(text))
        for ids, text in zip(expected_ids, texts)
    ]
    expected_counts = reference_token_counts(
        Tokenizer.from_file(str(resolve_vocabulary_path(WORD_VOCABULARY))), texts
    )
    assert [
        row[1:]
        for row in sorted(queries.query_token_counts(spark, str(input_dir)).collect())
    ] == [
        (len(text.encode()), count, count > 2048)
        for text, count in zip(texts, expected_counts)
    ]
