"""Small corpora. All their texts are made up for the tests."""

import random
from collections.abc import Iterable

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulescope.storage.scratch import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "It's they'RE  spaced   out \n\n and\xa0not\u2003broken\x1chere\x85 ",
    "ΟΔΟΣ İstanbul ǅ straße e\u0301 ﬁ 通知 👩‍👩‍👧 \x00 ٣٤ 1234567",
    "before<|endoftext|>after <|ENDOFTEXT|> <|startoftext|><|endoftext|>",
    "a" * 301,
    "ab" * 150 + "!?" * 40,
]

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "cell",
    "node",
    "place",
    "version",
    "ranges",
    "cut",
    "size",
    "odd.name",
]


def generate_text(num_words: int, seed: int, vocabulary: int = 5_000) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "abcdefghij")
    return " ".join(
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(num_words)
    )


def make_corpus(spark, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return make_documents(spark, list(enumerate(texts)))


def make_documents(spark, rows: list[tuple]) -> DataFrame:
    """Create a two-partition DataFrame from (doc_id, text) tuples."""
    return create_local_dataframe(
        spark, "doc_id bigint, text string", rows
    ).repartition(2)


def make_labels(spark, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, label) tuples."""
    return create_local_dataframe(spark, "doc_id bigint, label int", list(rows))


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns that collide with intermediate columns, each with its own name as its value."""
    return df.withColumns(
        {name: F.lit(name) for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)}
    )


def collect_values(df: DataFrame, column: Column | str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    pairs = df.select("doc_id", column).collect()
    return [value for _, value in sorted(pairs, key=lambda pair: pair[0])]


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Return the rows unchanged, but make each task fail on its first attempt."""

    def inject_failure(batches):
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("A failure made up for the test")
        yield from batches

    return df.mapInArrow(inject_failure, df.schema)
