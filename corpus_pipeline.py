"""Corpus preprocessing pipeline: quality filtering, deduplication, source mixing and tokenization.

Run it as ``spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER``.

Every stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory of input tables. Stages
treat null text as empty, never truncate text, and return an empty DataFrame for empty input. All
but the last return exactly their input columns, regardless of the column names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulescope.llm import inputs
from rulescope.llm.balancing import sample_balanced
from rulescope.llm.bpe import ByteBpe
from rulescope.llm.jaccard import drop_near_duplicates
from rulescope.llm.quality_ranker import train_quality_ranker
from rulescope.llm.repeats import remove_repeated_substrings
from rulescope.llm.texts import sanitize_text
from rulescope.session import get_session
from rulescope.storage.scratch import scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a ranker on the quality labels and drop the documents it rejects."""
    return train_quality_ranker(
        docs, inputs.read_training_labels(spark, sf_dir, "quality")
    ).keep_good(docs)


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove substrings of 50+ bytes seen in an earlier document; drop documents this leaves blank."""
    cleaned_df = remove_repeated_substrings(_with_original_row(docs, "doc_id"))
    is_modified = F.size("removed_spans") > 0
    n_chars = F.when(is_modified, F.length("kept_text")).otherwise(
        F.col("original.n_chars")
    )
    row = (
        F.col("original")
        .withField("n_chars", n_chars)
        .withField("text", F.col("kept_text"))
    )
    filtered_df = cleaned_df.filter(~is_modified | F.col("kept_text").rlike(r"\S"))
    return filtered_df.select(row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance documents across sources, languages and topics using temperature sampling."""
    sampling_df = sample_balanced(_with_original_row(docs, "doc_id", "source", "lang"))
    row = F.col("original").withField("text", F.col("text"))
    return sampling_df.filter("sampled").select(row.alias("row")).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count, and whether the ids decode to its text."""
    bpe = ByteBpe.from_file(inputs.resolve_vocabulary_path(inputs.BYTE_VOCABULARY))
    encoded = bpe.round_trip("text")
    return docs.select(
        "doc_id",
        "lang",
        "source",
        encoded["ids"].alias("token_ids"),
        F.size(encoded["ids"]).cast("bigint").alias("n_tokens"),
        (encoded["decoded"] == sanitize_text("text").cast("binary")).alias(
            "round_trips"
        ),
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", drop_duplicates),
    ("suffix_array_dedup", cut_repeats),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each stage's output is written to shared
    storage and read back, so losing an executor never recomputes an earlier stage."""
    docs = inputs.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        path = scratch_folder(spark, name)
        result_df.write.parquet(path)
        docs = spark.read.schema(result_df.schema).parquet(path)
    return docs


def _with_original_row(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``text`` and ``columns``, nesting the full row in an ``original`` struct to avoid name
    collisions with operator output. The nested text is set to null so it is not stored twice.
    """
    original = F.struct("*").withField("text", F.lit(None).cast("string"))
    return docs.select("text", *columns, original.alias("original"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "inputs", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    arguments = parser.parse_args()
    run(get_session(), arguments.inputs).write.parquet(arguments.output)
