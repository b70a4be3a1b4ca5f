"""Helpers for reading corpus tables and locating vocabulary files."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulescope.operators.joins import spread_scan
from rulescope.storage import files

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"

# For each label type: the number of folds, and the fold held out from training.
_HELD_OUT_FOLDS = {"toxic": (3, 1), "quality": (5, 0)}


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``input_dir``."""
    return spark.read.parquet(files.join(input_dir, f"{name}.parquet"))


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the documents, partitioned across all cores even if they are stored in one file."""
    return spread_scan(read_table(spark, input_dir, "documents"))


def read_labels(spark: SparkSession, input_dir: str, label_type: str) -> DataFrame:
    """Read ``doc_id`` and, as ``label``, the ``quality`` or ``toxic`` column of the labels table."""
    return read_table(spark, input_dir, "labels").select(
        "doc_id", F.col(label_type).alias("label")
    )


def read_training_labels(
    spark: SparkSession, input_dir: str, label_type: str
) -> DataFrame:
    """Read the labels of the given type, excluding the held-out fold."""
    return read_labels(spark, input_dir, label_type).filter(~is_held_out(label_type))


def is_held_out(label_type: str) -> Column:
    """Return whether a row's ``doc_id`` is in the fold held out for classifier evaluation."""
    num_folds, held_out_fold = _HELD_OUT_FOLDS[label_type]
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == held_out_fold


def resolve_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ[TOKENIZER_DIR_ENV_VAR], name)
