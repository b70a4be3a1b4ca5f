"""Queries that run each corpus operator with production settings on a directory's full tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulescope.llm import inputs
from rulescope.llm.balancing import sample_balanced
from rulescope.llm.bpe import ByteBpe
from rulescope.llm.jaccard import cluster_near_duplicates
from rulescope.llm.quality_ranker import QUALITY_THRESHOLD, train_quality_ranker
from rulescope.llm.quality_rules import QualityRules
from rulescope.llm.repeats import remove_repeated_substrings
from rulescope.llm.token_counts import TokenCounter
from rulescope.llm.top_k import find_top_k_inner_products, quantize
from rulescope.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel
from rulescope.llm.url_filter import ALLOW, BLOCK, UrlFilter
from rulescope.storage.scratch import create_local_dataframe

CONTEXT_TOKENS = 2048
NEIGHBOURS = 5
QUERY_ID_STEP = 50

# The crawl policy: host, path and verdict.
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def query_repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 50+ bytes from earlier documents; return counts and a remainder digest."""
    cleaned = remove_repeated_substrings(
        inputs.read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id",
        _byte_length("text").alias("n_bytes"),
        (_byte_length("text") - _byte_length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def query_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's BPE token ids and decoded bytes."""
    bpe = ByteBpe.from_file(inputs.resolve_vocabulary_path(inputs.BYTE_VOCABULARY))
    encoded = inputs.read_documents(spark, data_dir).withColumn(
        "bpe", bpe.round_trip("text")
    )
    token_ids = F.col("bpe.ids")
    return encoded.select(
        "doc_id",
        F.size(token_ids).cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(token_ids.cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("bpe.decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's crawl policy verdict and matching rule. Unmatched pages are allowed."""
    rules = create_local_dataframe(
        spark, "host string, path string, verdict string", URL_RULES
    )
    evaluated = UrlFilter.build(rules).judge(
        inputs.read_table(spark, data_dir, "pages")
    )
    return evaluated.select("page_id", "host", "path", "rule", "verdict")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by quantized inner product."""
    embeddings = inputs.read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("vector"))
    query_vectors = vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0)
    return find_top_k_inner_products(query_vectors, vectors, NEIGHBOURS)


def query_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = inputs.read_documents(spark, data_dir)
    model = ToxicityModel.fit(
        docs, inputs.read_training_labels(spark, data_dir, "toxic")
    )
    return _build_predictions(docs, "toxic", model.score("text"), TOXICITY_THRESHOLD)


def query_source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sampling probabilities and flags for a mix balanced by source, language and topic."""
    mixture = sample_balanced(inputs.read_documents(spark, data_dir))
    return mixture.select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "sampled"
    )


def query_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context window."""
    counter = TokenCounter.from_file(
        inputs.resolve_vocabulary_path(inputs.WORD_VOCABULARY)
    )
    counts = inputs.read_documents(spark, data_dir).select(
        "doc_id",
        _byte_length("text").alias("n_bytes"),
        counter.count("text").alias("n_tokens"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.9 on three-word shingles."""
    docs = inputs.read_table(spark, data_dir, "documents")
    return cluster_near_duplicates(docs, shingle_words=3, threshold=0.9)


def query_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's signals and its verdict under rules calibrated per language."""
    docs = inputs.read_documents(spark, data_dir)
    labels = inputs.read_labels(spark, data_dir, "quality")
    signal_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failed_rules = F.array_join("failed_rules", "|").alias("failed_rules")
    evaluated = QualityRules().judge(docs, labels, stratum="lang")
    return evaluated.select(
        "doc_id", *signal_columns, "base_failed", "kept", "level", failed_rules
    )


def query_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a ranker trained without the held-out labels."""
    docs = inputs.read_documents(spark, data_dir)
    ranker = train_quality_ranker(
        docs, inputs.read_training_labels(spark, data_dir, "quality")
    )
    return _build_predictions(docs, "quality", ranker.score("text"), QUALITY_THRESHOLD)


def _build_predictions(
    docs: DataFrame, label_type: str, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select(
        "doc_id", inputs.is_held_out(label_type).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _byte_length(column: str) -> Column:
    return F.zeroifnull(F.octet_length(column)).cast("bigint")
