"""Question answering over full stored documents, using a user-supplied language model."""

from collections.abc import Callable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulescope.enrichment.inference import (
    INFERENCE_RESULT_TYPE,
    PROMPTS_PER_CALL,
    try_model,
)
from rulescope.functions import text
from rulescope.functions.expressions import first_match
from rulescope.operators.joins import HotKeys, join_lookup
from rulescope.sources.document_store import DocumentStore
from rulescope.storage.scratch import materialize

# Takes one file's bytes and a batch of prompts about it; returns one response per prompt, in order.
DocumentModel = Callable[[bytes, Sequence[str]], Sequence[str]]

QUESTION_INSTRUCTION = (
    "Act as a compliance analyst and use only the attached regulation. Name the sections that your "
    "answer rests on, and make every deadline or date stand out.\n\nQuestion: "
)


def answer_with_model(
    questions: DataFrame,
    store: DocumentStore,
    model: DocumentModel,
    prompts_per_call: int = PROMPTS_PER_CALL,
) -> DataFrame:
    """Send each ``question`` to the model with the full contents of the file for ``doc_number``.

    Adds ``status``, ``answer`` and ``error``. The status is 'no_question', 'missing_file', 'failed'
    or 'answered', and a failed question does not affect the others. Questions are deduplicated per
    file before inference. Answers are checkpointed, so reading the result does not call the model.
    """
    questions_df = materialize(questions)
    distinct_df = materialize(
        questions_df.filter(text.has_token("question"))
        .select(F.col("doc_number").alias("document_number"), "question")
        .distinct()
    )

    @F.arrow_udf("array<struct<reply:string,error:string>>")
    def answer_udf(contents: pa.Array, question_batches: pa.Array) -> pa.Array:
        results = [
            try_model(
                partial(model, content.as_py()),
                [QUESTION_INSTRUCTION + q for q in batch],
            )
            for content, batch in zip(
                contents, question_batches.to_pylist(), strict=True
            )
        ]
        return pa.array(results, pa.list_(INFERENCE_RESULT_TYPE))

    # Inference runs in the same stage as the join, so each file is shuffled at most once per salt.
    batches_df = materialize(_batch_questions(distinct_df, prompts_per_call))
    requests_df = HotKeys.of(batches_df, ["document_number"]).join(
        batches_df,
        store.read(distinct_df),
        ["document_number"],
        "inner",
        spread_by="pack",
    )
    answers_df = (
        requests_df.withColumn(
            "outcome", answer_udf.asNondeterministic()("content", "question")
        )
        .select("document_number", F.inline(F.arrays_zip("question", "outcome")))
        .withColumnRenamed("document_number", "doc_number")
    )
    status = first_match(
        [
            (~F.coalesce(text.has_token("question"), F.lit(False)), "no_question"),
            (F.isnull("outcome"), "missing_file"),
            (F.isnull("outcome.reply"), "failed"),
        ],
        "answered",
    )
    return join_lookup(
        questions_df, answers_df, ["doc_number", "question"], "left"
    ).select(
        *questions.columns,
        status.alias("status"),
        F.col("outcome.reply").alias("answer"),
        "outcome.error",
    )


def _batch_questions(questions: DataFrame, batch_size: int) -> DataFrame:
    """Batch each file's questions, about ``batch_size`` per batch, to spread hot keys across tasks."""
    num_batches = F.ceil(F.count("*") / batch_size).alias("packs")
    hot_documents_df = (
        questions.groupBy("document_number").agg(num_batches).filter(F.col("packs") > 1)
    )
    batch_id = F.pmod(F.xxhash64("question"), F.coalesce("packs", F.lit(1)))
    return (
        join_lookup(questions, hot_documents_df, ["document_number"], "left")
        .groupBy("document_number", batch_id.alias("pack"))
        .agg(F.sort_array(F.collect_list("question")).alias("question"))
    )
