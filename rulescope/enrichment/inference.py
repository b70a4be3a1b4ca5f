"""Batch inference inside Spark tasks, using a user-supplied language model."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Returns one response per prompt, in order. The model is pickled and sent to each task, so it
# should open its connection lazily and reuse it.
Model = Callable[[Sequence[str]], Sequence[str]]

PROMPTS_PER_CALL = 32


class InferenceResult(NamedTuple):
    """The model's response to one prompt, or the error it raised."""

    reply: str | None
    error: str | None = None


INFERENCE_RESULT_TYPE = pa.struct(dict.fromkeys(InferenceResult._fields, pa.string()))


def call_model(model: Model, prompts: Sequence[str]) -> list[InferenceResult]:
    """Call the model once. Raise on a count mismatch, since responses map to prompts by position."""
    responses = list(model(prompts))
    if len(responses) != len(prompts):
        raise ValueError(
            f"The model gave {len(responses)} replies to {len(prompts)} prompts"
        )
    return [InferenceResult(response) for response in responses]


def try_model(model: Model, prompts: Sequence[str]) -> list[InferenceResult]:
    """Like ``call_model``, but recursively bisect a failed batch to isolate the failing prompts."""
    try:
        return call_model(model, prompts)
    except Exception as error:
        if len(prompts) == 1:
            return [InferenceResult(None, f"{type(error).__name__}: {error}")]
    midpoint = len(prompts) // 2
    return try_model(model, prompts[:midpoint]) + try_model(model, prompts[midpoint:])


def build_completion_column(
    prompt: Column,
    model: Model,
    tolerate_failures: bool = False,
    prompts_per_call: int = PROMPTS_PER_CALL,
) -> Column:
    """Return a struct of the model's ``reply`` and ``error`` per prompt. Null prompts are skipped.

    The expression is marked nondeterministic so that Spark never duplicates it into a filter. Every
    action still calls the model again, so materialize the result before reusing it.
    """
    invoke_model = try_model if tolerate_failures else call_model

    @F.arrow_udf("reply string, error string")
    def inference_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            prompts = batch.drop_null().to_pylist()
            model_results = (
                result
                for start in range(0, len(prompts), prompts_per_call)
                for result in invoke_model(
                    model, prompts[start : start + prompts_per_call]
                )
            )
            valid_mask = batch.is_valid().to_pylist()
            results = [
                next(model_results) if is_valid else InferenceResult(None)
                for is_valid in valid_mask
            ]
            yield pa.array(results, INFERENCE_RESULT_TYPE)

    return inference_udf.asNondeterministic()(prompt)


def run_inference(
    df: DataFrame,
    prompt: Column,
    model: Model,
    tolerate_failures: bool = False,
    prompts_per_call: int = PROMPTS_PER_CALL,
) -> DataFrame:
    """Run the model on each row's prompt and add ``reply`` and ``error`` columns.

    By default, a failed call fails the job. With ``tolerate_failures``, only prompts that fail
    individually get a null ``reply``, with the reason in ``error``.
    """
    completion = build_completion_column(
        prompt, model, tolerate_failures, prompts_per_call
    )
    return df.withColumn("_outcome", completion).select(*df.columns, "_outcome.*")
