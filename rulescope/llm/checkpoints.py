"""Checkpointing to shared storage between the steps of a long job, freeing local disk space."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from rulescope.storage.scratch import materialize


def checkpoint_with_metrics(
    df: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint ``df``, computing its row ``count`` and any named metrics in the same pass.

    The step's shuffle dependencies are cleaned up immediately. Spark would otherwise keep the
    shuffle files, which can be larger than the corpus, until a later garbage collection.
    """
    observation = Observation()
    exprs = [
        metric.alias(name)
        for name, metric in {"count": F.count("*"), **metrics}.items()
    ]
    observed_df = df.observe(observation, *exprs)
    checkpointed_df = materialize(observed_df)
    metric_values = observation.get
    observed_df._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    return checkpointed_df, metric_values
