"""Utilities for broadcasting bounded state to Python workers and aggregating bounded partition summaries."""

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerscore.sources.scratch import materialize

Batches = Iterator[pa.RecordBatch]


class WorkerSingleton:
    """An object lazily built from broadcast data once per Python worker and reused across tasks.

    The instance is cached in the worker's copy of the broadcast variable, so Spark releases both
    together. A new worker rebuilds it.
    """

    def __init__(self, spark: SparkSession, factory: Callable, *data):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"data": data})

    def get(self):
        """Return this worker's instance, building it on first access."""
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["data"])
        return state["built"]


def merge_summaries(
    summaries: DataFrame, merge_fn: Callable[[Batches], Batches], fan_in: int = 64
) -> pa.Table:
    """Tree-reduce bounded per-partition summaries into a single summary without a shuffle.

    `merge_fn` combines the rows of any number of summaries into one summary. Each task merges about
    `fan_in` summaries.
    """
    while True:
        summaries = materialize(summaries)
        num_partitions = max(1, math.ceil(len(summaries.inputFiles()) / fan_in))
        summaries = summaries.coalesce(num_partitions).mapInArrow(
            merge_fn, summaries.schema
        )
        if num_partitions == 1:
            return summaries.toArrow()
