"""Execution helpers for jobs over long texts: small batch sizes and per-worker model caching."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from gaugeline.workspace import stage_result

Made = TypeVar("Made")

# Spark's default batch sizes suit short rows. With full documents they buffer tens of MB per batch.
TEXT_SPARK_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4000k",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


def materialise(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Eagerly compute the result of ``build`` with small batch sizes and return a scan of it."""
    return stage_result(spark, build, TEXT_SPARK_CONF)


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Made]
) -> Callable[[], Made]:
    """Return a getter for tasks that calls ``factory`` once per worker process and caches the result."""
    # A worker deserialises a broadcast once, and releases it when a task no longer needs it.
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> Made:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create
