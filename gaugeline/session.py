"""Spark session defaults tuned for the jobs. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_OPTIONS = {
    "spark.ui.enabled": False,
    # Recording the call site of every column operation makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": False,
    # Delivery batches and micro-batches rerun the same plans, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": 2000,
    # Each application has a single user, so per-session class loaders are unnecessary.
    "spark.sql.artifact.isolation.enabled": False,
}


def build_session(
    name: str = "gaugeline",
    master: str | None = None,
    options: Mapping[str, object] | None = None,
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName(name).config(
        map={**_DEFAULT_OPTIONS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions, before AQE coalescing."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))
