"""Skew-aware fact-to-dimension joins that avoid sending a heavy key to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    lit,
    pmod,
    sequence,
    size,
)

from gaugeline.skew.heavy_keys import SPLIT_POINTS_COLUMN, find_heavy_keys


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Equi-join ``facts`` to ``dimension``, as ``left``, ``inner``, ``semi`` or ``anti``.

    A dimension within the session's broadcast threshold is broadcast. Otherwise the facts of heavy
    keys are salted by a hash of ``spread_by``, the columns that distinguish facts within a key, and
    only the dimension rows of those keys are replicated. Unlike a random salt, a hash sends a row
    to the same partition when a task is retried.
    """
    on = list(on)
    if fits_broadcast(dimension):
        return facts.join(broadcast(dimension), on, how)
    heavy_keys = find_heavy_keys(facts, on, spread_by)
    if heavy_keys is None:
        return facts.join(dimension, on, how)

    def with_salt_count(rows: DataFrame) -> DataFrame:
        return heavy_keys.attach(rows, "_salt", size(SPLIT_POINTS_COLUMN) + 1)

    salt_count = coalesce("_salt", lit(1))
    salted = with_salt_count(facts).withColumn(
        "_salt", pmod(F.hash(*spread_by), salt_count)
    )
    replicated = with_salt_count(dimension).withColumn(
        "_salt", explode(sequence(lit(0), salt_count - 1))
    )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    size_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size_bytes)) <= threshold
