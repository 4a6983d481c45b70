"""Observation server health metrics, derived solely from the delivery attempt log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lag,
    lit,
    min_by,
    sha2,
    try_divide,
    when,
)

from gaugeline.functions.answers import is_success, is_server_error
from gaugeline.functions.readings import INPUT_ORDER
from gaugeline.functions.text import message_signature
from gaugeline.functions.times import floor_time
from gaugeline.skew.lookup import lookup
from gaugeline.skew.series import MergeableAggregate, OrderedSeries
from gaugeline.workspace import stage


def sensor_delivery_reliability(attempts: DataFrame) -> DataFrame:
    """Compute each sensor's success rate, delivery counts, longest failure run and mean latency."""
    with_outcome = attempts.withColumn("ok", is_success())
    distinct_attempts = with_outcome.select(
        "sensor_id", "response_id", "ok", "latency_ms"
    ).distinct()
    runs = OrderedSeries.of(distinct_attempts, ["sensor_id"], ["response_id"]).runs(
        ["ok"],
        {
            "length": MergeableAggregate.count(),
            "total_ms": MergeableAggregate.sum(col("latency_ms")),
            "timed": MergeableAggregate.count(isnotnull("latency_ms")),
        },
    )
    successes = when(col("ok"), col("length")).otherwise(0)
    attempt_stats = runs.rows.groupBy("sensor_id").agg(
        F.sum("length").alias("attempts"),
        (F.sum(successes) / F.sum("length")).alias("success_rate"),
        F.max(col("length") - successes).alias("longest_failure_run"),
        try_divide(F.sum("total_ms"), F.sum("timed")).alias("mean_latency_ms"),
    )
    reading_stats = (
        with_outcome.groupBy("sensor_id", *INPUT_ORDER)
        .agg(bool_or("ok").alias("ever"), min_by("ok", "response_id").alias("at_once"))
        .groupBy("sensor_id")
        .agg(
            count("*").alias("readings"),
            count_if("ever").alias("delivered"),
            count_if("at_once").alias("first_try"),
        )
    )
    return attempt_stats.join(reading_stats, "sensor_id").select(
        "sensor_id",
        "attempts",
        "success_rate",
        "readings",
        "delivered",
        "first_try",
        "longest_failure_run",
        "mean_latency_ms",
    )


def server_outages(
    attempts: DataFrame,
    slot_duration: timedelta = timedelta(minutes=10),
    max_gap: timedelta = timedelta(minutes=30),
    min_errors: int = 3,
) -> DataFrame:
    """Sessionize unhealthy time slots into outages.

    A slot is unhealthy if at least ``min_errors`` and at least half of its attempts failed with a
    server error. Unhealthy slots that start within ``max_gap`` of each other form one outage.
    """
    bucketed = attempts.select(
        "response_id",
        "sensor_id",
        floor_time(col("sent_at"), slot_duration).alias("slot"),
        is_server_error().alias("is_fault"),
    )
    unhealthy_slots = stage(
        bucketed.drop("sensor_id")
        .distinct()
        .groupBy("slot")
        .agg(count("*").alias("attempts"), count_if("is_fault").alias("faults"))
        .filter((col("faults") >= min_errors) & (2 * col("faults") >= col("attempts")))
    )
    is_same_outage = coalesce(col("slot") - col("previous") <= max_gap, lit(False))
    sessionized = (
        OrderedSeries.of(unhealthy_slots, [], ["slot"])
        .with_neighbours(lambda window: {"previous": lag("slot").over(window)})
        .with_running(
            started_at=MergeableAggregate.max(when(~is_same_outage, col("slot")))
        )
        .rows
    )
    outages = sessionized.groupBy("started_at").agg(
        (F.max("slot") + slot_duration).alias("ended_at"),
        count("*").alias("bad_slots"),
        F.sum("attempts").alias("attempts"),
        F.sum("faults").alias("faults"),
    )
    affected_sensors = (
        bucketed.filter("is_fault").select("slot", "sensor_id").distinct()
    )
    sensor_counts = (
        lookup(
            affected_sensors,
            sessionized.select("slot", "started_at"),
            ["slot"],
            ["sensor_id"],
            "inner",
        )
        .groupBy("started_at")
        .agg(count_distinct("sensor_id").alias("sensors"))
    )
    return outages.join(sensor_counts, "started_at")


def delivery_error_classes(attempts: DataFrame) -> DataFrame:
    """Group failed attempts by status code (0 for no response) and message signature.

    An outage repeats the same long error page many times, so the signature is computed once per
    distinct message and only the message digest is shuffled with the attempts.
    """
    message = coalesce("transport_error", "response_text", lit(""))
    failures = attempts.filter(~is_success()).withColumns(
        {"status": coalesce("status_code", lit(0)), "message": message}
    )
    digest = sha2("message", 256).alias("digest")
    signature = message_signature(col("message")).alias("signature")
    signatures = stage(failures.select("message").distinct().select(digest, signature))
    per_sensor = (
        failures.select("response_id", "status", digest, "sensor_id", "sent_at")
        .distinct()
        .groupBy("status", "digest", "sensor_id")
        .agg(
            count("*").alias("attempts"),
            F.min("sent_at").alias("first_seen"),
            F.max("sent_at").alias("last_seen"),
        )
    )
    return (
        lookup(per_sensor, signatures, ["digest"], ["status", "sensor_id"], "inner")
        .groupBy("status", "signature")
        .agg(
            F.sum("attempts").alias("attempts"),
            count_distinct("sensor_id").alias("sensors"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
