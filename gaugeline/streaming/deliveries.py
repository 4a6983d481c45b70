"""Streaming jobs that monitor delivery attempts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    sequence,
    try_divide,
)
from pyspark.sql.streaming import StreamingQuery

from gaugeline.functions.answers import is_success
from gaugeline.functions.readings import INPUT_ORDER, has_finite_value
from gaugeline.functions.times import floor_time
from gaugeline.operators.observations import resolve_datastreams
from gaugeline.sinks.output import JobOutput
from gaugeline.sinks.tables import (
    DAY_COLUMN,
    HOUR_COLUMN,
    ChangeLog,
    prune_to_matching_range,
    with_day_partition,
)
from gaugeline.skew.lookup import lookup
from gaugeline.streaming.first_seen import append_first_seen
from gaugeline.streaming.runner import (
    DataFrameProvider,
    MicroBatch,
    for_each_batch,
    for_each_batch_pair,
)
from gaugeline.workspace import stage


def overdue_table(out: JobOutput) -> ChangeLog:
    """Return the ``overdue`` table, partitioned by each reading's arrival date."""
    return out.changes("overdue", INPUT_ORDER, DAY_COLUMN)


def health_table(out: JobOutput) -> ChangeLog:
    """Return the ``health`` table, partitioned by window start date."""
    return out.changes("health", ["window_start"], DAY_COLUMN)


def stream_overdue_deliveries(
    readings: DataFrame,
    attempts: DataFrame,
    registry: DataFrameProvider,
    out: JobOutput,
    every: str | None = None,
    timeout: timedelta = timedelta(minutes=10),
) -> StreamingQuery:
    """Maintain ``overdue``: deliverable readings with no successful attempt by their ``deadline``.

    A reading stays in the table from its arrival until an on-time confirmation is seen, so either
    stream may run ahead. While the streams run, rows with a future deadline are only pending. Each
    micro-batch evaluates only the readings that it contains or has an attempt for.
    """
    overdue = overdue_table(out)
    attempt_log = out.log("attempts_by_arrival", DAY_COLUMN)
    arrivals = with_day_partition(
        readings.filter(has_finite_value()), "received_at"
    ).select(
        *INPUT_ORDER,
        "sensor_id",
        (col("received_at") + timeout).alias("deadline"),
        DAY_COLUMN,
    )
    # Write each attempt to every arrival-date partition for which it could be on time.
    sent_at = col("sent_at")
    arrival_days = sequence((sent_at - timeout).cast("date"), sent_at.cast("date"))
    attempts_by_day = attempts.select(
        *INPUT_ORDER,
        "response_id",
        "sent_at",
        is_success().alias("ok"),
        explode(arrival_days).alias(DAY_COLUMN),
    )

    def update_overdue(
        new_readings: DataFrame, new_attempts: DataFrame, batch: MicroBatch
    ) -> None:
        attempt_log.complete_run(new_attempts, ["response_id", DAY_COLUMN], batch.run)
        new_attempts = attempt_log.read_run(batch.run)
        pending = resolve_datastreams(new_readings, registry(), "semi").select(
            arrivals.columns
        )
        to_recheck = pending.limit(0)
        if batch.number:
            stored = overdue.read(
                overdue.log.periods(of=new_attempts), before=batch.number
            )
            to_recheck = stage(
                stored.join(new_attempts, INPUT_ORDER, "semi").select(arrivals.columns)
            )
        pending = stage(pending.union(to_recheck))
        logged_attempts = prune_to_matching_range(
            attempt_log.read(attempt_log.periods(of=pending)), pending, "batch_id"
        )
        unconfirmed = stage(
            _find_unconfirmed_readings(pending, logged_attempts, timeout)
        )
        confirmed = to_recheck.join(unconfirmed, INPUT_ORDER, "anti")
        overdue.complete_run(unconfirmed, batch.number, removed=confirmed)

    return for_each_batch_pair(
        arrivals, attempts_by_day, out, "overdue", update_overdue, every
    )


def _find_unconfirmed_readings(
    pending: DataFrame, attempts: DataFrame, timeout: timedelta
) -> DataFrame:
    deadlines = pending.select(*INPUT_ORDER, "deadline")
    on_time_stats = (
        lookup(
            attempts.drop(DAY_COLUMN), deadlines, INPUT_ORDER, ["response_id"], "inner"
        )
        .filter(col("sent_at").between(col("deadline") - timeout, col("deadline")))
        .distinct()
        .groupBy(*INPUT_ORDER)
        .agg(count("*").alias("failed_attempts"), bool_or("ok").alias("is_confirmed"))
    )
    unconfirmed = pending.join(on_time_stats, INPUT_ORDER, "left").filter(
        "is_confirmed IS NOT TRUE"
    )
    return unconfirmed.drop("is_confirmed").fillna(0, ["failed_attempts"])


def stream_delivery_health(
    attempts: DataFrame,
    out: JobOutput,
    every: str | None = None,
    window_duration: timedelta = timedelta(minutes=15),
) -> StreamingQuery:
    """Maintain ``health``: delivery failure and latency metrics per tumbling window."""
    health = health_table(out)
    attempt_log = out.log("attempts_seen", HOUR_COLUMN)
    status = col("status_code")
    additive_metrics = {
        "attempts": count("*"),
        "client_errors": count_if(status.between(400, 499)),
        "server_errors": count_if(status.between(500, 599)),
        "no_answer": count_if(status.isNull()),
        "timed_attempts": count("latency_ms"),
        "total_latency_ms": F.sum("latency_ms"),
    }
    derived_metrics = {
        "failure_rate": F.expr(
            "(client_errors + server_errors + no_answer) / attempts"
        ),
        "mean_latency_ms": try_divide("total_latency_ms", "timed_attempts"),
    }

    def update_health(batch_df: DataFrame, batch: MicroBatch) -> None:
        append_first_seen(attempt_log, batch_df, ["response_id"], "sent_at", batch.run)
        window_start = floor_time(col("sent_at"), window_duration).alias("window_start")
        attempts_by_window = attempt_log.read_run(batch.run).groupBy(window_start)
        batch_metrics = attempts_by_window.agg(
            *[expr.alias(name) for name, expr in additive_metrics.items()]
        )
        partials = with_day_partition(batch_metrics, "window_start")
        if batch.number:
            partials = stage(partials)
            stored = health.read(health.log.periods(of=partials), before=batch.number)
            partials = partials.union(
                stored.join(partials, "window_start", "semi").select(partials.columns)
            )
        partials_by_window = partials.groupBy("window_start", DAY_COLUMN)
        merged = partials_by_window.agg(
            *[F.sum(name).alias(name) for name in additive_metrics]
        )
        health.complete_run(merged.withColumns(derived_metrics), batch.number)

    projected = attempts.select("response_id", "sent_at", "status_code", "latency_ms")
    return for_each_batch(projected, out, "health", update_health, every)
