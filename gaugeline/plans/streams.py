"""Streaming plans that process files added since the last run and return the cumulative result.

Set ``every`` to a trigger interval, such as ``"1 minute"``, to keep a plan running instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeline.settings import Settings
from gaugeline.sinks import rehearsal
from gaugeline.sinks.output import JobOutput
from gaugeline.sinks.tables import DAY_COLUMN, HOUR_COLUMN
from gaugeline.sinks.transport import Transport
from gaugeline.sources.tables import Tables
from gaugeline.streaming import alerts, deliveries, readings, requests
from gaugeline.streaming.runner import await_all


def stream_preview(
    spark: SparkSession, folder: str, out: str | None = None, every: str | None = None
) -> DataFrame:
    """Validate incoming requests and append their observations to a table."""
    tables = Tables(spark, folder)
    output = JobOutput.at(spark, out)
    requests.stream_preview(
        tables.stream("envelopes"), output, every
    ).awaitTermination()
    return output.log("observations").read()


def stream_land_readings(
    spark: SparkSession, folder: str, out: str | None = None, every: str | None = None
) -> DataFrame:
    """Convert incoming requests to files of typed readings for downstream streaming queries."""
    tables = Tables(spark, folder)
    output = JobOutput.at(spark, out)
    await_all(requests.stream_land_readings(tables.stream("envelopes"), output, every))
    return Tables(spark, output.folder).readings


def stream_ingest(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    every: str | None = None,
    settings: Settings = Settings(),
    transport: Transport | None = None,
) -> DataFrame:
    """Deliver each incoming request using the mappings known as of its arrival time."""
    tables = Tables(spark, folder)
    output = JobOutput.at(spark, out)
    requests.stream_ingest(
        tables.stream("envelopes"),
        lambda: tables.registry,
        tables.stream("entity_responses", eager=True),
        output,
        settings,
        transport or rehearsal.select_transport(settings),
        every,
    ).awaitTermination()
    return output.log(requests.delivery_log_name(settings)).read()


def stream_discover_sensors(
    spark: SparkSession, folder: str, out: str | None = None, every: str | None = None
) -> DataFrame:
    """Queue unknown sensors from incoming requests for registration, once per sensor."""
    tables = Tables(spark, folder)
    output = JobOutput.at(spark, out)
    requests.stream_discover_sensors(
        tables.stream("envelopes"), lambda: tables.registry, output, every
    ).awaitTermination()
    return output.snapshot("registration_queue").read()


def stream_bridge_sessions(
    spark: SparkSession, folder: str, out: str | None = None, every: str | None = None
) -> DataFrame:
    """Sessionize each bridge's requests into periods of continuous activity."""
    tables = Tables(spark, folder)
    output = JobOutput.at(spark, out)
    requests.stream_bridge_sessions(
        tables.stream("envelopes"), output, every
    ).awaitTermination()
    return requests.sessions_table(output).read().drop(DAY_COLUMN)


def stream_drop_repeats(
    spark: SparkSession, folder: str, out: str | None = None, every: str | None = None
) -> DataFrame:
    """Deduplicate resubmitted measurements while keeping corrections."""
    tables = Tables(spark, folder)
    output = JobOutput.at(spark, out)
    readings.stream_drop_repeats(
        tables.stream("readings"), output, every
    ).awaitTermination()
    return output.log("measurements").read().drop(HOUR_COLUMN)


def stream_window_stats(
    spark: SparkSession, folder: str, out: str | None = None, every: str | None = None
) -> DataFrame:
    """Maintain three-hour sliding window statistics per asset and property."""
    tables = Tables(spark, folder)
    output = JobOutput.at(spark, out)
    readings.stream_window_stats(
        tables.stream("readings"), output, every
    ).awaitTermination()
    return readings.read_current_windows(output)


def stream_sensor_state(
    spark: SparkSession, folder: str, out: str | None = None, every: str | None = None
) -> DataFrame:
    """Track each sensor's latest value and whether it has stopped reporting."""
    tables = Tables(spark, folder)
    output = JobOutput.at(spark, out)
    readings.stream_sensor_state(
        tables.stream("readings"), output, every
    ).awaitTermination()
    return output.snapshot("sensor_state").read()


def stream_late_readings(
    spark: SparkSession, folder: str, out: str | None = None, every: str | None = None
) -> DataFrame:
    """Report readings over an hour older than their sensor's latest, without dropping any."""
    tables = Tables(spark, folder)
    output = JobOutput.at(spark, out)
    readings.stream_late_readings(
        tables.stream("readings"), output, every
    ).awaitTermination()
    return output.log("late_readings").read()


def stream_range_alerts(
    spark: SparkSession, folder: str, out: str | None = None, every: str | None = None
) -> DataFrame:
    """Alert on out-of-range values, at most once every six hours per sensor."""
    tables = Tables(spark, folder)
    output = JobOutput.at(spark, out)
    alerts.stream_range_alerts(
        tables.stream("readings"), tables.unit_rules, output, every
    ).awaitTermination()
    return alerts.alerts_table(output).read()


def stream_overdue_deliveries(
    spark: SparkSession, folder: str, out: str | None = None, every: str | None = None
) -> DataFrame:
    """Match readings to server responses and keep those not acknowledged within ten minutes."""
    tables = Tables(spark, folder)
    output = JobOutput.at(spark, out)
    deliveries.stream_overdue_deliveries(
        tables.stream("readings"),
        tables.stream("observation_responses"),
        lambda: tables.registry,
        output,
        every,
    ).awaitTermination()
    return deliveries.overdue_table(output).read().drop(DAY_COLUMN)


def stream_delivery_health(
    spark: SparkSession, folder: str, out: str | None = None, every: str | None = None
) -> DataFrame:
    """Track delivery failure rate and latency in 15-minute windows."""
    tables = Tables(spark, folder)
    output = JobOutput.at(spark, out)
    attempts = tables.stream("observation_responses")
    deliveries.stream_delivery_health(attempts, output, every).awaitTermination()
    windows = deliveries.health_table(output).read()
    return windows.drop(DAY_COLUMN, "timed_attempts", "total_latency_ms")
