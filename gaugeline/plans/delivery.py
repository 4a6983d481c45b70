"""Plans that post archived readings and report on delivery outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeline.jobs import delivery, repairs
from gaugeline.operators import delivery_reports, server_health
from gaugeline.settings import Settings
from gaugeline.sinks import rehearsal
from gaugeline.sinks.output import JobOutput
from gaugeline.sinks.pacing import RateLimitConfig
from gaugeline.sinks.transport import Transport
from gaugeline.sources.tables import Tables


def push_observations(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    settings: Settings = Settings(),
    transport: Transport | None = None,
) -> DataFrame:
    """Post all readings, in order per sensor, and log exactly one outcome for each."""
    tables = Tables(spark, folder)
    transport = transport or rehearsal.select_transport(settings)
    log = delivery.push_observations(
        tables.readings, tables.registry, JobOutput.at(spark, out), settings, transport
    )
    return log.drop("message", "endpoint")


def deliver_in_bulk(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    settings: Settings = Settings(),
    transport: Transport | None = None,
) -> DataFrame:
    """Bulk load the archive at 50 observations per request, and return each reading's outcome."""
    tables = Tables(spark, folder)
    transport = transport or rehearsal.select_transport(settings)
    return delivery.deliver_in_bulk(
        tables.readings, tables.registry, JobOutput.at(spark, out), settings, transport
    )


def onboard_and_backfill(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    settings: Settings = Settings(),
    transport: Transport | None = None,
) -> DataFrame:
    """Register the unmapped sensors and backfill their pending readings."""
    tables = Tables(spark, folder)
    transport = transport or rehearsal.select_transport(settings)
    return delivery.onboard_and_backfill(
        tables.readings, tables.registry, JobOutput.at(spark, out), settings, transport
    )


def resume_delivery(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    settings: Settings = Settings(),
    transport: Transport | None = None,
) -> DataFrame:
    """Resume an interrupted delivery by posting the readings that are missing from its log."""
    tables = Tables(spark, folder)
    return delivery.resume_delivery(
        tables.readings,
        tables.registry,
        tables.observation_responses,
        JobOutput.at(spark, out),
        settings,
        transport or rehearsal.select_transport(settings),
    )


def retry_failed_deliveries(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    settings: Settings = Settings(),
    transport: Transport | None = None,
    first_pause_s: float = 0.0,
) -> DataFrame:
    """Retry transient server failures up to five times, and dead-letter the remaining failures."""
    tables = Tables(spark, folder)
    return delivery.retry_failed_deliveries(
        tables.readings,
        tables.registry,
        tables.observation_responses,
        JobOutput.at(spark, out),
        settings,
        transport or rehearsal.select_transport(settings, rehearsal.recovering_server),
        first_pause_s=first_pause_s,
    )


def paced_live_delivery(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    settings: Settings = Settings(),
    transport: Transport | None = None,
    pacing: RateLimitConfig | None = None,
) -> DataFrame:
    """Drain a backlog within a rate limit, backing off on overload and pausing during outages."""
    if pacing is None and not rehearsal.is_dry_run(settings):
        raise ValueError("A paced delivery to a real server needs its rate limit")
    tables = Tables(spark, folder)
    return delivery.deliver_rate_limited(
        tables.readings,
        tables.registry,
        JobOutput.at(spark, out),
        settings,
        transport or rehearsal.select_transport(settings, rehearsal.busy_server),
        pacing or rehearsal.DRY_RUN_RATE_LIMIT,
    )


def regather_observations(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    settings: Settings = Settings(),
    transport: Transport | None = None,
) -> DataFrame:
    """Repost observations that exist only in outdated datastreams to their sensor's current one."""
    tables = Tables(spark, folder)
    return repairs.repost_to_current_datastreams(
        tables.readings,
        tables.registry,
        tables.entity_responses,
        tables.observation_responses,
        JobOutput.at(spark, out),
        settings,
        transport or rehearsal.select_transport(settings),
    )


def delivery_log(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the current delivery outcome of every archived reading."""
    return JobOutput.at(spark, out).publish(
        "delivery_log", _load_delivery_log(Tables(spark, folder))
    )


def delivery_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the sent, successful and unsent readings per archived batch."""
    return delivery_reports.delivery_summary(_load_delivery_log(Tables(spark, folder)))


def delivery_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the archive with the attempt log to find lost, duplicate or unexpected posts."""
    tables = Tables(spark, folder)
    return delivery_reports.delivery_reconciliation(
        tables.readings, tables.registry, tables.observation_responses
    )


def sensor_delivery_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how reliably each sensor's observations reach the server."""
    return server_health.sensor_delivery_reliability(
        Tables(spark, folder).observation_responses
    )


def server_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Detect server outages and count the affected posts and sensors."""
    return server_health.server_outages(Tables(spark, folder).observation_responses)


def delivery_error_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify failed posts by status and message to rank their causes."""
    return server_health.delivery_error_classes(
        Tables(spark, folder).observation_responses
    )


def _load_delivery_log(tables: Tables) -> DataFrame:
    return delivery_reports.delivery_log(
        tables.readings, tables.registry, tables.observation_responses
    )
