"""Plans that post to the server configured for each bridge. They need no ``base_url``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import transform

from gaugeline.jobs import bridges
from gaugeline.settings import Settings
from gaugeline.sinks import rehearsal
from gaugeline.sinks.output import JobOutput
from gaugeline.sinks.transport import Transport
from gaugeline.sources.tables import Tables
from gaugeline.streaming import follow_ups, go_live
from gaugeline.streaming.runner import await_all
from gaugeline.streaming.slow_lane import stream_slow_lane


def commission_bridges(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    settings: Settings = Settings(),
    transport: Transport | None = None,
) -> DataFrame:
    """Register each bridge's missing sensors on its own server, and write the map to deploy."""
    tables = Tables(spark, folder)
    transport = transport or rehearsal.select_transport(settings)
    return bridges.register_bridge_sensors(
        tables.readings,
        tables.connector_settings,
        JobOutput.at(spark, out),
        settings,
        transport,
    )


def push_per_bridge(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    settings: Settings = Settings(),
    transport: Transport | None = None,
) -> DataFrame:
    """Post each bridge's archived readings to its own server, using its latest datastream map."""
    tables = Tables(spark, folder)
    transport = transport or rehearsal.select_transport(settings)
    outcomes = bridges.push_per_bridge(
        tables.readings,
        tables.connector_settings,
        JobOutput.at(spark, out),
        settings,
        transport,
    )
    return outcomes.drop("body", "message")


def deliver_per_bridge(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    settings: Settings = Settings(),
    transport: Transport | None = None,
) -> DataFrame:
    """Deliver each request using its bridge's settings, and return a live or preview response."""
    responses = _deliver(spark, folder, out, settings, transport).answers
    results = transform("results", lambda result: result.dropFields("body"))
    return responses.drop("succeeded", "unmapped").withColumn("results", results)


def deliver_by_bridge_settings(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    settings: Settings = Settings(),
    transport: Transport | None = None,
) -> DataFrame:
    """Deliver like ``deliver_per_bridge``, but return per-reading outcomes for live requests."""
    outcomes = _deliver(spark, folder, out, settings, transport).outcomes
    return outcomes.drop("body", "message", "endpoint")


def retry_per_bridge(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    settings: Settings = Settings(),
    transport: Transport | None = None,
    first_pause_s: float = 0.0,
) -> DataFrame:
    """Complete the delivery to each bridge's server, and retry failed posts up to five times."""
    tables = Tables(spark, folder)
    return bridges.retry_per_bridge(
        tables.envelopes,
        tables.connector_settings,
        JobOutput.at(spark, out),
        settings,
        transport or rehearsal.select_transport(settings, rehearsal.recovering_server),
        first_pause_s=first_pause_s,
    )


def stream_go_live(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    every: str | None = None,
    settings: Settings = Settings(),
    transport: Transport | None = None,
) -> DataFrame:
    """Buffer incoming readings that lack a server or mapping, and post them once configured."""
    tables = Tables(spark, folder)
    output = JobOutput.at(spark, out)
    sources = tables.stream("envelopes"), tables.stream(
        "connector_settings", eager=True
    )
    stream_args = (
        output,
        settings,
        transport or rehearsal.select_transport(settings),
        every,
    )
    go_live_query = go_live.stream_go_live(*sources, *stream_args)
    if every is None:
        go_live_query.awaitTermination()
    await_all([go_live_query, stream_slow_lane(*stream_args)])
    return go_live.read_current_outcomes(output).drop("endpoint", "ok")


def onboard_held_sensors(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    settings: Settings = Settings(),
    transport: Transport | None = None,
) -> DataFrame:
    """Run the go-live stream once, register the backlogged sensors and post their readings."""
    tables = Tables(spark, folder)
    output = JobOutput.at(spark, out)
    options = {
        "settings": settings,
        "transport": transport or rehearsal.select_transport(settings),
    }
    stream_go_live(spark, folder, output.folder, **options)
    follow_ups.register_backlog_sensors(tables.connector_settings, output, **options)
    return stream_go_live(spark, folder, output.folder, **options)


def retry_released_readings(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    settings: Settings = Settings(),
    transport: Transport | None = None,
    first_pause_s: float = 0.0,
) -> DataFrame:
    """Run the go-live stream once, and retry each failed post up to five times."""
    tables = Tables(spark, folder)
    output = JobOutput.at(spark, out)
    transport = transport or rehearsal.select_transport(
        settings, rehearsal.recovering_server
    )
    stream_go_live(spark, folder, output.folder, settings=settings, transport=transport)
    return follow_ups.retry_releases(
        tables.envelopes, output, settings, transport, first_pause_s=first_pause_s
    )


def _deliver(
    spark: SparkSession,
    folder: str,
    out: str | None,
    settings: Settings,
    transport: Transport | None,
) -> bridges.DeliveryResult:
    tables = Tables(spark, folder)
    transport = transport or rehearsal.select_transport(settings)
    return bridges.deliver_per_bridge(
        tables.envelopes,
        tables.connector_settings,
        JobOutput.at(spark, out),
        settings,
        transport,
    )
