"""Dry-run variants of the plans that post. They use the mock server and send no real requests.

A dry run's statuses and ids are fake, so its output folder must not be reused for a live run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeline.plans import bridges, delivery, entities, requests, streams
from gaugeline.sinks.rehearsal import DRY_RUN_SETTINGS


def ingest_and_deliver(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Ingest the requests and deliver them to the mock server."""
    return requests.ingest_and_deliver(spark, folder, out, settings=DRY_RUN_SETTINGS)


def deliver_by_bridge_settings(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Deliver all live requests, mocking every bridge's server."""
    return bridges.deliver_by_bridge_settings(
        spark, folder, out, settings=DRY_RUN_SETTINGS
    )


def register_entities(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Register the requests' entities on the mock server."""
    return requests.register_entities(spark, folder, out, settings=DRY_RUN_SETTINGS)


def register_batches(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Register every archived batch on the mock server."""
    return entities.register_batches(spark, folder, out, settings=DRY_RUN_SETTINGS)


def register_new_sensors(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Register the unmapped sensors on the mock server."""
    return entities.register_new_sensors(spark, folder, out, settings=DRY_RUN_SETTINGS)


def push_observations(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Post the archived readings to the mock server."""
    return delivery.push_observations(spark, folder, out, settings=DRY_RUN_SETTINGS)


def deliver_in_bulk(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Post the archived readings in bulk to the mock server."""
    return delivery.deliver_in_bulk(spark, folder, out, settings=DRY_RUN_SETTINGS)


def onboard_and_backfill(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Register and backfill the unmapped sensors on the mock server."""
    return delivery.onboard_and_backfill(spark, folder, out, settings=DRY_RUN_SETTINGS)


def resume_delivery(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Resume an interrupted delivery against the mock server."""
    return delivery.resume_delivery(spark, folder, out, settings=DRY_RUN_SETTINGS)


def retry_failed_deliveries(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Retry the failed posts against the mock server."""
    return delivery.retry_failed_deliveries(
        spark, folder, out, settings=DRY_RUN_SETTINGS
    )


def paced_live_delivery(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Drain the backlog with rate limiting against the mock server."""
    return delivery.paced_live_delivery(spark, folder, out, settings=DRY_RUN_SETTINGS)


def stream_ingest(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Run streaming ingestion of the available requests against the mock server."""
    return streams.stream_ingest(spark, folder, out, settings=DRY_RUN_SETTINGS)


def push_per_bridge(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Post the archived readings, mocking every bridge's server."""
    return bridges.push_per_bridge(spark, folder, out, settings=DRY_RUN_SETTINGS)


def deliver_per_bridge(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Deliver all requests and return their responses, mocking every bridge's server."""
    return bridges.deliver_per_bridge(spark, folder, out, settings=DRY_RUN_SETTINGS)


def retry_per_bridge(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Deliver all requests and retry failed posts, mocking every bridge's server."""
    return bridges.retry_per_bridge(spark, folder, out, settings=DRY_RUN_SETTINGS)


def commission_bridges(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Register each bridge's missing sensors, mocking every bridge's server."""
    return bridges.commission_bridges(spark, folder, out, settings=DRY_RUN_SETTINGS)


def stream_go_live(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Buffer the available readings and post them to the mock server once configured."""
    return bridges.stream_go_live(spark, folder, out, settings=DRY_RUN_SETTINGS)


def onboard_held_sensors(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Register the backlogged sensors and post their readings to the mock server."""
    return bridges.onboard_held_sensors(spark, folder, out, settings=DRY_RUN_SETTINGS)


def retry_released_readings(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Run the go-live stream once and retry failed posts against the mock server."""
    return bridges.retry_released_readings(
        spark, folder, out, settings=DRY_RUN_SETTINGS
    )


def repair_registrations(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Repair the incomplete registrations on the mock server."""
    return entities.repair_registrations(spark, folder, out, settings=DRY_RUN_SETTINGS)


def regather_observations(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Repost observations from outdated datastreams to the mock server."""
    return delivery.regather_observations(spark, folder, out, settings=DRY_RUN_SETTINGS)
