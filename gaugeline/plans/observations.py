"""Plans that convert typed readings to observations without sending them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gaugeline.functions.readings import INPUT_ORDER
from gaugeline.jobs import screening, store
from gaugeline.operators import observations, validation
from gaugeline.settings import Settings
from gaugeline.sinks import rehearsal
from gaugeline.sinks.output import JobOutput
from gaugeline.sources.tables import Tables


def apply_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Return the archived readings for consumers, with defaults for null quality and asset."""
    return validation.apply_defaults(Tables(spark, folder).readings)


def preview_observations(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Publish the readings as observation files partitioned by day, for use without a server."""
    return screening.publish_observations(
        Tables(spark, folder).readings, JobOutput.at(spark, out)
    )


def observation_requests(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    settings: Settings = rehearsal.DRY_RUN_SETTINGS,
) -> DataFrame:
    """Write the URL and body that would be posted for each deliverable reading to an outbox."""
    tables = Tables(spark, folder)
    deliverable = observations.deliverable_readings(tables.readings, tables.registry)
    requests = observations.live_observations(deliverable, settings)
    return JobOutput.at(spark, out).publish("outbox", requests)


def resolve_datastreams(spark: SparkSession, folder: str) -> DataFrame:
    """Return the readings of mapped sensors, each with its datastream id."""
    tables = Tables(spark, folder)
    return observations.resolve_datastreams(tables.readings, tables.registry)


def unmapped_readings(spark: SparkSession, folder: str) -> DataFrame:
    """List the readings that a delivery would skip because their sensor has no datastream."""
    tables = Tables(spark, folder)
    return observations.unmapped_readings(tables.readings, tables.registry).select(
        *INPUT_ORDER,
        "sensor_id",
        lit(False).alias("ok"),
        lit(observations.UNMAPPED_MESSAGE).alias("message"),
    )


def bulk_observation_requests(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write each datastream's observations as JSON for bulk loading, 50 per document."""
    tables = Tables(spark, folder)
    deliverable = observations.deliverable_readings(tables.readings, tables.registry)
    documents = JobOutput.at(spark, out).documents("bulk_requests")
    return documents.replace(observations.bulk_requests(deliverable))


def merge_observation_store(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Upsert new requests into the observation store: apply corrections and ignore duplicates."""
    tables = Tables(spark, folder)
    merged = store.merge_observation_store(
        tables.readings, tables.envelopes, JobOutput.at(spark, out)
    )
    return merged.drop("pos")
