"""Plans that maintain and audit the mapping from sensors to datastreams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeline.operators import registry, registry_audits
from gaugeline.sinks.output import JobOutput
from gaugeline.sources.tables import Tables


def load_datastream_maps(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the JSON map in every version of the bridge settings into registry rows."""
    return registry.load_datastream_maps(Tables(spark, folder).connector_settings)


def mapping_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Diff the datastream map of each settings version against the previous version."""
    return registry.mapping_changes(Tables(spark, folder).connector_settings)


def upsert_registry(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Upsert the datastream ids from logged registrations into the registry and write it."""
    tables = Tables(spark, folder)
    merged = registry.upsert_registry(tables.registry, tables.entity_responses)
    return JobOutput.at(spark, out).publish("registry", merged)


def registry_history(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write each sensor's mapping history, to trace observations split across datastreams."""
    tables = Tables(spark, folder)
    history = registry.registry_history(tables.registry, tables.entity_responses)
    return JobOutput.at(spark, out).publish("registry_history", history)


def registry_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find registry entries that are blank, unused, shared or receiving mixed quantities."""
    tables = Tables(spark, folder)
    return registry_audits.registry_audit(tables.registry, tables.readings)


def bridge_map_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit each bridge's current map for missing sensors, stale entries and registry conflicts."""
    tables = Tables(spark, folder)
    return registry_audits.bridge_map_audit(
        tables.connector_settings, tables.registry, tables.readings
    )


def unmapped_sensor_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the backlog of each unmapped sensor and suggest the likely intended id."""
    tables = Tables(spark, folder)
    return registry_audits.unmapped_sensor_backlog(tables.readings, tables.registry)


def sensor_metadata_history(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write the name, property, unit and asset changes that make a sensor's entities stale."""
    history = registry_audits.sensor_metadata_history(Tables(spark, folder).readings)
    return JobOutput.at(spark, out).publish("sensor_history", history)


def misattached_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the sensors that per-batch registration would attach to the wrong asset."""
    return registry_audits.misattached_sensors(Tables(spark, folder).readings)


def sensor_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Group sensor ids that belong to the same measuring point, based on shared datastreams."""
    tables = Tables(spark, folder)
    return registry_audits.sensor_lineage(
        tables.registry, tables.connector_settings, tables.entity_responses
    )
