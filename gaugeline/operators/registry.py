"""Seed, upsert and track the history of the sensor-to-datastream registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from gaugeline.functions.answers import is_valid_id, with_entity_ids
from gaugeline.functions.readings import INPUT_ORDER
from gaugeline.settings import DATASTREAM
from gaugeline.skew.lookup import lookup
from gaugeline.skew.ranking import last_rows
from gaugeline.skew.series import MergeableAggregate, OrderedSeries
from gaugeline.sources.datastream_map import explode_map_entries

_VERSION_ORDER = ["deployed_at", "config_id"]


def usable_mappings(registry: DataFrame) -> DataFrame:
    """Return the registry entries with a valid datastream id to post observations to."""
    return registry.select("sensor_id", "datastream_id").filter(
        is_valid_id("datastream_id")
    )


def datastream_assignments(responses: DataFrame) -> DataFrame:
    """Return the responses that assigned a valid datastream id to a sensor, regardless of status."""
    datastream_responses = with_entity_ids(responses.filter(col("kind") == DATASTREAM))
    return datastream_responses.filter(is_valid_id("entity_id")).select(
        col("local_key").alias("sensor_id"),
        col("entity_id").alias("datastream_id"),
        "response_id",
        "responded_at",
    )


def current_settings(connector_settings: DataFrame) -> DataFrame:
    """Return the latest version of each bridge's settings."""
    return last_rows(connector_settings, ["bridge_id"], _VERSION_ORDER)


def load_datastream_maps(connector_settings: DataFrame) -> DataFrame:
    """Explode each settings version's map into registry seed rows, flagging the current version."""
    latest_flags = current_settings(connector_settings).select(
        "config_id", lit(True).alias("is_newest")
    )
    return (
        connector_settings.join(latest_flags, "config_id", "left")
        .select("*", isnotnull("is_newest").alias("is_current"), explode_map_entries())
        .select("config_id", "sensor_id", "bridge_id", "datastream_id", "is_current")
    )


def mapping_changes(connector_settings: DataFrame) -> DataFrame:
    """Return the map entries added, removed or changed by each version of a bridge's settings."""
    version = struct(*_VERSION_ORDER)
    versions = OrderedSeries.of(
        connector_settings, ["bridge_id"], _VERSION_ORDER
    ).with_neighbours(
        lambda window: {"own": version, "successor": lead(version).over(window)}
    )
    # Emit each entry twice: as the new id in its own version and as the old id in the next version.
    stacked_entries = versions.rows.select(
        "bridge_id", "own", "successor", explode_map_entries()
    ).selectExpr(
        "bridge_id",
        "sensor_id",
        "stack(2, own, null, datastream_id, successor, datastream_id, null)"
        " AS (version, old_id, new_id)",
    )
    old_id, new_id = col("old_id"), col("new_id")
    change_type = when(old_id.isNull(), "added").when(new_id.isNull(), "removed")
    keys = ["config_id", "sensor_id", "bridge_id", "deployed_at"]
    return (
        stacked_entries.filter("version IS NOT NULL")
        .select("*", "version.*")
        .groupBy(*keys)
        .agg(F.max(old_id).alias("old_id"), F.max(new_id).alias("new_id"))
        .filter(~old_id.eqNullSafe(new_id))
        .select(
            *keys, change_type.otherwise("changed").alias("change_type"), old_id, new_id
        )
    )


def upsert_registry(registry: DataFrame, responses: DataFrame) -> DataFrame:
    """Upsert each sensor's latest valid assigned id. A later failure never clears an existing id."""
    latest_assignments = (
        datastream_assignments(responses)
        .groupBy("sensor_id")
        .agg(max_by("datastream_id", "response_id").alias("learned_id"))
    )
    existing_mappings = registry.select(
        "sensor_id",
        col("datastream_id").alias("previous_id"),
        lit(True).alias("is_stored"),
    )
    datastream_id = coalesce("learned_id", "previous_id")
    action = (
        when(col("is_stored").isNull(), "inserted")
        .when(datastream_id.eqNullSafe(col("previous_id")), "unchanged")
        .otherwise("updated")
    )
    return existing_mappings.join(latest_assignments, "sensor_id", "full").select(
        "sensor_id",
        datastream_id.alias("datastream_id"),
        "previous_id",
        action.alias("action"),
    )


def registry_history(registry: DataFrame, responses: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each sensor's datastream ids and their validity periods."""
    # The stored id has a null response_id, so it sorts before all ids assigned by responses.
    assignments = usable_mappings(registry).unionByName(
        datastream_assignments(responses).distinct(), allowMissingColumns=True
    )
    versions = (
        OrderedSeries.of(assignments, ["sensor_id"], ["response_id"])
        .runs(
            ["datastream_id"],
            {"first": MergeableAggregate.min(struct("response_id", "responded_at"))},
        )
        .settled()
        .numbered("version_no")
        .with_neighbours(
            lambda window: {"valid_to": lead("first.responded_at").over(window)}
        )
    )
    return versions.rows.select(
        "sensor_id",
        "version_no",
        "datastream_id",
        col("first.responded_at").alias("valid_from"),
        "valid_to",
        isnull("next_start").alias("is_current"),
    )


def with_datastreams_at_arrival(
    readings: DataFrame, registry: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Add the ``datastream_id`` of each reading's sensor as of the reading's arrival time.

    Uses the latest id in ``assignments`` strictly before ``received_at``, falling back to the id
    stored in the registry, or null if there is neither.
    """
    assignment_events = (
        assignments.join(readings.select("sensor_id").distinct(), "sensor_id", "semi")
        .groupBy("sensor_id", col("responded_at").alias("received_at"))
        .agg(F.max(struct("response_id", "datastream_id")).alias("learned"))
    )
    events = readings.unionByName(
        assignment_events, allowMissingColumns=True
    ).withColumn("is_answer", isnull("batch_id"))
    series = OrderedSeries.of(
        events, ["sensor_id"], ["received_at", "is_answer", *INPUT_ORDER]
    )
    arrivals = series.with_running(
        latest=MergeableAggregate.max(col("learned"))
    ).rows.filter("NOT is_answer")
    with_stored_ids = lookup(
        arrivals, usable_mappings(registry), ["sensor_id"], INPUT_ORDER
    )
    datastream_id = coalesce("latest.datastream_id", "datastream_id")
    return with_stored_ids.select(
        *readings.columns, datastream_id.alias("datastream_id")
    )
