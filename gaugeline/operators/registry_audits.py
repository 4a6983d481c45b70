"""Audits that find inconsistencies between the readings, the registry and registered entities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    min_by,
    trim,
    when,
)

from gaugeline.functions.answers import is_success, is_valid_id
from gaugeline.functions.readings import INPUT_ORDER, measurement_time_utc, thing_name
from gaugeline.functions.text import ascii_lower
from gaugeline.operators.observations import unmapped_readings
from gaugeline.operators.registry import (
    datastream_assignments,
    current_settings,
    usable_mappings,
)
from gaugeline.skew.components import find_connected_components
from gaugeline.skew.lookup import lookup
from gaugeline.skew.series import MergeableAggregate, OrderedSeries
from gaugeline.sources.datastream_map import explode_map_entries
from gaugeline.workspace import stage


def unmapped_sensor_backlog(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Summarize unmapped sensors, suggesting any mapped id that differs only in case or padding."""
    normalized_id = ascii_lower(trim("sensor_id")).alias("loose_id")
    backlog = (
        unmapped_readings(readings, registry)
        .groupBy("sensor_id")
        .agg(
            normalized_id,
            count("*").alias("readings"),
            count_distinct("batch_id").alias("batches"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    suggestions = (
        usable_mappings(registry)
        .groupBy(normalized_id)
        .agg(F.min("sensor_id").alias("suggested_id"))
    )
    blank_ids = registry.filter(~is_valid_id("datastream_id")).withColumn(
        "cause", lit("blank_id")
    )
    return (
        lookup(backlog, suggestions, ["loose_id"], ["sensor_id"])
        .join(blank_ids, "sensor_id", "left")
        .select(
            "sensor_id",
            coalesce("cause", lit("not_registered")).alias("cause"),
            "readings",
            "batches",
            "first_received_at",
            "last_received_at",
            "suggested_id",
        )
    )


def registry_audit(registry: DataFrame, readings: DataFrame) -> DataFrame:
    """Return one row per registry entry and ``finding``, quantified by ``amount``.

    The amount counts undeliverable readings for ``blank_id``, other sensors for ``shared_id`` and
    distinct (property, unit) pairs for ``mixed_series``. It is 0 for ``never_seen``.
    """
    usage = (
        readings.groupBy("sensor_id", "observed_property", "unit")
        .count()
        .groupBy("sensor_id")
        .agg(F.sum("count").alias("readings"), count("*").alias("series"))
    )
    id_counts = (
        usable_mappings(registry)
        .groupBy("datastream_id")
        .agg(count("*").alias("sharers"))
    )
    entries = lookup(
        registry, id_counts.filter("sharers > 1"), ["datastream_id"], ["sensor_id"]
    )
    amounts = {
        "blank_id": when(~is_valid_id("datastream_id"), coalesce("readings", lit(0))),
        "never_seen": when(col("readings").isNull(), 0),
        "shared_id": col("sharers") - 1,
        "mixed_series": when(col("series") > 1, col("series")),
    }
    return (
        entries.join(usage, "sensor_id", "left")
        .withColumns(amounts)
        .unpivot(["sensor_id", "datastream_id"], list(amounts), "finding", "amount")
        .filter("amount IS NOT NULL")
        .select("sensor_id", "finding", "datastream_id", "amount")
    )


def bridge_map_audit(
    connector_settings: DataFrame, registry: DataFrame, readings: DataFrame
) -> DataFrame:
    """Compare each bridge's current datastream map with its readings and the registry.

    The ``finding`` is ``missing`` for a sensor that has readings but no valid map entry,
    ``unused`` for an entry without readings, and otherwise ``conflicting`` if the registry has a
    different id.
    """
    join_keys = ["bridge_id", "sensor_id"]
    configured = (
        current_settings(connector_settings)
        .select("bridge_id", explode_map_entries())
        .filter(is_valid_id("datastream_id"))
        .withColumnRenamed("datastream_id", "configured_id")
    )
    reading_counts = readings.groupBy(*join_keys).agg(count("*").alias("readings"))
    registered = usable_mappings(registry).withColumnRenamed(
        "datastream_id", "registry_id"
    )
    finding = (
        when(isnull("configured_id"), "missing")
        .when(isnull("readings"), "unused")
        .when(col("configured_id") != col("registry_id"), "conflicting")
    )
    return (
        lookup(
            stage(configured.join(reading_counts, join_keys, "full")),
            registered,
            ["sensor_id"],
            ["bridge_id"],
        )
        .select(
            *join_keys,
            finding.alias("finding"),
            "configured_id",
            "registry_id",
            "readings",
        )
        .filter("finding IS NOT NULL")
        .fillna(0, ["readings"])
    )


def sensor_metadata_history(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each sensor's name, property, unit and asset."""
    metadata_cols = ["sensor_name", "observed_property", "unit", "thing_name"]
    timestamped = readings.withColumns(
        {"instant": measurement_time_utc(), "thing_name": thing_name()}
    )
    series = OrderedSeries.of(
        timestamped, ["sensor_id"], ["instant", *INPUT_ORDER], row_id=INPUT_ORDER
    )
    versions = (
        series.runs(metadata_cols, {"readings": MergeableAggregate.count()})
        .settled()
        .numbered("version_no")
    )
    return versions.rows.select(
        "sensor_id",
        "version_no",
        *metadata_cols,
        col("instant").alias("valid_from"),
        col("next_start").alias("valid_to"),
        "readings",
    )


def misattached_sensors(readings: DataFrame) -> DataFrame:
    """Find sensors whose asset differs from the Thing assigned by their batch's first reading."""
    reading_things = readings.select(
        *INPUT_ORDER, "sensor_id", thing_name().alias("own_thing")
    )
    mixed_batches = (
        reading_things.groupBy("batch_id")
        .agg(
            min_by("own_thing", "pos").alias("batch_thing"),
            (F.min("own_thing") != F.max("own_thing")).alias("is_mixed"),
        )
        .filter("is_mixed")
    )
    return (
        lookup(reading_things, mixed_batches, ["batch_id"], ["pos"], "inner")
        .filter("own_thing <> batch_thing")
        .groupBy("sensor_id", "own_thing", "batch_thing")
        .agg(
            count("*").alias("readings"),
            count_distinct("batch_id").alias("batches"),
            F.min("batch_id").alias("first_batch_id"),
        )
    )


def sensor_lineage(
    registry: DataFrame, connector_settings: DataFrame, responses: DataFrame
) -> DataFrame:
    """Group sensors transitively linked by shared datastream ids under their minimum sensor id."""
    mappings = stage(
        usable_mappings(registry)
        .unionByName(usable_mappings(connector_settings.select(explode_map_entries())))
        .unionByName(
            usable_mappings(datastream_assignments(responses.filter(is_success())))
        )
        .distinct()
    )
    # Link each sensor to its datastream's minimum sensor id to avoid generating all pairs.
    anchors = mappings.groupBy("datastream_id").agg(F.min("sensor_id").alias("anchor"))
    edges = stage(lookup(mappings, anchors, ["datastream_id"], ["sensor_id"], "inner"))
    components = find_connected_components(edges.select("sensor_id", "anchor")).toDF(
        "sensor_id", "root"
    )
    members = (
        edges.groupBy("sensor_id")
        .agg(count_if(col("sensor_id") == col("anchor")).alias("anchored_datastreams"))
        .join(components, "sensor_id", "left")
        .withColumn("lineage_id", coalesce("root", "sensor_id"))
    )
    lineage_sizes = members.groupBy("lineage_id").agg(
        count("*").alias("sensors"), F.sum("anchored_datastreams").alias("datastreams")
    )
    return lookup(
        members, lineage_sizes, ["lineage_id"], ["sensor_id"], "inner"
    ).select("sensor_id", "lineage_id", "sensors", "datastreams")
