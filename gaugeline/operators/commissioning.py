"""Find the sensors each bridge must register to go live, and build its updated datastream map."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from gaugeline.functions.answers import is_valid_id
from gaugeline.functions.payloads import SENSOR_FIELDS, build_struct
from gaugeline.functions.readings import INPUT_ORDER
from gaugeline.functions.times import add_micros
from gaugeline.operators import documents, routing
from gaugeline.operators.documents import LIVE, PREVIEW
from gaugeline.operators.registry import current_settings
from gaugeline.settings import Settings
from gaugeline.skew.lookup import lookup
from gaugeline.skew.numbering import with_sorted_index
from gaugeline.sources import schemas
from gaugeline.sources.datastream_map import map_entries_to_json
from gaugeline.workspace import stage

_SENSOR_KEY = ["bridge_id", "sensor_id"]


def get_bridge_settings(
    sensors: DataFrame, connector_settings: DataFrame, settings: Settings
) -> DataFrame:
    """Return each distinct bridge in ``sensors`` with its latest settings version, if any."""
    latest_settings = routing.settings_versions(
        current_settings(connector_settings)
    ).drop("deployed_at")
    bridges = (
        sensors.select("bridge_id")
        .distinct()
        .join(latest_settings, "bridge_id", "left")
    )
    return bridges.fillna(settings.connector_name, ["connector"])


def find_new_sensors(sensors: DataFrame, bridges: DataFrame) -> DataFrame:
    """Return sensors with no valid id in their bridge's map, adding its server and connector."""
    mapped_sensors = _configured_ids(bridges).filter(is_valid_id("configured_id"))
    unmapped_sensors = sensors.join(mapped_sensors, _SENSOR_KEY, "anti")
    bridge_connections = bridges.select("bridge_id", "server", "connector")
    return lookup(
        unmapped_sensors, bridge_connections, ["bridge_id"], ["sensor_id"], "inner"
    )


def registration_previews(
    new_sensors: DataFrame, bridges: DataFrame, settings: Settings
) -> DataFrame:
    """Preview the entities required by the new sensors of each bridge that has no server."""
    sensor_struct = struct(*INPUT_ORDER, *SENSOR_FIELDS, "thing_name")
    pending_by_bridge = new_sensors.filter("server IS NULL").groupBy("bridge_id")
    sensor_lists = pending_by_bridge.agg(
        sort_array(collect_list(sensor_struct)).alias("readings")
    )
    preview = documents.fleet_registration_document(
        settings, col("connector"), col("server")
    )
    return (
        bridges.filter("server IS NULL")
        .join(sensor_lists, "bridge_id", "left")
        .withColumn("readings", coalesce("readings", array()))
        .select(
            "bridge_id",
            lit(PREVIEW).alias("mode"),
            lit(routing.MESSAGES[routing.NO_SERVER]).alias("message"),
            preview.alias("preview"),
        )
    )


def commissioning_report(
    registration_results: DataFrame, bridges: DataFrame
) -> DataFrame:
    """Return each bridge's new sensor counts and datastream map ``entries``, sorted by sensor.

    ``registration_results`` holds each new sensor with its assigned ``datastream_id``, or null.
    Assigned ids are upserted into the map, replacing blank ones. All other entries are retained,
    even if unused.
    """
    assignments = registration_results.select(
        *_SENSOR_KEY, "datastream_id", lit(True).alias("is_new")
    )
    final_id = coalesce("datastream_id", "configured_id")
    entry = build_struct(sensor_id=col("sensor_id"), datastream_id=final_id)
    totals = (
        _configured_ids(bridges)
        .join(assignments, _SENSOR_KEY, "full")
        .groupBy("bridge_id")
        .agg(
            count("is_new").alias("new_sensors"),
            count("datastream_id").alias("registered"),
            sort_array(collect_list(when(final_id.isNotNull(), entry))).alias(
                "entries"
            ),
        )
    )
    mode = when(isnull("server"), PREVIEW).otherwise(LIVE).alias("mode")
    bridge_details = bridges.select(
        "bridge_id", "config_id", "server", mode, "connector"
    )
    return bridge_details.join(totals, "bridge_id")


def deployable_maps(report: DataFrame) -> DataFrame:
    """Build each bridge's next ``connector_settings`` row, without its id and deployment time.

    ``based_on`` is the ``config_id`` of the version that the row extends.
    """
    return report.select(
        "bridge_id",
        col("config_id").alias("based_on"),
        col("connector").alias("connector_name"),
        col("server").alias("base_url"),
        map_entries_to_json("entries").alias("datastream_map"),
    )


def build_next_settings_versions(
    maps: DataFrame, connector_settings: DataFrame, readings: DataFrame
) -> DataFrame:
    """Convert the output of ``deployable_maps`` to ``connector_settings`` rows.

    Each version takes effect one microsecond after its bridge's latest settings and readings, so
    the result does not depend on the wall clock. Generated ids are negative and decreasing to
    avoid collisions with manually deployed versions.
    """
    arrivals = readings.select("bridge_id", "received_at")
    events = connector_settings.select("bridge_id", "deployed_at").union(arrivals)
    next_deployed_at = add_micros(F.max("deployed_at"), lit(1)).alias("deployed_at")
    timestamped_maps = stage(
        maps.join(events.groupBy("bridge_id").agg(next_deployed_at), "bridge_id")
    )
    first_id = min(connector_settings.agg(F.min("config_id")).first()[0] or 0, 0) - 1
    indexed_maps = with_sorted_index(timestamped_maps, [], ["bridge_id"], "number")
    versions = indexed_maps.withColumn("config_id", first_id - col("number"))
    return versions.select(schemas.columns("connector_settings"))


def _configured_ids(bridges: DataFrame) -> DataFrame:
    return bridges.select(
        "bridge_id", explode("datastreams").alias("sensor_id", "configured_id")
    )
