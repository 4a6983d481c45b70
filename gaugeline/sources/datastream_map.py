"""Manually configured mappings from sensor id to datastream id, stored as one JSON object."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, map_from_entries, to_json

from gaugeline.functions.json_values import object_members


def explode_map_entries(json_col: str = "datastream_map") -> Column:
    """Explode a JSON string column into ``sensor_id`` and ``datastream_id`` pairs.

    Null ids are skipped, and strings that are not JSON objects produce no rows.
    """
    return explode(object_members(col(json_col))).alias("sensor_id", "datastream_id")


def map_entries_to_json(entries_col: str) -> Column:
    """Serialize an array of ``sensor_id`` and ``datastream_id`` pairs as a JSON object."""
    return to_json(map_from_entries(entries_col))


def read_datastream_map(spark: SparkSession, path: str) -> DataFrame:
    """Read a datastream map file as a registry table."""
    return spark.read.text(path, wholetext=True).select(explode_map_entries("value"))
