"""Transform typed readings into observations for preview or delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    floor,
    lit,
    sort_array,
    struct,
)

from gaugeline.functions import payloads
from gaugeline.functions.readings import (
    INPUT_ORDER,
    has_finite_value,
    measurement_time_utc,
    phenomenon_time,
    quality_or_default,
)
from gaugeline.operators.registry import usable_mappings
from gaugeline.settings import OBSERVATION, Settings
from gaugeline.skew.lookup import lookup
from gaugeline.skew.series import OrderedSeries

# Message returned to callers for a reading whose sensor has no datastream.
UNMAPPED_MESSAGE = "No datastream mapping available for this sensor."


def preview_observations(readings: DataFrame) -> DataFrame:
    """Build one observation per reading with a finite value, mapped or not, with its UTC date."""
    return readings.filter(has_finite_value()).select(
        *INPUT_ORDER,
        phenomenon_time().alias("phenomenon_time"),
        col("value").alias("result"),
        quality_or_default().alias("result_quality"),
        payloads.build_preview_parameters().alias("parameters"),
        measurement_time_utc().cast("date").alias("utc_day"),
    )


def resolve_datastreams(
    readings: DataFrame, registry: DataFrame, how: str = "inner"
) -> DataFrame:
    """Look up ``datastream_id`` by exact sensor id. A ``left`` join leaves it null if unmapped."""
    return lookup(readings, usable_mappings(registry), ["sensor_id"], INPUT_ORDER, how)


def unmapped_readings(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Return readings whose sensor is missing from the registry or has a blank datastream id."""
    return resolve_datastreams(readings, registry, "anti")


def deliverable_readings(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Return readings that can be posted: those with a datastream mapping and a finite value."""
    return resolve_datastreams(readings.filter(has_finite_value()), registry)


def live_observations(readings: DataFrame, settings: Settings) -> DataFrame:
    """Build the POST request for each row returned by ``deliverable_readings``."""
    return readings.select(
        *INPUT_ORDER,
        "sensor_id",
        "datastream_id",
        phenomenon_time().alias("phenomenon_time"),
        col("value").alias("result"),
        quality_or_default().alias("result_quality"),
        lit(settings.endpoint(OBSERVATION)).cast("string").alias("url"),
        payloads.to_json_body(payloads.build_live_observation()).alias("body"),
    )


def bulk_requests(
    readings: DataFrame, chunk_size: int = 50, with_members: bool = False
) -> DataFrame:
    """Split deliverable readings into time-ordered chunks of ``chunk_size`` per datastream and day.

    ``with_members`` adds an array identifying the source reading of each of the ``entries``, in
    the same order.
    """

    def collect_ordered(item: Column) -> Column:
        return sort_array(collect_list(struct("number", item.alias("item"))))["item"]

    array_aggs = [
        collect_ordered(
            payloads.build_struct(**payloads.get_measurement_fields())
        ).alias("entries")
    ]
    if with_members:
        array_aggs.append(
            collect_ordered(struct(*INPUT_ORDER, "sensor_id")).alias("members")
        )
    keys = ["datastream_id", "utc_day"]
    timestamped = readings.withColumns(
        {
            "instant": measurement_time_utc(),
            "utc_day": measurement_time_utc().cast("date"),
        }
    )
    series = OrderedSeries.of(
        timestamped, keys, ["instant", *INPUT_ORDER], row_id=INPUT_ORDER
    )
    numbered_readings = series.numbered("number").rows
    chunk_no = floor((col("number") - 1) / chunk_size)
    return numbered_readings.groupBy(*keys, chunk_no.alias("chunk_no")).agg(
        count("*").alias("observations"),
        F.min("instant").alias("first_instant"),
        F.max("instant").alias("last_instant"),
        *array_aggs,
    )
