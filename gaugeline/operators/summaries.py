"""Aggregate and resample points for dashboards, charts and the digital twin."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    grouping,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
)

from gaugeline.functions.readings import DEFAULT_QUALITY, INPUT_ORDER, phenomenon_time
from gaugeline.functions.times import (
    HOUR,
    epoch_micros,
    floor_time,
    from_epoch_micros,
    to_micros,
)
from gaugeline.operators.observations import resolve_datastreams
from gaugeline.operators.points import clean_series, get_latest_points, point_series
from gaugeline.operators.registry import usable_mappings
from gaugeline.skew.ranking import top_rows
from gaugeline.skew.series import OrderedSeries

# Gaps between consecutive points that are longer than this are not interpolated.
MAX_STEP_DURATION = timedelta(hours=2)


def hour_start() -> Column:
    """Truncate a point's timestamp to the UTC hour."""
    return floor_time(col("instant"), HOUR).alias("hour_start")


def latest_observations(
    readings: DataFrame, registry: DataFrame, count: int = 3
) -> DataFrame:
    """Return the latest ``count`` points for each datastream, by event time."""
    mapped_points = get_latest_points(readings, count).join(
        usable_mappings(registry), "sensor_id"
    )
    newest_first = [desc(name) for name in ("instant", *INPUT_ORDER)]
    return top_rows(
        mapped_points, ["datastream_id"], newest_first, count, "recency"
    ).select(
        "datastream_id",
        "recency",
        "sensor_id",
        "instant",
        phenomenon_time().alias("phenomenon_time"),
        "unit",
        "value",
        "quality",
    )


def hourly_datastream_stats(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute statistics over good-quality points per datastream, unit and hour."""
    mapped_points = point_series(
        resolve_datastreams(readings, registry), "datastream_id"
    ).rows
    is_good = col("quality") == DEFAULT_QUALITY
    good_value = when(is_good, col("value"))
    good_sort_key = when(is_good, struct("instant", *INPUT_ORDER))
    return mapped_points.groupBy("datastream_id", "unit", hour_start()).agg(
        F.count("*").alias("points"),
        count_if(is_good).alias("good_points"),
        F.min(good_value).alias("min_value"),
        F.max(good_value).alias("max_value"),
        avg(good_value).alias("mean_value"),
        min_by("value", good_sort_key).alias("first_value"),
        max_by("value", good_sort_key).alias("last_value"),
    )


def hourly_means(clean_points: DataFrame) -> DataFrame:
    """Compute the number of ``points`` and their ``mean`` base value per sensor and hour."""
    return clean_points.groupBy("sensor_id", hour_start()).agg(
        F.count("*").alias("points"), avg("base_value").alias("mean")
    )


def thing_property_rollup(readings: DataFrame, unit_rules: DataFrame) -> DataFrame:
    """Aggregate each property in its base unit by asset and day, including all subtotals."""
    clean_points = clean_series(readings, unit_rules).rows
    property_keys = ["observed_property", "base_unit"]
    day = col("instant").cast("date").alias("utc_day")
    # Pre-aggregate per sensor and day, because the four grouping sets replicate every input row.
    daily = clean_points.groupBy(*property_keys, "thing_name", day, "sensor_id").agg(
        F.count("*").alias("points"),
        F.min("base_value").alias("min_value"),
        F.max("base_value").alias("max_value"),
        F.sum("base_value").alias("total"),
    )
    grain_keys = [["thing_name", "utc_day"], ["thing_name"], ["utc_day"], []]
    grouping_id = 2 * grouping("thing_name") + grouping("utc_day")
    grain = get(lit(["thing_day", "thing", "day", "all"]), grouping_id)
    grouped = daily.groupingSets(
        [property_keys + keys for keys in grain_keys], *property_keys, *grain_keys[0]
    )
    metrics = {
        "points": F.sum("points"),
        "sensors": count_distinct("sensor_id"),
        "min_value": F.min("min_value"),
        "max_value": F.max("max_value"),
        "mean_value": F.sum("total") / F.sum("points"),
    }
    return grouped.agg(
        grain.alias("grain"), *[metric.alias(name) for name, metric in metrics.items()]
    ).select(*property_keys, "grain", *grain_keys[0], *metrics)


def with_next_point(series: OrderedSeries) -> DataFrame:
    """Add the interval from each point to the next point in its series.

    The interval runs from ``start_us`` to ``end_us``, in epoch microseconds, and from
    ``base_value`` to ``next_value``. Both end columns are null for the last point of a series.
    """
    series_with_next = series.with_neighbours(
        lambda window: {
            "start_us": epoch_micros(col("instant")),
            "end_us": epoch_micros(lead("instant").over(window)),
            "next_value": lead("base_value").over(window),
        }
    )
    return series_with_next.rows


def interpolate_value(time_us: Column) -> Column:
    """Linearly interpolate the value at ``time_us`` between a point and the next one."""
    fraction = (time_us - col("start_us")) / (col("end_us") - col("start_us"))
    return col("base_value") + (col("next_value") - col("base_value")) * fraction


def resample_series(
    readings: DataFrame,
    unit_rules: DataFrame,
    grid_interval: timedelta = timedelta(minutes=15),
    max_gap: timedelta = MAX_STEP_DURATION,
) -> DataFrame:
    """Resample each series to a regular grid, interpolating across gaps of up to ``max_gap``."""
    start = col("start_us")
    end = col("end_us")
    grid_us = col("tick")
    # Each point covers the grid times from its own timestamp up to, but excluding, the next point.
    last_time = when(end - start <= to_micros(max_gap), end - 1).otherwise(start)
    interval_us = lit(to_micros(grid_interval)).cast("long")
    grid_times = sequence(start - pmod(start, interval_us), last_time, interval_us)
    value = when(grid_us == start, col("base_value")).otherwise(
        interpolate_value(grid_us)
    )
    return (
        with_next_point(clean_series(readings, unit_rules).divided_by("base_unit"))
        .withColumn("tick", explode(grid_times))
        .filter(grid_us >= start)
        .select(
            "sensor_id",
            "base_unit",
            from_epoch_micros(grid_us).alias("grid_time"),
            value.alias("value"),
            (grid_us != start).alias("interpolated"),
        )
    )
