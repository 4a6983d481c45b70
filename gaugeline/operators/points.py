"""Build deduplicated time series from readings.

A *point* is the latest reading with a finite value for a given sensor and measurement time, so
duplicates are removed and corrections supersede earlier values. A *clean point* has good quality
and is within the limits of its unit rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, dense_rank, desc, when

from gaugeline.functions.readings import (
    DEFAULT_QUALITY,
    INPUT_ORDER,
    has_finite_value,
    measurement_time_utc,
)
from gaugeline.operators.validation import apply_defaults
from gaugeline.skew.lookup import lookup
from gaugeline.skew.ranking import last_rows
from gaugeline.skew.series import OrderedSeries
from gaugeline.skew.task_sizes import reduce_by_key

POINT_KEY = ["sensor_id", "instant"]


def finite_measurements(readings: DataFrame) -> DataFrame:
    """Filter to readings with a finite value and add the UTC measurement time as ``instant``."""
    return readings.filter(has_finite_value()).withColumn(
        "instant", measurement_time_utc()
    )


def deduplicate_points(readings: DataFrame, num_tasks: int = 1) -> DataFrame:
    """Deduplicate readings into points, adding ``instant`` and applying defaults.

    For a large archive, pass the result of ``compute_task_count`` as ``num_tasks``.
    """
    keep_latest = partial(last_rows, keys=POINT_KEY, order=INPUT_ORDER)
    return apply_defaults(
        reduce_by_key(finite_measurements(readings), POINT_KEY, keep_latest, num_tasks)
    )


def get_latest_points(readings: DataFrame, count: int) -> DataFrame:
    """Return each sensor's latest ``count`` points. Older readings are dropped before the shuffle."""
    recency_rank = dense_rank().over(
        Window.partitionBy("sensor_id").orderBy(desc("instant"))
    )
    latest_readings = (
        finite_measurements(readings)
        .withColumn("age", recency_rank)
        .filter(col("age") <= count)
        .drop("age")
    )
    return apply_defaults(last_rows(latest_readings, POINT_KEY, INPUT_ORDER))


def point_series(
    readings: DataFrame, partition_key: str = "sensor_id", ties: Sequence[str] = ()
) -> OrderedSeries:
    """Return time-ordered points per sensor, or per a coarser ``partition_key`` such as a station.

    Windows and aggregations on that key reuse the deduplication shuffle. With a coarser key, points
    with the same timestamp are ordered by the ``ties`` columns, which must be sensor-level
    attributes, and then by sensor id.
    """
    order_by = (
        ["instant"] if partition_key == "sensor_id" else ["instant", *ties, "sensor_id"]
    )
    series = OrderedSeries.of_latest(
        finite_measurements(readings), [partition_key], order_by, INPUT_ORDER
    )
    return series.transform(apply_defaults)


def with_unit_rules(
    df: DataFrame, unit_rules: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each row to its unit rule by exact match on property and unit."""
    return lookup(df, unit_rules, ["observed_property", "unit"], INPUT_ORDER, how)


def breached_side() -> Column:
    """Return ``low`` or ``high`` if the value is outside its unit rule's limits, otherwise null."""
    value = col("value")
    return when(value < col("min_value"), "low").when(value > col("max_value"), "high")


def breached_limit() -> Column:
    """Return the limit that the value breaches, or null if there is none."""
    value = col("value")
    min_value = col("min_value")
    max_value = col("max_value")
    return when(value < min_value, min_value).when(value > max_value, max_value)


def filter_clean_points(points: DataFrame, unit_rules: DataFrame) -> DataFrame:
    """Filter to clean points and add ``base_value``, the value converted to ``base_unit``."""
    points_with_rules = with_unit_rules(
        points.filter(col("quality") == DEFAULT_QUALITY), unit_rules, "inner"
    )
    base_value = col("value") * col("factor") + col("shift")
    return points_with_rules.filter(breached_side().isNull()).withColumn(
        "base_value", base_value
    )


def clean_series(
    readings: DataFrame,
    unit_rules: DataFrame,
    partition_key: str = "sensor_id",
    ties: Sequence[str] = (),
) -> OrderedSeries:
    """Return ``point_series`` filtered to clean points."""
    return point_series(readings, partition_key, ties).transform(
        lambda df: filter_clean_points(df, unit_rules)
    )


def filter_by_roles(
    readings: DataFrame, installations: DataFrame, *roles: str
) -> DataFrame:
    """Filter to readings from sensors in ``roles``, adding ``station_id`` and ``sensor_role``."""
    role_installations = installations.filter(col("sensor_role").isin(*roles))
    return lookup(readings, role_installations, ["sensor_id"], INPUT_ORDER, "inner")
