"""Detect likely sensor faults: stuck values, spikes and out-of-range excursions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, size, sort_array, when

from gaugeline.functions.evaluation import evaluate_once
from gaugeline.functions.readings import DEFAULT_QUALITY
from gaugeline.operators.points import breached_side, point_series, with_unit_rules
from gaugeline.skew.series import MergeableAggregate

# Five standard deviations in median absolute deviation (MAD) units, assuming a normal distribution.
SPIKE_THRESHOLD = 7.413


def stuck_sensor_runs(readings: DataFrame, min_points: int = 6) -> DataFrame:
    """Find runs of consecutive identical values. Zero is excluded because idle pumps report it."""
    runs = point_series(readings).runs(
        ["value"],
        {
            "points": MergeableAggregate.count(),
            "flagged": MergeableAggregate.count(col("quality") != DEFAULT_QUALITY),
        },
        keep=(col("points") >= min_points) & (col("value") != 0),
    )
    return runs.rows.select(
        "sensor_id",
        col("instant").alias("started_at"),
        col("run_end").alias("ended_at"),
        "value",
        "points",
        "flagged",
    )


def spike_points(
    readings: DataFrame, half_window: int = 5, threshold: float = SPIKE_THRESHOLD
) -> DataFrame:
    """Find outliers from a rolling median with ``half_window`` points on either side.

    This is a Hampel filter per sensor and unit. Points without a full window are skipped.
    """
    window_size = 2 * half_window + 1

    def collect_window_values(window: WindowSpec) -> dict[str, Column]:
        return {
            "around": collect_list("value").over(
                window.rowsBetween(-half_window, half_window)
            )
        }

    series = point_series(readings).divided_by("unit")
    full_windows = series.with_neighbours(
        collect_window_values, half_window
    ).rows.filter(size("around") == window_size)
    median = col("local_median")
    mad = col("local_spread")
    deviations = array(
        *[F.abs(col("around")[index] - median) for index in range(window_size)]
    )
    return (
        full_windows.withColumn(
            "local_median", evaluate_once(sort_array("around")[half_window])
        )
        .withColumn("local_spread", evaluate_once(sort_array(deviations)[half_window]))
        .filter((mad > 0) & (F.abs(col("value") - median) > threshold * mad))
        .select("sensor_id", "instant", "unit", "value", median, mad)
    )


def range_excursions(
    readings: DataFrame, unit_rules: DataFrame, min_points: int = 2
) -> DataFrame:
    """Find runs of points that breach the same limit, with the time of the point after each run."""
    side = col("side")
    with_side = with_unit_rules(readings, unit_rules).withColumn(
        "side", breached_side()
    )
    excursions = point_series(with_side).runs(
        ["side", "rule_id", "unit"],
        {
            "points": MergeableAggregate.count(),
            "lowest": MergeableAggregate.min(col("value")),
            "highest": MergeableAggregate.max(col("value")),
        },
        keep=side.isNotNull() & (col("points") >= min_points),
    )
    return excursions.rows.select(
        "sensor_id",
        col("instant").alias("started_at"),
        col("run_end").alias("ended_at"),
        "side",
        "unit",
        "points",
        when(side == "low", col("lowest"))
        .otherwise(col("highest"))
        .alias("worst_value"),
        col("next_start").alias("next_at"),
    )
