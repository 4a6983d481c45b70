"""Estimate each sensor's normal value range by sigma clipping."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, stddev_samp

from gaugeline.operators.points import point_series
from gaugeline.skew.lookup import lookup
from gaugeline.workspace import stage

_KEYS = ["sensor_id", "unit"]


def clipped_sensor_ranges(
    readings: DataFrame, sigmas: float = 3.0, max_iterations: int = 10
) -> DataFrame:
    """Iteratively drop the points beyond ``sigmas`` standard deviations, per sensor and unit.

    The remaining points of a series always form a contiguous value range, so its bounds are enough
    to identify them, and each iteration is a single aggregation.
    """
    values = stage(point_series(readings).rows.select(*_KEYS, "instant", "value"))

    def is_inlier(column: str) -> Column:
        return F.abs(col(column) - col("mean_value")) <= sigmas * col("deviation")

    is_constant = col("low_value") == col("high_value")
    is_converged = is_constant | (is_inlier("low_value") & is_inlier("high_value"))
    stats = stage(_aggregate_stats(values, count("*"), 0))
    converged_dfs = []
    for iteration in range(1, max_iterations + 1):
        unconverged = stats.filter(~is_converged)
        if unconverged.isEmpty():
            break
        converged_dfs.append(stats.filter(is_converged))
        active = lookup(values, unconverged, _KEYS, ["instant"], "inner")
        inliers = active.filter("value BETWEEN low_value AND high_value").filter(
            is_inlier("value")
        )
        stats = stage(_aggregate_stats(inliers, F.max("points"), iteration))
    return reduce(DataFrame.unionByName, converged_dfs, stats).drop("deviation")


def _aggregate_stats(
    values: DataFrame, total_points: Column, iteration: int
) -> DataFrame:
    return values.groupBy(*_KEYS).agg(
        total_points.alias("points"),
        count("*").alias("kept"),
        lit(iteration).alias("rounds"),
        avg("value").alias("mean_value"),
        stddev_samp("value").alias("deviation"),
        F.min("value").alias("low_value"),
        F.max("value").alias("high_value"),
    )
