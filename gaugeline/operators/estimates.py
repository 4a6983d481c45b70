"""Approximate fleet-wide metrics using mergeable sketches, whose size does not grow with the data."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from gaugeline.functions.answers import is_success
from gaugeline.functions.readings import (
    INPUT_ORDER,
    arrival_date,
    has_finite_value,
    measurement_time_utc,
)
from gaugeline.functions.times import seconds_between

# The rank error of an approximate quantile is at most the group size divided by this value.
QUANTILE_ACCURACY = 5_000

# HyperLogLog with 2**14 buckets has a standard error of 0.8 percent.
SKETCH_BITS = 14

_DISTINCT_METRICS = ["sensors", "measurements"]


def approx_value_quantiles(readings: DataFrame) -> DataFrame:
    """Compute approximate quantiles of the finite values per property and unit."""
    quantiles = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
    return (
        readings.filter(has_finite_value())
        .groupBy("observed_property", "unit")
        .agg(
            count("*").alias("readings"),
            *_approx_quantile_columns(col("value"), quantiles),
        )
    )


def approx_delivery_delay(readings: DataFrame, attempts: DataFrame) -> DataFrame:
    """Estimate delay quantiles from measurement to first successful POST, per property and arrival date."""
    first_deliveries = (
        attempts.filter(is_success())
        .groupBy(*INPUT_ORDER)
        .agg(F.min("sent_at").alias("sent_at"))
    )
    delay = seconds_between(measurement_time_utc(), col("sent_at"))
    quantiles = {"p50_s": 0.5, "p95_s": 0.95, "p99_s": 0.99}
    return (
        readings.join(first_deliveries.hint("merge"), INPUT_ORDER)
        .groupBy("observed_property", arrival_date().alias("utc_day"))
        .agg(count("*").alias("delivered"), *_approx_quantile_columns(delay, quantiles))
    )


def find_high_volume_sensors(readings: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return the sensors that sent at least ``min_percent`` of a day's readings.

    Counts are partially aggregated before the shuffle, so exact results cost no more than a sketch.
    """
    sensor_counts = readings.groupBy(arrival_date().alias("utc_day"), "sensor_id").agg(
        count("*").alias("readings")
    )
    # The totals have one row per day, so they are small enough to broadcast.
    daily_totals = sensor_counts.groupBy("utc_day").agg(
        F.sum("readings").alias("total_readings")
    )
    counts_with_totals = sensor_counts.join(broadcast(daily_totals), "utc_day")
    return counts_with_totals.filter(
        100 * col("readings") >= min_percent * col("total_readings")
    )


def daily_activity_sketches(readings: DataFrame) -> DataFrame:
    """Compute row counts and HLL sketches of sensors and measurements per property and arrival date."""
    # Hash the keys because HLL sketches ignore the empty string, which is a valid sensor id.
    key_hashes = [xxhash64("sensor_id"), xxhash64("sensor_id", measurement_time_utc())]
    return readings.groupBy("observed_property", arrival_date().alias("utc_day")).agg(
        count("*").alias("readings"),
        *[
            hll_sketch_agg(key_hash, SKETCH_BITS).alias(f"{name}_sketch")
            for name, key_hash in zip(_DISTINCT_METRICS, key_hashes)
        ],
    )


def estimate_fleet_activity(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct counts of sensors and measurements per property."""
    cumulative_window = Window.partitionBy("observed_property").orderBy("utc_day")
    cumulative_sketches = {
        name: hll_union_agg(f"{name}_sketch").over(cumulative_window)
        for name in _DISTINCT_METRICS
    }
    return sketches.select(
        "observed_property",
        "utc_day",
        "readings",
        *[
            hll_sketch_estimate(f"{name}_sketch").alias(name)
            for name in _DISTINCT_METRICS
        ],
        *[
            hll_sketch_estimate(cumulative_sketches[name]).alias(f"{name}_to_date")
            for name in _DISTINCT_METRICS
        ],
    )


def estimate_activity_between(
    sketches: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Estimate each property's distinct sensors and measurements over an inclusive date range."""
    return (
        sketches.filter(col("utc_day").between(first_day, last_day))
        .groupBy("observed_property")
        .agg(
            F.sum("readings").alias("readings"),
            *[
                hll_sketch_estimate(hll_union_agg(f"{name}_sketch")).alias(name)
                for name in _DISTINCT_METRICS
            ],
        )
    )


def _approx_quantile_columns(
    value: Column, quantiles: Mapping[str, float]
) -> list[Column]:
    estimates = percentile_approx(value, list(quantiles.values()), QUANTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]
