"""Operating metrics for pumping stations, computed from their installed sensors' clean points."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_from_unix_date,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from gaugeline.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    epoch_micros,
    to_micros,
)
from gaugeline.operators.points import clean_series, filter_by_roles
from gaugeline.operators.summaries import (
    MAX_STEP_DURATION,
    hour_start,
    with_next_point,
    interpolate_value,
)
from gaugeline.skew.series import MergeableAggregate

PUMP_ROLES = ["inlet", "outlet", "speed", "flow"]


def pump_operating_points(
    readings: DataFrame,
    installations: DataFrame,
    unit_rules: DataFrame,
    max_age: timedelta = HOUR,
) -> DataFrame:
    """Enrich each flow point with its station's latest pressures and speed within ``max_age``.

    All three as-of joins are computed in a single pass over the station's time series.
    """
    role = col("sensor_role")
    lookup_roles = [name for name in PUMP_ROLES if name != "flow"]
    pump_readings = filter_by_roles(readings, installations, *PUMP_ROLES).withColumn(
        "is_flow", role == "flow"
    )
    negated_epoch_us = -epoch_micros(col("instant"))
    # The minimum of this struct is the latest point, with ties broken by the lowest sensor id.
    candidate = struct(negated_epoch_us.alias("age_us"), "sensor_id", "base_value")
    series = clean_series(
        pump_readings, unit_rules, "station_id", ties=["is_flow"]
    ).with_running(
        **{
            name: MergeableAggregate.min(when(role == name, candidate))
            for name in lookup_roles
        }
    )

    def value_if_fresh(name: str) -> Column:
        is_fresh = col(name)["age_us"] - negated_epoch_us <= to_micros(max_age)
        return when(is_fresh, col(name)["base_value"])

    return series.rows.filter("is_flow").select(
        "sensor_id",
        "instant",
        "station_id",
        col("base_value").alias("flow"),
        *[value_if_fresh(name).alias(name) for name in lookup_roles],
        (value_if_fresh("outlet") - value_if_fresh("inlet")).alias("lift"),
    )


def daily_pumped_volume(
    readings: DataFrame,
    installations: DataFrame,
    unit_rules: DataFrame,
    max_gap: timedelta = MAX_STEP_DURATION,
) -> DataFrame:
    """Integrate each meter's flow per day with the trapezoidal rule, splitting at midnight."""
    flow_series = clean_series(
        filter_by_roles(readings, installations, "flow"), unit_rules
    )
    start = col("start_us")
    end = col("end_us")
    day_start = col("day")
    micros_per_day = lit(to_micros(DAY))
    day_starts = sequence(start - pmod(start, micros_per_day), end - 1, micros_per_day)
    segments = (
        with_next_point(flow_series)
        .filter(end - start <= to_micros(max_gap))
        .withColumn("day", explode(day_starts))
    )
    segment_start = greatest(start, day_start)
    segment_end = least(end, day_start + micros_per_day)
    mean_flow = (interpolate_value(segment_start) + interpolate_value(segment_end)) / 2
    utc_day = date_from_unix_date((day_start / micros_per_day).cast("int")).alias(
        "utc_day"
    )
    return segments.groupBy("sensor_id", utc_day, "station_id").agg(
        (F.sum(segment_end - segment_start) / MICROS_PER_SECOND).alias("covered_s"),
        F.sum(mean_flow * ((segment_end - segment_start) / to_micros(HOUR))).alias(
            "volume_m3"
        ),
    )


def pump_runs(
    readings: DataFrame,
    installations: DataFrame,
    unit_rules: DataFrame,
    max_gap: timedelta = MAX_STEP_DURATION,
) -> DataFrame:
    """Sessionise speed points into pump runs, each ended by a ``stop`` or ``gap``, or still ``open``."""
    speed_series = clean_series(
        filter_by_roles(readings, installations, "speed"), unit_rules
    )
    state_series = speed_series.transform(
        lambda df: df.withColumn("is_running", col("base_value") > 0)
    )
    runs = state_series.runs(
        ["is_running", "station_id"],
        {
            "points": MergeableAggregate.count(),
            "total_speed": MergeableAggregate.sum(col("base_value")),
        },
        max_gap=max_gap,
        keep=col("is_running"),
    )
    gap_to_next = col("next_start") - col("run_end")
    ended_by = (
        when(gap_to_next.isNull(), "open")
        .when(gap_to_next > max_gap, "gap")
        .otherwise("stop")
    )
    return runs.rows.select(
        "sensor_id",
        col("instant").alias("started_at"),
        col("run_end").alias("ended_at"),
        "station_id",
        "points",
        (col("total_speed") / col("points")).alias("mean_speed"),
        ended_by.alias("ended_by"),
    )


def running_hours(
    readings: DataFrame, installations: DataFrame, unit_rules: DataFrame
) -> DataFrame:
    """Average inlet, outlet, speed and flow per station for each hour its pump ran without stopping."""
    pump_readings = filter_by_roles(readings, installations, *PUMP_ROLES)
    station_points = clean_series(pump_readings, unit_rules, "station_id").rows

    def value_for_role(role: str) -> Column:
        return when(col("sensor_role") == role, col("base_value"))

    hourly_stats = station_points.groupBy("station_id", hour_start()).agg(
        *[avg(value_for_role(role)).alias(role) for role in PUMP_ROLES],
        F.min(value_for_role("speed")).alias("least_speed"),
    )
    return (
        hourly_stats.filter("least_speed > 0")
        .dropna(subset=PUMP_ROLES)
        .drop("least_speed")
    )
