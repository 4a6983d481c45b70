"""Data quality checks for units, value ranges, timestamps and completeness."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    concat,
    count_distinct,
    count_if,
    explode,
    floor,
    isnull,
    lag,
    lit,
    when,
)

from gaugeline.functions.readings import (
    INPUT_ORDER,
    arrival_date,
    has_finite_value,
    measurement_time_utc,
)
from gaugeline.functions.times import DAY, start_of_day, seconds_between
from gaugeline.operators.points import breached_limit, breached_side, with_unit_rules
from gaugeline.skew.lookup import lookup
from gaugeline.skew.quantiles import exact_quantiles
from gaugeline.skew.series import OrderedSeries
from gaugeline.workspace import stage


def with_violations(readings: DataFrame, unit_rules: DataFrame) -> DataFrame:
    """Add each reading's first ``violation``, if any, and the ``limit_value`` that it breached."""
    known_properties = unit_rules.select(
        "observed_property", lit(True).alias("is_known")
    ).distinct()
    flagged_readings = lookup(
        readings, known_properties, ["observed_property"], INPUT_ORDER
    )
    violation = (
        when(~has_finite_value(), "not_finite")
        .when(col("is_known").isNull(), "unknown_property")
        .when(col("rule_id").isNull(), "unknown_unit")
        .otherwise(concat(lit("too_"), breached_side()))
    )
    return with_unit_rules(flagged_readings, unit_rules).select(
        *readings.columns,
        violation.alias("violation"),
        when(has_finite_value(), breached_limit()).alias("limit_value"),
    )


def timestamp_audit(
    readings: DataFrame,
    future_threshold: timedelta = timedelta(minutes=1),
    late_threshold: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Summarise the delay between measurement and arrival per bridge and arrival date."""
    keys = ["bridge_id", "utc_day"]
    delay, count = col("delay_s"), col("count")
    histogram = readings.groupBy(
        "bridge_id",
        arrival_date().alias("utc_day"),
        seconds_between(measurement_time_utc(), col("received_at")).alias("delay_s"),
    ).agg(
        F.count("*").alias("count"), count_if(isnull("utc_offset")).alias("no_offset")
    )
    audit = exact_quantiles(
        histogram,
        keys,
        "delay_s",
        {"min_delay_s": 0.0, "median_delay_s": 0.5, "max_delay_s": 1.0},
        F.sum(count).alias("readings"),
        F.sum("no_offset").alias("no_offset"),
        F.sum(
            when(delay < -future_threshold.total_seconds(), count).otherwise(0)
        ).alias("future"),
        F.sum(when(delay > late_threshold.total_seconds(), count).otherwise(0)).alias(
            "late"
        ),
    )
    count_columns = ["readings", "no_offset", "future", "late"]
    return audit.select(
        *keys, *count_columns, "min_delay_s", "median_delay_s", "max_delay_s"
    )


def sampling_gaps(
    readings: DataFrame, installations: DataFrame, tolerance: float = 2.5
) -> DataFrame:
    """Find gaps longer than ``tolerance`` times the sensor's planned sampling interval."""
    gaps = _with_gap_to_previous(_scheduled_sensor_readings(readings, installations))
    gap_s = col("gap_s")
    return gaps.filter(gap_s > tolerance * col("interval_s")).select(
        "sensor_id",
        "gap_start",
        col("instant").alias("gap_end"),
        gap_s,
        (F.round(gap_s / col("interval_s")).cast("long") - 1).alias("missed"),
    )


def sampling_intervals(
    readings: DataFrame, installations: DataFrame, tolerance: float = 0.1
) -> DataFrame:
    """Compare each sensor's median sampling interval with its planned ``interval_s``.

    The ``verdict`` is ``unplanned`` if there is no positive planned interval, ``faster`` or
    ``slower`` if the relative difference exceeds ``tolerance``, and ``as_planned`` otherwise.
    """
    gaps = _with_gap_to_previous(
        readings.withColumn("instant", measurement_time_utc())
    ).filter("gap_s > 0")
    # Round to whole seconds to match the precision of planned intervals and keep the histogram small.
    step_s = F.round("gap_s").cast("long").alias("step_s")
    histogram = stage(gaps.groupBy("sensor_id", step_s).count())
    observed_intervals = exact_quantiles(
        histogram,
        ["sensor_id"],
        "step_s",
        {"median_step_s": 0.5},
        F.sum("count").alias("steps"),
    )
    deviation = col("median_step_s") - col("interval_s")
    verdict = (
        when(isnull("interval_s"), "unplanned")
        .when(F.abs(deviation) <= tolerance * col("interval_s"), "as_planned")
        .otherwise(when(deviation > 0, "slower").otherwise("faster"))
    )
    return observed_intervals.join(
        _filter_scheduled(installations), "sensor_id", "left"
    ).select(
        "sensor_id", "steps", "median_step_s", "interval_s", verdict.alias("verdict")
    )


def daily_completeness(readings: DataFrame, installations: DataFrame) -> DataFrame:
    """Compute the fraction of expected slots each sensor filled, for every day any data arrived."""
    scheduled_readings = _scheduled_sensor_readings(
        readings.filter(has_finite_value()), installations
    )
    measured_at = col("instant")
    slot = floor(
        seconds_between(start_of_day(measured_at), measured_at) / col("interval_s")
    )
    filled_slots = scheduled_readings.groupBy(
        "sensor_id", measured_at.cast("date").alias("utc_day")
    ).agg(count_distinct(slot).alias("filled_slots"))
    # Dates have low cardinality, so a scalar subquery can attach the full set to every installation.
    report_days = readings.agg(collect_set(arrival_date())).scalar()
    expected_slots = (
        _filter_scheduled(installations)
        .withColumn("days", report_days)
        .select(
            "sensor_id",
            explode("days").alias("utc_day"),
            "station_id",
            ceil(DAY.total_seconds() / col("interval_s")).alias("expected_slots"),
        )
    )
    return (
        expected_slots.join(filled_slots, ["sensor_id", "utc_day"], "left")
        .fillna(0, ["filled_slots"])
        .withColumn("completeness", col("filled_slots") / col("expected_slots"))
    )


def _with_gap_to_previous(readings: DataFrame) -> DataFrame:
    """Add the sensor's previous ``instant`` as ``gap_start`` and the elapsed seconds as ``gap_s``.

    Duplicate timestamps produce zero-length gaps, so the input does not need to be deduplicated.
    """
    series = OrderedSeries.of(
        readings, ["sensor_id"], ["instant", *INPUT_ORDER], row_id=INPUT_ORDER
    )
    lagged_series = series.with_neighbours(
        lambda window: {"gap_start": lag("instant").over(window)}
    )
    return lagged_series.rows.withColumn(
        "gap_s", seconds_between(col("gap_start"), col("instant"))
    )


def _filter_scheduled(installations: DataFrame) -> DataFrame:
    return installations.filter("interval_s > 0")


def _scheduled_sensor_readings(
    readings: DataFrame, installations: DataFrame
) -> DataFrame:
    intervals = _filter_scheduled(installations).select("sensor_id", "interval_s")
    scheduled_readings = lookup(
        readings, intervals, ["sensor_id"], INPUT_ORDER, "inner"
    )
    return scheduled_readings.withColumn("instant", measurement_time_utc())
