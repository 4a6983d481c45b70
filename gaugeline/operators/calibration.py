"""Correct sensor series for the errors that technicians measured with a portable instrument.

The *gain* of a calibration check is the sensor's value divided by the instrument's reference value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnull,
    lead,
    lit,
    max_by,
    regr_slope,
    sqrt,
    struct,
    try_divide,
    when,
)

from gaugeline.functions.readings import INPUT_ORDER, is_finite
from gaugeline.functions.times import DAY, epoch_micros, to_micros, micros_between
from gaugeline.operators.points import filter_clean_points, finite_measurements
from gaugeline.operators.validation import apply_defaults
from gaugeline.skew.ranking import last_rows
from gaugeline.skew.series import MergeableAggregate, OrderedSeries

# A gain outside this inclusive range is treated as a data entry error.
PLAUSIBLE_GAIN_RANGE = (0.5, 2.0)


def validate_calibration_checks(
    checks: DataFrame, gain_range: tuple[float, float] = PLAUSIBLE_GAIN_RANGE
) -> DataFrame:
    """Add each check's ``gain`` and ``fault``, which is null if the check is usable.

    The fault is ``not_finite``, ``zero_reference``, ``implausible_gain`` or ``superseded``. Of the
    otherwise valid checks for a sensor and timestamp, all but the last one entered are superseded.
    """
    shown = col("shown_value")
    reference = col("reference_value")
    fault = (
        when(
            ~coalesce(is_finite(shown) & is_finite(reference), lit(False)), "not_finite"
        )
        .when(reference == 0, "zero_reference")
        .when(~col("gain").between(*gain_range), "implausible_gain")
    )
    with_gain = checks.withColumn("gain", try_divide(shown, reference))
    usable_checks = last_rows(
        with_gain.filter(fault.isNull()), ["sensor_id", "checked_at"], ["check_id"]
    )
    usable_ids = usable_checks.select("check_id", lit(True).alias("counts"))
    final_fault = when(isnull("counts"), fault.otherwise("superseded"))
    return (
        with_gain.join(usable_ids, "check_id", "left")
        .withColumn("fault", final_fault)
        .drop("counts")
    )


def recalibrate(
    readings: DataFrame, unit_rules: DataFrame, usable_checks: DataFrame
) -> DataFrame:
    """Divide each clean point, in its base unit, by its sensor's ``gain`` at that instant.

    The gain is linearly ``interpolated`` between two checks and ``carried`` forward after the last.
    Before the first it is 1 and the ``basis`` is ``unchecked``. A check applies from its own
    timestamp, inclusive.

    Readings and checks are unioned into one timeline per sensor, and each check is forward-filled
    together with the next one. This takes a single shuffle, which also deduplicates the readings.
    """
    checkpoint = struct("checked_at", "gain")
    intervals = OrderedSeries.of(
        usable_checks, ["sensor_id"], ["checked_at"]
    ).with_neighbours(lambda window: {"next": lead(checkpoint).over(window)})
    check_events = intervals.rows.select(
        "sensor_id",
        col("checked_at").alias("instant"),
        struct("checked_at", "gain", "next").alias("check"),
    )
    merged = finite_measurements(readings).unionByName(
        check_events, allowMissingColumns=True
    )
    timeline = merged.withColumn("is_point", isnull("check"))
    series = OrderedSeries.of_latest(
        timeline, ["sensor_id"], ["instant", "is_point"], INPUT_ORDER
    )
    points = series.with_running(
        previous=MergeableAggregate.max(col("check"))
    ).rows.filter("is_point")

    gain, basis = _gain_and_basis(col("previous"), col("instant"))
    return filter_clean_points(apply_defaults(points), unit_rules).select(
        "sensor_id",
        "instant",
        "base_unit",
        col("base_value").alias("raw_value"),
        gain.alias("gain"),
        basis.alias("basis"),
        (col("base_value") / gain).alias("corrected_value"),
    )


def accuracy_report(validated_checks: DataFrame) -> DataFrame:
    """Summarise each checked sensor's accuracy from its usable checks, with nulls if it has none.

    ``worst_error`` is relative to the reference value and ``rms_error`` is in the base unit.
    ``drift_per_day`` is the slope of the gain, which requires at least two checks.
    """

    def when_usable(value: Column) -> Column:
        return when(isnull("fault"), value)

    gain = when_usable(col("gain"))
    checked_at = when_usable(col("checked_at"))
    error = when_usable(col("shown_value") - col("reference_value"))
    return validated_checks.groupBy("sensor_id").agg(
        count("*").alias("checks"),
        count(gain).alias("usable_checks"),
        F.max(checked_at).alias("last_checked_at"),
        max_by(gain, checked_at).alias("last_gain"),
        avg(gain).alias("mean_gain"),
        F.max(F.abs(gain - 1)).alias("worst_error"),
        sqrt(avg(error * error)).alias("rms_error"),
        regr_slope(gain, epoch_micros(checked_at) / to_micros(DAY)).alias(
            "drift_per_day"
        ),
    )


def _gain_and_basis(prev_check: Column, instant: Column) -> tuple[Column, Column]:
    start = prev_check["checked_at"]
    next_check = prev_check["next"]
    fraction = micros_between(start, instant) / micros_between(
        start, next_check["checked_at"]
    )
    interpolated_gain = (
        prev_check["gain"] + (next_check["gain"] - prev_check["gain"]) * fraction
    )
    basis = when(prev_check.isNull(), "unchecked").when(next_check.isNull(), "carried")
    return coalesce(interpolated_gain, prev_check["gain"], lit(1.0)), basis.otherwise(
        "interpolated"
    )
