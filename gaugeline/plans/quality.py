"""Plans that run data quality checks on readings and sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from gaugeline.functions.readings import INPUT_ORDER, has_finite_value
from gaugeline.jobs import calibration, screening
from gaugeline.operators import clipping, data_checks, repeats, sensor_faults
from gaugeline.sinks.output import JobOutput
from gaugeline.sources.tables import Tables


def unit_and_range_violations(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Quarantine readings with an unknown unit or implausible value, and return the violations."""
    tables = Tables(spark, folder)
    output = JobOutput.at(spark, out)
    return screening.check_units_and_ranges(
        tables.readings, tables.unit_rules, output
    ).select(
        *INPUT_ORDER,
        "sensor_id",
        "observed_property",
        "unit",
        when(has_finite_value(), col("value")).alias("value"),
        "violation",
        "limit_value",
    )


def timestamp_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit timestamps per bridge and day for missing offsets, future times and late arrivals."""
    return data_checks.timestamp_audit(Tables(spark, folder).readings)


def sampling_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in which a sensor's expected readings are missing."""
    tables = Tables(spark, folder)
    return data_checks.sampling_gaps(tables.readings, tables.installations)


def sampling_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each sensor's actual sampling interval for comparison with the expected one."""
    tables = Tables(spark, folder)
    return data_checks.sampling_intervals(tables.readings, tables.installations)


def daily_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fraction of expected readings per sensor and day, even if none were received."""
    tables = Tables(spark, folder)
    return data_checks.daily_completeness(tables.readings, tables.installations)


def repeated_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate measurements, and distinguish exact duplicates from conflicts."""
    return repeats.repeated_readings(Tables(spark, folder).readings)


def repeated_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Find exact duplicate batches and match each to its original."""
    return repeats.repeated_batches(Tables(spark, folder).readings)


def stuck_sensor_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find the periods in which a sensor was stuck at a constant value."""
    return sensor_faults.stuck_sensor_runs(Tables(spark, folder).readings)


def spike_points(spark: SparkSession, folder: str) -> DataFrame:
    """Flag spikes: single values that deviate sharply from their neighbours."""
    return sensor_faults.spike_points(Tables(spark, folder).readings)


def range_excursions(spark: SparkSession, folder: str) -> DataFrame:
    """Group consecutive out-of-range values into excursions, with worst value and recovery."""
    tables = Tables(spark, folder)
    return sensor_faults.range_excursions(tables.readings, tables.unit_rules)


def clipped_sensor_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each sensor's normal range by iteratively removing outliers until none remain."""
    return clipping.clipped_sensor_ranges(Tables(spark, folder).readings)


def recalibrate_series(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Correct the series for the errors measured on site, and report each sensor's accuracy."""
    tables = Tables(spark, folder)
    return calibration.recalibrate_series(
        tables.readings,
        tables.unit_rules,
        tables.field_checks,
        JobOutput.at(spark, out),
    )
