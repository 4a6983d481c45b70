"""Plans that aggregate measurements for dashboards, operators and the digital twin."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeline.jobs import store
from gaugeline.operators import estimates, pumps, summaries
from gaugeline.sinks.output import JobOutput
from gaugeline.sources.tables import Tables


def latest_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three latest observations for each datastream."""
    tables = Tables(spark, folder)
    return summaries.latest_observations(tables.readings, tables.registry)


def hourly_datastream_stats(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write hourly statistics per datastream for charting and archiving."""
    tables = Tables(spark, folder)
    stats = summaries.hourly_datastream_stats(tables.readings, tables.registry)
    return JobOutput.at(spark, out).publish("hourly_stats", stats)


def refresh_hourly_means(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Update stored hourly means for new, late and corrected readings; return affected hours."""
    tables = Tables(spark, folder)
    return store.refresh_hourly_means(
        tables.readings, tables.envelopes, tables.unit_rules, JobOutput.at(spark, out)
    )


def thing_property_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate readings in common units by asset, property and day, with subtotals."""
    tables = Tables(spark, folder)
    return summaries.thing_property_rollup(tables.readings, tables.unit_rules)


def resample_series(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each sensor's time series to 15-minute intervals, in base units."""
    tables = Tables(spark, folder)
    return summaries.resample_series(tables.readings, tables.unit_rules)


def pump_operating_points(spark: SparkSession, folder: str) -> DataFrame:
    """As-of join each flow measurement to its station's latest pressures and pump speed."""
    tables = Tables(spark, folder)
    return pumps.pump_operating_points(
        tables.readings, tables.installations, tables.unit_rules
    )


def daily_pumped_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Integrate each meter's flow into a daily volume and report the measured duration."""
    tables = Tables(spark, folder)
    return pumps.daily_pumped_volume(
        tables.readings, tables.installations, tables.unit_rules
    )


def pump_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find each pump's run intervals, for counting starts and running hours."""
    tables = Tables(spark, folder)
    return pumps.pump_runs(tables.readings, tables.installations, tables.unit_rules)


def approx_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate value quantiles per property and unit, for reviewing the expected ranges."""
    return estimates.approx_value_quantiles(Tables(spark, folder).readings)


def approx_fleet_activity(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write mergeable daily sketches and estimate distinct sensors and measurements from them."""
    sketches = estimates.daily_activity_sketches(Tables(spark, folder).readings)
    return estimates.estimate_fleet_activity(
        JobOutput.at(spark, out).publish("daily_sketches", sketches)
    )


def approx_delivery_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of the latency from measurement to successful delivery."""
    tables = Tables(spark, folder)
    return estimates.approx_delivery_delay(
        tables.readings, tables.observation_responses
    )


def approx_chatty_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Find sensors that account for at least 1% of a day's readings."""
    return estimates.find_high_volume_sensors(Tables(spark, folder).readings)
