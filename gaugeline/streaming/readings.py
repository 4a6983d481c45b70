"""Streaming jobs that process typed readings."""

from __future__ import annotations

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, struct, when, window
from pyspark.sql.streaming import StreamingQuery

from gaugeline.functions.readings import (
    INPUT_ORDER,
    has_finite_value,
    measurement_time_utc,
    quality_or_default,
    thing_name,
)
from gaugeline.functions.times import HOUR, seconds_between
from gaugeline.sinks.output import JobOutput
from gaugeline.sinks.tables import DAY_COLUMN, HOUR_COLUMN, with_day_partition
from gaugeline.skew.series import MergeableAggregate, OrderedSeries
from gaugeline.streaming.first_seen import append_first_seen
from gaugeline.streaming.runner import MicroBatch, for_each_batch, for_each_update

# Deduplication key: readings that match on these columns are the same measurement.
MEASUREMENT_KEY = ["sensor_id", "instant", "unit", "value", "quality"]

_WINDOW_SERIES_KEY = ["thing_name", "observed_property", "unit"]


def stream_drop_repeats(
    readings: DataFrame, out: JobOutput, every: str | None = None
) -> StreamingQuery:
    """Append deduplicated measurements to ``measurements``. Corrections count as new measurements."""

    def append_measurements(batch_df: DataFrame, batch: MicroBatch) -> None:
        measurement_log = out.log("measurements", HOUR_COLUMN)
        append_first_seen(
            measurement_log, batch_df, MEASUREMENT_KEY, "instant", batch.run
        )

    measurements = _to_measurements(readings).select(MEASUREMENT_KEY)
    return for_each_batch(measurements, out, "measurements", append_measurements, every)


def stream_window_stats(
    readings: DataFrame,
    out: JobOutput,
    every: str | None = None,
    window_duration: str = "3 hours",
    slide_duration: str = "1 hour",
) -> StreamingQuery:
    """Maintain ``windows``: sliding-window statistics of finite values by asset, property and unit.

    Each micro-batch appends partial aggregates without reading earlier results, however late its
    readings are. ``read_current_windows`` merges the partial aggregates.
    """
    finite_readings = readings.filter(has_finite_value()).select(
        thing_name().alias("thing_name"),
        *_WINDOW_SERIES_KEY[1:],
        measurement_time_utc().alias("instant"),
        "value",
    )

    def append_partial_aggregates(batch_df: DataFrame, batch: MicroBatch) -> None:
        window_start = window("instant", window_duration, slide_duration).start.alias(
            "window_start"
        )
        batch_stats = batch_df.groupBy(*_WINDOW_SERIES_KEY, window_start).agg(
            count("*").alias("readings"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("mean_value"),
        )
        partials = with_day_partition(batch_stats, "window_start")
        key_columns = [*_WINDOW_SERIES_KEY, "window_start"]
        out.log("windows", DAY_COLUMN).complete_run(partials, key_columns, batch.run)

    return for_each_batch(
        finite_readings, out, "windows", append_partial_aggregates, every
    )


def read_current_windows(
    out: JobOutput, days: Collection[str] | None = None
) -> DataFrame:
    """Return the current statistics per window, optionally only for windows starting on ``days``."""
    weighted_sum = F.sum(col("mean_value") * col("readings"))
    partials = out.log("windows", DAY_COLUMN).read(days)
    return partials.groupBy(*_WINDOW_SERIES_KEY, "window_start").agg(
        F.sum("readings").alias("readings"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        (weighted_sum / F.sum("readings")).alias("mean_value"),
    )


def stream_sensor_state(
    readings: DataFrame,
    out: JobOutput,
    every: str | None = None,
    silent_after: timedelta = timedelta(hours=3),
) -> StreamingQuery:
    """Maintain ``sensor_state``: each sensor's latest finite value and whether it is inactive.

    Inactivity is measured against the latest arrival across all sensors, not wall-clock time.
    """
    state = out.snapshot("sensor_state")
    measurement = struct(
        measurement_time_utc().alias("instant"),
        *INPUT_ORDER,
        "value",
        "unit",
        quality_or_default().alias("quality"),
    )
    sensor_stats = readings.groupBy("sensor_id").agg(
        count("*").alias("readings"),
        F.max("received_at").alias("last_received_at"),
        F.max(when(has_finite_value(), measurement)).alias("newest"),
    )

    def upsert_state(updates: DataFrame, batch: MicroBatch) -> None:
        new_state = updates.select("*", "newest.*").drop("newest", *INPUT_ORDER)
        if batch.number:
            previous_state = state.read(batch.number - 1).drop("silent")
            new_state = new_state.unionByName(
                previous_state.join(updates, "sensor_id", "anti")
            )
        latest_arrival = new_state.agg(F.max("last_received_at")).scalar()
        is_silent = col("last_received_at") < latest_arrival - silent_after
        state.replace(new_state.withColumn("silent", is_silent), batch.number)

    return for_each_update(sensor_stats, out, "sensor_state", upsert_state, every)


def stream_late_readings(
    readings: DataFrame,
    out: JobOutput,
    every: str | None = None,
    late_after: timedelta = HOUR,
) -> StreamingQuery:
    """Append all rows to ``readings`` and record the late-arriving ones in ``late_readings``.

    A reading is late if its event time is more than ``late_after`` behind that of a previously
    received reading from the same sensor. The input stream must be ordered by ``received_at``.
    """
    high_water_marks = out.snapshot("high_water_marks")

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        reading_log = out.log("readings")
        reading_log.complete_run(batch_df, INPUT_ORDER, batch.run)
        timeline = reading_log.read_run(batch.run).select(
            *INPUT_ORDER,
            "sensor_id",
            "received_at",
            measurement_time_utc().alias("instant"),
        )
        if batch.number:
            timeline = timeline.unionByName(
                high_water_marks.read(batch.number - 1), allowMissingColumns=True
            )
        late_readings = _find_late_readings(timeline, late_after)
        out.log("late_readings").complete_run(late_readings, INPUT_ORDER, batch.run)
        high_water_marks.replace(_compute_high_water_marks(timeline), batch.number)

    return for_each_batch(readings, out, "late_readings", process_batch, every)


def _to_measurements(readings: DataFrame) -> DataFrame:
    # Adding zero normalises -0.0 to 0.0, so that both are stored identically.
    return readings.filter(has_finite_value()).withColumns(
        {
            "instant": measurement_time_utc(),
            "value": col("value") + 0.0,
            "quality": quality_or_default(),
        }
    )


def _find_late_readings(timeline: DataFrame, late_after: timedelta) -> DataFrame:
    # Readings with the same arrival time are sorted by event time, so none can make another late.
    series = OrderedSeries.of(
        timeline, ["sensor_id"], ["received_at", "instant", *INPUT_ORDER]
    )
    with_running_max = series.with_running(
        newest_known=MergeableAggregate.max(col("instant"))
    ).rows
    is_late = col("instant") < col("newest_known") - late_after
    return with_running_max.filter(isnotnull("batch_id") & is_late).select(
        *INPUT_ORDER,
        "sensor_id",
        "instant",
        "newest_known",
        seconds_between(col("instant"), col("newest_known")).alias("behind_s"),
    )


def _compute_high_water_marks(timeline: DataFrame) -> DataFrame:
    """Return each sensor's maximum event time at, and before, the stream's latest arrival time.

    The two are tracked separately because the next micro-batch may contain more rows with that
    same arrival time.
    """
    latest_arrival = timeline.agg(F.max("received_at")).scalar()
    return (
        timeline.withColumn("is_last", col("received_at") == latest_arrival)
        .groupBy("sensor_id", "is_last")
        .agg(
            F.max("received_at").alias("received_at"), F.max("instant").alias("instant")
        )
        .drop("is_last")
    )
