"""Day-ahead forecast of the hourly flow at every flow meter.

Flow has daily seasonality, but storms and pump stops skew a plain mean. Three daily profiles are
compared: each is fitted with the last day of history held out and evaluated on that day. The best
method across the fleet is then refitted on the full history.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    hour,
    lit,
    median,
    sequence,
    timestamp_add,
    try_divide,
    when,
)

from gaugeline.functions.times import start_of_day

# The mean for the hour of day, its median, and the median including the two adjacent hours.
METHODS = ["baseline", "median", "smoothed_median"]


def choose_method(hourly: DataFrame, day: date) -> str:
    """Return the method with the lowest absolute error on the previous day; the simpler on ties."""
    backtest = _predict_all_methods(hourly, day - timedelta(days=1), min_hours=24)
    errors = backtest.agg(
        *[_total_absolute_error(method) for method in METHODS]
    ).first()
    return min(zip(METHODS, errors), key=lambda pair: pair[1] or 0.0)[0]


def forecast_hourly_flow(
    hourly: DataFrame, day: date, method: str, min_hours: int = 48
) -> DataFrame:
    """Forecast 24 hours for each sensor with ``min_hours`` of history, with actuals where known."""
    return _predict_all_methods(hourly, day, min_hours).select(
        "sensor_id",
        timestamp_add("HOUR", "hour", start_of_day(lit(day))).alias("hour_start"),
        "actual",
        "baseline",
        greatest(method, lit(0.0)).alias("forecast"),
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Sum the absolute errors of the forecast and the baseline over hours with an actual flow."""
    return forecasts.agg(
        count("actual").alias("hours"),
        _total_absolute_error("forecast").alias("forecast_error"),
        _total_absolute_error("baseline").alias("baseline_error"),
        try_divide(
            _total_absolute_error("forecast"), _total_absolute_error("baseline")
        ).alias("error_ratio"),
    )


def _total_absolute_error(prediction_col: str) -> Column:
    return F.sum(F.abs(col(prediction_col) - col("actual")))


def _predict_all_methods(hourly: DataFrame, day: date, min_hours: int) -> DataFrame:
    """Predict each hour of ``day`` with every method, using only the history before that day."""
    flows = hourly.select(
        "sensor_id",
        col("hour_start").cast("date").alias("day"),
        hour("hour_start").alias("hour"),
        col("mean").alias("flow"),
    )
    # A sensor has one row per hour, so the length of the history bounds each median's group size.
    shifted = flows.filter(col("day") <= day).withColumn(
        "shift", explode(lit([-1, 0, 1]))
    )
    past_flow = when(col("day") < day, col("flow"))
    same_hour_flow = when(col("shift") == 0, past_flow)
    actual = when((col("shift") == 0) & (col("day") == day), col("flow"))
    by_hour = shifted.groupBy("sensor_id", expr("pmod(hour + shift, 24) AS hour")).agg(
        avg(same_hour_flow).alias("baseline"),
        median(same_hour_flow).alias("median"),
        median(past_flow).alias("smoothed_median"),
        F.max(actual).alias("actual"),
    )
    return (
        flows.filter(col("day") < day)
        .groupBy("sensor_id")
        .agg(count("*").alias("hours"), avg("flow").alias("overall"))
        .filter(col("hours") >= min_hours)
        .withColumn("hour", explode(sequence(lit(0), lit(23))))
        .join(by_hour, ["sensor_id", "hour"], "left")
        .withColumns({method: coalesce(method, "overall") for method in METHODS})
    )
