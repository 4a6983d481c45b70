"""Detect the sensor at a station whose calibration drifts relative to the other three.

Drift is modelled as a ramp: zero error until some hour, then an error that grows linearly. For
every role and every candidate start hour, the role is regressed on the other three and the ramp.
The pair whose ramp has the largest t-statistic is the most likely explanation. A real change in
operation moves all four quantities together and leaves no residual for the ramp to explain.

All these regressions can be derived from the station's covariance and from sums over the hours
after each start, so evaluating every start takes a single pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    desc,
    greatest,
    inline,
    lit,
    sqrt,
    when,
)

from gaugeline.functions.payloads import build_struct
from gaugeline.functions.times import DAY, seconds_between
from gaugeline.models import stations
from gaugeline.operators.pumps import PUMP_ROLES
from gaugeline.skew.lookup import lookup
from gaugeline.workspace import stage

# Far above the usual critical values: hundreds of ramps are tested, and hours are autocorrelated.
T_THRESHOLD = 8.0


def detect_sensor_drift(
    hourly: DataFrame,
    installations: DataFrame,
    min_hours: int = 48,
    min_ramp_hours: int = 12,
    threshold: float = T_THRESHOLD,
) -> DataFrame:
    """Return one row per pump sensor of each station that has a model, with a ``drifting`` flag.

    For a drifting sensor, ``began_at`` is the start of the ramp, ``drift_per_day`` its slope in
    base units and ``current_error`` its value at the last hour. At most one role per station is
    flagged; sensors with the same role get the same result.
    """
    # Isolated spikes would inflate the covariance and mask drift, so refit without the outliers.
    scored = stations.with_scores(
        hourly, stations.fit_normal_behaviour(hourly, min_hours)
    )
    inliers = stage(
        scored.filter(col("score") <= stations.ANOMALY_THRESHOLD).select(hourly.columns)
    )
    models = stations.fit_normal_behaviour(inliers, min_hours).filter(
        "precision IS NOT NULL"
    )
    with_model = lookup(inliers, models, ["station_id"], ["hour_start"], "inner")

    best_ramps = (
        _fit_ramps(with_model, min_ramp_hours)
        .groupBy("station_id", "running_hours")
        .agg(array(*[F.max(f"{role}_ramp") for role in PUMP_ROLES]).alias("ramps"))
    )
    role_results = best_ramps.select(
        "*", array_max("ramps")["sensor_role"].alias("suspect"), inline("ramps")
    ).drop("ramps")
    is_drifting = (col("sensor_role") == col("suspect")) & (col("t_score") >= threshold)
    detail_columns = ["began_at", "drift_per_day", "current_error"]
    sensors = lookup(
        installations,
        role_results,
        ["station_id", "sensor_role"],
        ["sensor_id"],
        "inner",
    )
    return sensors.select(
        "sensor_id",
        "station_id",
        "sensor_role",
        "running_hours",
        "t_score",
        is_drifting.alias("drifting"),
        *[when(is_drifting, col(name)).alias(name) for name in detail_columns],
    )


def _fit_ramps(with_model: DataFrame, min_ramp_hours: int) -> DataFrame:
    """Fit a ramp for each role and candidate start hour."""
    # A station has one row per hour, so the length of the history bounds the partition size.
    window = Window.partitionBy("station_id").orderBy(desc("hour_start"))
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    age_s = seconds_between(col("hour_start"), F.max("hour_start").over(window))
    age = col("age")
    n_hours = col("running_hours")

    def ramp_sum(weight: Column) -> Column:
        """Sum ``weight`` times the ramp, whose value at a later hour is the difference in age."""
        return age * F.sum(weight).over(window) - F.sum(weight * age).over(window)

    total = ramp_sum(lit(1.0))
    sum_of_squares = age * total - ramp_sum(age)
    moments = with_model.withColumn("age", age_s / DAY.total_seconds()).withColumns(
        {
            "ramp_hours": count("*").over(window) - 1,
            "ramp_variance": (sum_of_squares - total * total / n_hours) / (n_hours - 1),
            "with_ramp": array(
                *[
                    ramp_sum(deviation) / (n_hours - 1)
                    for deviation in stations.deviations_from_mean()
                ]
            ),
        }
    )

    ramp_covariances = [col("with_ramp")[index] for index in range(len(PUMP_ROLES))]
    weights = [col("weights")[index] for index in range(len(PUMP_ROLES))]
    regressed = (
        moments.filter(col("ramp_hours") >= min_ramp_hours)
        .withColumn("weights", array(*stations.multiply_by_precision(ramp_covariances)))
        .withColumn(
            "unexplained",
            col("ramp_variance") - stations.dot(ramp_covariances, weights),
        )
    )
    fits = {}
    for index, (role, weight) in enumerate(zip(PUMP_ROLES, weights)):
        noise = col("precision")[index][index] * greatest("unexplained", lit(1e-12))
        slope = weight / (noise + weight * weight)
        fits[f"{role}_ramp"] = build_struct(
            t_score=F.abs(weight) * sqrt((n_hours - len(PUMP_ROLES) - 1) / noise),
            sensor_role=role,
            began_at=col("hour_start"),
            drift_per_day=slope,
            current_error=slope * age,
        )
    return regressed.withColumns(fits)
