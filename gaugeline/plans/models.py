"""Plans that fit, store and apply the models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gaugeline.models import drift, forecast, profiles, quality, stations
from gaugeline.operators.points import clean_series, filter_by_roles
from gaugeline.operators.pumps import running_hours
from gaugeline.operators.summaries import hourly_means
from gaugeline.sinks.output import JobOutput
from gaugeline.sources.tables import Tables
from gaugeline.workspace import stage


def fit_pump_curves(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Fit and store each station's flow as a function of pump speed and pressure lift."""
    curves = stations.fit_pump_curves(_load_running_hours(Tables(spark, folder)))
    return JobOutput.at(spark, out).publish("pump_curves", curves)


def pump_anomaly_scores(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Store a baseline model per station and score each hour to detect blockages and leaks."""
    hours = stage(_load_running_hours(Tables(spark, folder)))
    models = JobOutput.at(spark, out).publish(
        "station_models", stations.fit_normal_behaviour(hours)
    )
    return stations.anomaly_scores(hours, models)


def detect_sensor_drift(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Detect sensors that drift relative to the rest of their station, and when the drift began."""
    tables = Tables(spark, folder)
    drift_results = drift.detect_sensor_drift(
        stage(_load_running_hours(tables)), tables.installations
    )
    return JobOutput.at(spark, out).publish("sensor_drift", drift_results)


def predict_reading_quality(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    day: date = date(2026, 3, 31),
) -> DataFrame:
    """Predict how likely unflagged readings are to be bad, using existing quality flags as labels.

    The model is trained on flags received before ``day``, unless ``out`` already has one for that
    day. It is stored as ``usual_values`` and ``rates`` in the folder ``quality_model_<day>``. Later
    flags form the test set, and the evaluation is written to ``quality_report``.
    """
    tables = Tables(spark, folder)
    output = JobOutput.at(spark, out)
    model_output = JobOutput(spark, f"{output.folder}/quality_model_{day}")
    baselines = model_output.snapshot("usual_values")
    model = model_output.snapshot("rates")
    if not model.exists():
        baselines.replace(quality.compute_baselines(tables.readings))
    features = quality.extract_features(
        tables.readings, baselines.read(), tables.unit_rules
    )
    if not model.exists():
        model.replace(quality.train(features, day))
    scores = output.publish(
        "quality_scores", quality.score(features, model.read(), day)
    )
    output.publish("quality_report", quality.evaluate(scores))
    return scores


def forecast_hourly_flow(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    day: date = date(2026, 4, 1),
) -> DataFrame:
    """Forecast each flow meter's hourly flow for ``day`` from the preceding days.

    ``forecast_report`` records the selected method and compares its error with the baseline's.
    """
    output = JobOutput.at(spark, out)
    hourly = stage(hourly_means(_load_flow_points(Tables(spark, folder))))
    method = forecast.choose_method(hourly, day)
    forecasts = output.publish(
        "forecasts", forecast.forecast_hourly_flow(hourly, day, method)
    )
    report = forecast.forecast_errors(forecasts).withColumn("method", lit(method))
    output.publish("forecast_report", report)
    return forecasts


def cluster_flow_profiles(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Group the flow meters into four clusters by daily profile and store the centroids."""
    daily_profiles = stage(
        profiles.daily_profiles(_load_flow_points(Tables(spark, folder)))
    )
    assignments, centroids = profiles.cluster_profiles(daily_profiles)
    JobOutput.at(spark, out).publish("cluster_profiles", centroids)
    return assignments


def _load_running_hours(tables: Tables) -> DataFrame:
    return running_hours(tables.readings, tables.installations, tables.unit_rules)


def _load_flow_points(tables: Tables) -> DataFrame:
    flow_readings = filter_by_roles(tables.readings, tables.installations, "flow")
    return clean_series(flow_readings, tables.unit_rules).rows
