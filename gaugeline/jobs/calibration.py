"""Publish archived readings recalibrated using field checks. The archive is not modified."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gaugeline.operators import calibration
from gaugeline.sinks.output import JobOutput
from gaugeline.workspace import stage


def recalibrate_series(
    readings_df: DataFrame,
    unit_rules_df: DataFrame,
    field_checks_df: DataFrame,
    out: JobOutput,
) -> DataFrame:
    """Write ``unusable_checks``, ``sensor_accuracy`` and ``corrected_series``; return the last."""
    validated_df = stage(calibration.validate_calibration_checks(field_checks_df))
    out.publish("unusable_checks", validated_df.filter("fault IS NOT NULL"))
    out.publish("sensor_accuracy", calibration.accuracy_report(validated_df))
    corrected_df = calibration.recalibrate(
        readings_df, unit_rules_df, validated_df.filter("fault IS NULL")
    )
    return out.publish("corrected_series", corrected_df)
