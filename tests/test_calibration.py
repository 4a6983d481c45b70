"""Tests for recalibrating sensor readings from field checks."""

import math

import pytest

from gaugeline.jobs.calibration import recalibrate_series
from gaugeline.operators.calibration import validate_calibration_checks
from tests.support.compare import collect_dicts, collect_sorted_tuples
from tests.support.rows import at, make_df, reading, make_unit_rule


def make_field_checks_df(spark, *checks):
    """Build a field checks DataFrame from (sensor, minute, shown value, reference value) tuples."""
    rows = [
        {"check_id": check_id, "sensor_id": sensor, "checked_at": at(minute)}
        | {"shown_value": shown, "reference_value": reference}
        for check_id, (sensor, minute, shown, reference) in enumerate(checks)
    ]
    return make_df(spark, "field_checks", rows)


def test_invalid_check_reports_first_validation_failure(spark):
    cases = [
        (("a", 0, 1.0, 2.0), None),
        (("a", 1, -4.0, -2.0), None),
        (("a", 2, math.nextafter(2, 3), 1.0), "implausible_gain"),
        (("a", 3, 1.0, -0.0), "zero_reference"),
        (("a", 4, None, 1.0), "not_finite"),
        (("a", 5, math.inf, math.inf), "not_finite"),
        (("a", 6, 1.0, 1.0), "superseded"),
        (("a", 6, 1.5, 1.0), None),
        (("a", 6, 15.0, 1.0), "implausible_gain"),
    ]
    validated = validate_calibration_checks(
        make_field_checks_df(spark, *[check for check, _ in cases])
    )
    assert collect_sorted_tuples(validated, "check_id", "fault") == list(
        enumerate(fault for _, fault in cases)
    )


def test_gain_is_interpolated_between_checks_and_forward_filled(spark, out):
    rows = [reading(minute, value=6, minute=minute) for minute in (9, 10, 20, 40, 1000)]
    rows += [reading(2000, value=3, minute=20), reading(2001, minute=30, quality="bad")]
    readings = make_df(spark, "readings", [*rows, reading(2002, 0, "A", 6, minute=20)])
    checks = [
        ("a", 10, 1.0, 2.0),
        ("a", 10, 1.0, 2.0),
        ("a", 40, 4.0, 2.0),
        ("b", 0, 9.0, 0.0),
    ]
    rules = make_df(
        spark, "unit_rules", [make_unit_rule(factor=2.0, base_unit="half bar")]
    )

    corrected = recalibrate_series(
        readings, rules, make_field_checks_df(spark, *checks), out
    )
    assert collect_sorted_tuples(corrected.drop("base_unit")) == [
        ("A", at(20), 12, 1, "unchecked", 12),
        ("a", at(9), 12, 1, "unchecked", 12),
        ("a", at(10), 12, 0.5, "interpolated", 24),
        ("a", at(20), 6, 1, "interpolated", 6),
        ("a", at(40), 12, 2, "carried", 6),
        ("a", at(1000), 12, 2, "carried", 6),
    ]
    assert collect_sorted_tuples(
        out.snapshot("unusable_checks").read(), "check_id"
    ) == [(0,), (3,)]
    calibrated, uncalibrated = collect_dicts(
        out.snapshot("sensor_accuracy").read().orderBy("sensor_id")
    )
    assert calibrated == {
        "sensor_id": "a",
        "checks": 3,
        "usable_checks": 2,
        "last_checked_at": at(40),
        "last_gain": 2,
        "mean_gain": 1.25,
        "worst_error": 1,
        "rms_error": pytest.approx(math.sqrt(2.5)),
        "drift_per_day": pytest.approx(72),
    }
    assert (
        uncalibrated["checks"],
        uncalibrated["usable_checks"],
        uncalibrated["mean_gain"],
    ) == (1, 0, None)
