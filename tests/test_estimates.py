"""Tests that approximate aggregations stay within their error bounds."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from gaugeline.operators import estimates
from gaugeline.plans import summaries
from gaugeline.plans.sql import prepend_ctes
from tests.support.compare import collect_dicts, run_sql


@pytest.fixture(params=["sample_folder", "awkward_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(estimated_rows, groups, keys, count_column, quantiles, rank_error):
    assert len(estimated_rows) == len(groups)
    values_by_key = {
        tuple(group[key] for key in keys): sorted(group["values"]) for group in groups
    }
    for row in estimated_rows:
        values = values_by_key[tuple(row[key] for key in keys)]
        assert row[count_column] == len(values)
        assert [row[column] for column in quantiles] == sorted(
            row[column] for column in quantiles
        )
        for column, probability in quantiles.items():
            lower_rank = bisect_left(values, row[column])
            upper_rank = bisect_right(values, row[column])
            assert lower_rank < upper_rank
            assert lower_rank <= (probability + rank_error) * len(values) + 1
            assert upper_rank >= (probability - rank_error) * len(values) - 1


def test_value_quantiles(spark, folder):
    groups = run_sql(
        folder,
        """SELECT observed_property, unit, list(value) AS "values"
           FROM readings WHERE isfinite(value) GROUP BY ALL""",
    )
    quantiles = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
    estimated_rows = collect_dicts(summaries.approx_value_quantiles(spark, folder))
    assert_quantiles(
        estimated_rows,
        groups,
        ["observed_property", "unit"],
        "readings",
        quantiles,
        0.002,
    )


def test_delivery_delay_quantiles(spark, folder):
    delays_sql = """
        SELECT observed_property, received_at::DATE AS utc_day,
               list((epoch_us(accepted_at) - epoch_us(instant)) / 1e6) AS "values"
        FROM timed_readings
        JOIN (SELECT batch_id, pos, min(sent_at) AS accepted_at
              FROM logged_attempts WHERE ok GROUP BY ALL)
        USING (batch_id, pos) GROUP BY ALL"""
    quantiles = {"p50_s": 0.5, "p95_s": 0.95, "p99_s": 0.99}
    estimated_rows = collect_dicts(summaries.approx_delivery_delay(spark, folder))
    groups = run_sql(folder, prepend_ctes(delays_sql))
    assert_quantiles(
        estimated_rows,
        groups,
        ["observed_property", "utc_day"],
        "delivered",
        quantiles,
        0.005,
    )


def test_fleet_activity(spark, folder):
    counts_sql = """
        SELECT DISTINCT observed_property, received_at::DATE AS utc_day,
               count(*) OVER day AS readings,
               count(DISTINCT sensor_id) OVER day AS sensors,
               count(DISTINCT (sensor_id, instant)) OVER day AS measurements,
               count(DISTINCT sensor_id) OVER so_far AS sensors_to_date,
               count(DISTINCT (sensor_id, instant)) OVER so_far AS measurements_to_date
        FROM timed_readings
        WINDOW day AS (PARTITION BY observed_property, received_at::DATE),
               so_far AS (PARTITION BY observed_property ORDER BY received_at::DATE)
        ORDER BY ALL"""
    estimated_df = summaries.approx_fleet_activity(spark, folder).orderBy(
        "observed_property", "utc_day"
    )
    for row, exact_row in zip(
        estimated_df.collect(), run_sql(folder, prepend_ctes(counts_sql)), strict=True
    ):
        expected = tuple(exact_row.values())
        assert row[:3] == expected[:3]
        assert row[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_estimates_activity_for_date_range_from_stored_sketches(
    spark, sample_folder, out
):
    summaries.approx_fleet_activity(spark, sample_folder, out.folder)
    sketches_df = out.snapshot("daily_sketches").read()
    activity_df = estimates.estimate_activity_between(
        sketches_df, date(2026, 3, 27), date(2026, 3, 30)
    )
    counts_sql = """
        SELECT observed_property, count(DISTINCT (sensor_id, instant)) AS measurements
        FROM timed_readings
        WHERE received_at::DATE BETWEEN '2026-03-27' AND '2026-03-30' GROUP BY ALL"""
    expected = dict(
        row.values() for row in run_sql(sample_folder, prepend_ctes(counts_sql))
    )
    estimated = dict(activity_df.select("observed_property", "measurements").collect())
    assert estimated == pytest.approx(expected, rel=0.05)
