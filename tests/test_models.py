"""Tests for the models against NumPy, synthetic ground truth and held-out data."""

import itertools
import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from gaugeline.models import drift, forecast, profiles, quality, stations
from gaugeline.operators.clipping import clipped_sensor_ranges
from gaugeline.operators.pumps import PUMP_ROLES
from gaugeline.plans import models
from gaugeline.plans.sql import prepend_ctes
from gaugeline.sources.tables import Tables
from tests.support.compare import (
    assert_same_rows,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)
from tests.support.rows import at, make_df, reading, write_tables

HOURS_SCHEMA = "station_id long, hour_start timestamp_ntz, " + ", ".join(
    f"{role} double" for role in PUMP_ROLES
)
FORECAST_DAY = date(2026, 4, 1)
TEST_FROM = date(2026, 3, 31)


def generate_station_hours(seed, num_hours=168):
    """Generate hourly inlet, outlet, speed and flow values driven by two latent factors."""
    rng = np.random.default_rng(seed)
    latent_factors = rng.normal(size=(num_hours, 2))
    loadings = np.array([[0.05, 0.2, 60, 9], [0.04, -0.1, 25, 8]])
    noise = rng.normal(size=(num_hours, 4)) * [0.004, 0.01, 4, 0.6]
    return [0.8, 2.5, 900, 60] + latent_factors @ loadings + noise


def make_hours_df(spark, samples_by_station):
    rows = [
        (station, at(60 * hour), *map(float, values))
        for station, samples in samples_by_station.items()
        for hour, values in enumerate(samples)
    ]
    return spark.createDataFrame(rows, HOURS_SCHEMA)


def replace_column(samples, index, values):
    result = samples.copy()
    result[:, index] = values
    return result


def mahalanobis(samples):
    centred = samples - samples.mean(axis=0)
    return np.einsum("ij,jk,ik->i", centred, np.linalg.inv(np.cov(samples.T)), centred)


@pytest.fixture(scope="module")
def odd_stations():
    valid_samples = generate_station_hours(0)
    return {
        1: valid_samples,
        2: replace_column(valid_samples, 2, 900.0),
        3: replace_column(
            valid_samples, 2, 400 * (valid_samples[:, 1] - valid_samples[:, 0])
        ),
        4: valid_samples[:23],
    }


def test_pump_curves_match_least_squares_or_are_null(spark, odd_stations):
    inlet, outlet, speed, flow = odd_stations[1].T
    design_matrix = np.column_stack([np.ones(168), speed, outlet - inlet])
    coefficients, (rss,), *_ = np.linalg.lstsq(design_matrix, flow)
    valid_fit, *degenerate_fits = collect_sorted_tuples(
        stations.fit_pump_curves(make_hours_df(spark, odd_stations))
    )
    assert valid_fit == pytest.approx(
        (1, 168, *coefficients, 1 - rss / (168 * flow.var()))
    )
    assert degenerate_fits == [
        (2, 168, None, None, None, None),
        (3, 168, None, None, None, None),
    ]


def test_anomaly_scores_match_numpy_or_are_null(spark, odd_stations):
    with_outlier = odd_stations[1].copy()
    with_outlier[50, 3] -= 12
    hours_df = make_hours_df(spark, {**odd_stations, 1: with_outlier})
    scores = collect_sorted_tuples(
        stations.anomaly_scores(hours_df, stations.fit_normal_behaviour(hours_df))
    )
    assert [row[2] for row in scores[:168]] == pytest.approx(mahalanobis(with_outlier))
    assert [row[1] for row in scores if row[3]] == [at(60 * 50)]
    assert {(row[0], *row[2:]) for row in scores[168:]} == {
        (2, None, None),
        (3, None, None),
    }


def test_anomaly_scores_match_numpy_on_sample_data(spark, sample_folder, out):
    hours_sql = """SELECT station_id, list([inlet, outlet, speed, flow] ORDER BY hour_start) AS hours
               FROM pumping_hours GROUP BY ALL HAVING count(*) >= 48 ORDER BY station_id"""
    station_samples = [
        np.array(row["hours"])
        for row in run_sql(sample_folder, prepend_ctes(hours_sql))
    ]
    scores = collect_sorted_tuples(
        models.pump_anomaly_scores(spark, sample_folder, out.folder)
    )
    assert [row[2] for row in scores] == pytest.approx(
        np.concatenate([mahalanobis(samples) for samples in station_samples])
    )
    assert out.snapshot("station_models").read().count() == len(station_samples) > 0


def test_detects_sensor_and_onset_of_injected_drift(spark):
    days_since_onset = np.maximum(np.arange(168) - 72, 0) / 24
    slopes = [0.02, -0.06, 15, -3]
    samples_by_station = {
        station: generate_station_hours(station) for station in range(12)
    }
    for station, slope in enumerate(slopes):
        samples_by_station[station][:, station] += slope * days_since_onset
    # Isolated spikes and a real upward trend in station load must not be flagged as drift.
    samples_by_station[0][30, 0] = samples_by_station[4][160, 3] = 5
    samples_by_station[5] += np.outer(days_since_onset, [0.05, 0.2, 60, 9])

    installations = [
        {
            "sensor_id": f"{station_id}{role}",
            "station_id": station_id,
            "sensor_role": role,
        }
        for station_id in samples_by_station
        for role in PUMP_ROLES
    ]
    drift_df = drift.detect_sensor_drift(
        make_hours_df(spark, samples_by_station),
        make_df(spark, "installations", installations),
    )
    rows = drift_df.orderBy("station_id").collect()
    drifting_rows = [row for row in rows if row.drifting]
    assert len(rows) == len(installations)
    assert [(row.station_id, row.sensor_role) for row in drifting_rows] == list(
        enumerate(PUMP_ROLES)
    )
    assert [row.drift_per_day for row in drifting_rows] == pytest.approx(
        slopes, rel=0.2
    )
    assert all(
        abs(row.began_at - at(60 * 72)) <= timedelta(hours=12) for row in drifting_rows
    )


def test_drift_is_rare_in_sample_data(spark, sample_folder):
    drift_df = models.detect_sensor_drift(spark, sample_folder)
    assert drift_df.filter("drifting").count() < 0.1 * drift_df.count()


def test_forecast_beats_baseline_on_held_out_day(spark, sample_folder, out):
    hourly_sql = """SELECT sensor_id, date_trunc('hour', instant) AS hour_start, avg(base_value) AS flow
                FROM station_points WHERE sensor_role = 'flow' GROUP BY ALL"""
    flows = {
        (r["sensor_id"], r["hour_start"]): r["flow"]
        for r in run_sql(sample_folder, prepend_ctes(hourly_sql))
    }
    expected = []
    for sensor in {sensor for sensor, _ in flows}:
        history = {
            ts: flow
            for (sensor_id, ts), flow in flows.items()
            if sensor_id == sensor and ts.date() < FORECAST_DAY
        }
        for hour in range(24 if len(history) >= 48 else 0):
            start = datetime(2026, 4, 1, hour)
            same_hour_flows = [flow for ts, flow in history.items() if ts.hour == hour]
            baseline_flows = same_hour_flows or list(history.values())
            row = {
                "sensor_id": sensor,
                "hour_start": start,
                "actual": flows.get((sensor, start)),
            }
            expected.append(
                {**row, "baseline": sum(baseline_flows) / len(baseline_flows)}
            )

    forecasts_df = models.forecast_hourly_flow(spark, sample_folder, out.folder)
    assert_same_rows(collect_dicts(forecasts_df.drop("forecast")), expected)
    eval_rows = forecasts_df.dropna().collect()
    forecast_error = sum(abs(row.forecast - row.actual) for row in eval_rows)
    error_ratio = forecast_error / sum(
        abs(row.baseline - row.actual) for row in eval_rows
    )
    assert out.snapshot("forecast_report").read().first().error_ratio == pytest.approx(
        error_ratio
    )
    assert error_ratio < 1


def test_forecast_avoids_data_leakage_and_fills_missing_hours(spark):
    def make_hourly_flow_df(future_flow):
        hour_starts = [
            datetime(2026, 3, 27) + timedelta(hours=hour) for hour in range(7 * 24)
        ]
        rows = [
            (sensor, start, future_flow if start.date() >= FORECAST_DAY else flow)
            for sensor, flow, hours_per_day in [
                ("half days", 5.0, 12),
                ("backflow", -1.0, 24),
                ("too new", 1.0, 9),
            ]
            for start in hour_starts
            if start.hour < hours_per_day
        ]
        return spark.createDataFrame(
            rows, "sensor_id string, hour_start timestamp_ntz, mean double"
        )

    for future_flow in (0.0, 1e6):
        method = forecast.choose_method(make_hourly_flow_df(future_flow), FORECAST_DAY)
        forecasts_df = forecast.forecast_hourly_flow(
            make_hourly_flow_df(future_flow), FORECAST_DAY, method
        )
        expected = [("backflow", 0)] * 24 + [("half days", 5)] * 24
        assert collect_sorted_tuples(forecasts_df, "sensor_id", "forecast") == expected


def test_quality_model_detects_bad_readings_on_held_out_days(spark, sample_folder, out):
    scores_df = models.predict_reading_quality(spark, sample_folder, out.folder)
    expected_sql = """
        SELECT batch_id, pos, if(quality IS NULL, 'unlabelled', 'test') AS subset,
               quality = 'bad' AS is_bad
        FROM readings WHERE isfinite(value)
        AND (quality IS NULL OR quality IN ('good', 'bad') AND received_at >= '2026-03-31')"""
    assert_same_rows(
        collect_dicts(scores_df.drop("p_bad")), run_sql(sample_folder, expected_sql)
    )
    rows = scores_df.collect()
    assert all(0 <= row.p_bad <= 1 for row in rows)
    bad_scores, good_scores = (
        [row.p_bad for row in rows if row.is_bad is label] for label in (True, False)
    )
    roc_auc = (np.sign(np.subtract.outer(bad_scores, good_scores)).mean() + 1) / 2
    assert roc_auc >= 0.9
    assert out.snapshot("quality_report").read().first().roc_auc == pytest.approx(
        roc_auc
    )


def test_quality_scores_are_independent_of_test_labels_and_partitioning(
    spark, awkward_folder
):
    tables = Tables(spark, awkward_folder)
    test_from = date(2026, 3, 29)

    def train_and_score(readings_df):
        features_df = quality.extract_features(
            readings_df, quality.compute_baselines(readings_df), tables.unit_rules
        )
        return collect_sorted_tuples(
            quality.score(
                features_df, quality.train(features_df, test_from), test_from
            ).drop("is_bad")
        )

    should_flip = (col("received_at").cast("date") >= test_from) & (
        col("quality") == "good"
    )
    flipped_df = tables.readings.withColumn(
        "quality", when(should_flip, "bad").otherwise(col("quality"))
    )
    expected = train_and_score(tables.readings)
    assert train_and_score(flipped_df.repartition(5)) == expected
    assert all(0 <= p_bad <= 1 for *_, p_bad in expected)


def test_saved_quality_model_scores_unlabelled_data(
    spark, sample_folder, tmp_path, out
):
    models.predict_reading_quality(spark, sample_folder, out.folder)
    model = out.snapshot("quality_model_2026-03-31/rates")
    model_files = model.read().inputFiles()
    values = [2 + pos % 5 / 10 for pos in range(40)] + [1.7e308]
    folder = write_tables(
        tmp_path / "in",
        readings=[reading(1, pos, value=v) for pos, v in enumerate(values)],
    )
    scores_df = models.predict_reading_quality(spark, folder, out.folder)
    assert collect_sorted_tuples(scores_df.filter("p_bad > 0.5"), "pos") == [(40,)]
    assert model.read().inputFiles() == model_files


def test_bad_reading_has_same_score_in_isolation_as_in_full_dataset(
    spark, sample_folder, tmp_path, out
):
    bad_scores_df = models.predict_reading_quality(
        spark, sample_folder, out.folder
    ).filter("is_bad")
    readings_df = Tables(spark, sample_folder).readings
    bad_readings_df = readings_df.join(
        bad_scores_df, ["batch_id", "pos"]
    ).dropDuplicates(["sensor_id"])
    rows = collect_dicts(bad_readings_df)
    folder = write_tables(
        tmp_path / "in",
        readings=rows,
        unit_rules=collect_dicts(Tables(spark, sample_folder).unit_rules),
    )
    isolated_scores_df = models.predict_reading_quality(spark, folder, out.folder)
    expected = sorted((row["batch_id"], row["pos"], row["p_bad"]) for row in rows)
    assert (
        rows
        and collect_sorted_tuples(isolated_scores_df, "batch_id", "pos", "p_bad")
        == expected
    )

    other_split_scores_df = models.predict_reading_quality(
        spark, folder, out.folder, date(2026, 3, 1)
    )
    assert (
        collect_sorted_tuples(other_split_scores_df, "batch_id", "pos", "p_bad")
        != expected
    )


def collect_cluster_assignments(spark, vectors, num_partitions=1, **options):
    rows = [(f"s{i:04d}", vector.tolist()) for i, vector in enumerate(vectors)]
    profiles_df = spark.createDataFrame(rows, "sensor_id string, profile array<double>")
    assignments_df, _ = profiles.cluster_profiles(
        profiles_df.repartition(num_partitions), **options
    )
    return collect_sorted_tuples(assignments_df, "sensor_id", "cluster_id", "distance")


def test_clustering_matches_brute_force_optimum_on_small_input(spark):
    vectors = np.random.default_rng(1).normal(1, 0.3, size=(8, 24))

    def compute_inertia(labels):
        return sum(
            vectors[labels == label].var(axis=0).sum() * (labels == label).sum()
            for label in set(labels)
        )

    min_inertia = min(
        compute_inertia(np.array((0, *labels)))
        for labels in itertools.product(range(4), repeat=7)
    )
    assert sum(
        distance**2 for *_, distance in collect_cluster_assignments(spark, vectors)
    ) == pytest.approx(min_inertia)


def test_clustering_finds_rare_pattern_regardless_of_partitioning(spark):
    rng = np.random.default_rng(2)
    labels = [0] * 400 + [1] * 300 + [2] * 200 + [3] * 2
    centroids = rng.normal(1, [[0.3], [0.3], [0.3], [3]], size=(4, 24))
    vectors = centroids[labels] + rng.normal(0, 0.05, size=(len(labels), 24))
    for num_partitions in (1, 7):
        assert [
            row[1]
            for row in collect_cluster_assignments(spark, vectors, num_partitions)
        ] == labels


def test_identical_profiles_form_one_cluster(spark):
    assert collect_cluster_assignments(spark, np.ones((3, 24))) == [
        (f"s000{i}", 0, 0) for i in range(3)
    ]


def test_clusters_flow_profiles_on_sample_data(spark, sample_folder, out):
    profiles_sql = """
        SELECT sensor_id, [mean / list_avg(means) FOR mean IN means] AS profile
        FROM (SELECT sensor_id, list(mean ORDER BY hour) AS means
              FROM (SELECT sensor_id, hour(instant) AS hour, avg(base_value) AS mean
                    FROM station_points WHERE sensor_role = 'flow' GROUP BY ALL) GROUP BY ALL)
        WHERE len(means) = 24 AND list_avg(means) > 0"""
    assignments_df = models.cluster_flow_profiles(spark, sample_folder, out.folder)
    assert_same_rows(
        collect_dicts(assignments_df.select("sensor_id", "profile")),
        run_sql(sample_folder, prepend_ctes(profiles_sql)),
    )
    rows = assignments_df.orderBy("sensor_id").collect()
    assert list(dict.fromkeys(row.cluster_id for row in rows)) == [0, 1, 2, 3]
    for cluster in out.snapshot("cluster_profiles").read().collect():
        members = [row for row in rows if row.cluster_id == cluster.cluster_id]
        assert cluster.mean_profile == pytest.approx(
            np.mean([row.profile for row in members], axis=0)
        )
        assert [row.distance for row in members] == pytest.approx(
            [math.dist(row.profile, cluster.mean_profile) for row in members]
        )


def test_sigma_clipping_matches_numpy(spark):
    rng = np.random.default_rng(4)
    series = {
        "wild": [*rng.normal(5, 1, 300), *(10.0**power for power in range(2, 16))],
        "spiked": [*rng.normal(5, 1, 40), 90.0],
        "constant": [0.1] * 60,
        "single": [3.0],
    }
    expected = []
    for sensor, values in series.items():
        remaining, iterations = np.array(values), 0
        while iterations < 10 and np.ptp(remaining) > 0:
            inliers = remaining[
                abs(remaining - remaining.mean()) <= 3 * remaining.std(ddof=1)
            ]
            if len(inliers) == len(remaining):
                break
            remaining, iterations = inliers, iterations + 1
        expected.append(
            (
                sensor,
                "bar",
                len(values),
                len(remaining),
                iterations,
                remaining.mean(),
                remaining.min(),
                remaining.max(),
            )
        )

    rows = [
        reading(batch_id, pos, sensor, value, pos)
        for batch_id, (sensor, values) in enumerate(series.items())
        for pos, value in enumerate(values)
    ]
    ranges_df = clipped_sensor_ranges(make_df(spark, "readings", rows))
    assert collect_sorted_tuples(ranges_df) == [
        pytest.approx(row) for row in sorted(expected)
    ]
