"""Boundary tests for each plan, checked against hand-calculated results."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import lit

from gaugeline.operators import repeats
from gaugeline.plans.catalogue import PLANS
from tests.support.compare import collect_sorted_tuples
from tests.support.rows import (
    at,
    make_df,
    make_registry_rows,
    reading,
    make_unit_rule,
    write_tables,
)

ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def run(spark, tmp_path):
    def run_plan(name, **tables):
        return PLANS[name](
            spark, write_tables(tmp_path, unit_rules=[make_unit_rule()], **tables)
        )

    return run_plan


def make_sensor_readings(sensor_id, values_by_time):
    """Build one reading per timestamp, using a separate batch ID for each sensor."""
    return [
        reading(ord(sensor_id), pos, sensor_id, value, event_time=event_time)
        for pos, (event_time, value) in enumerate(values_by_time.items())
    ]


def make_installations(**roles):
    return [
        {
            "sensor_id": sensor_id,
            "station_id": 1,
            "sensor_role": role,
            "interval_s": 120,
        }
        for sensor_id, role in roles.items()
    ]


def make_entity_response(response_id, kind, local_key, entity_id):
    """Build a logged response for batch 1, with an error body if entity_id is None."""
    response_text = "error" if entity_id is None else f'{{"@iot.id": "{entity_id}"}}'
    key_fields = {
        "response_id": response_id,
        "batch_id": 1,
        "pos": 0,
        "kind": kind,
        "local_key": local_key,
    }
    return {
        **key_fields,
        "responded_at": at(response_id),
        "response_text": response_text,
    }


def test_sampling_gap_must_exceed_two_and_a_half_intervals(run):
    timestamps = [at(0), at(5), at(10) + ONE_MICROSECOND, at(17) + ONE_MICROSECOND]
    readings = make_sensor_readings("a", dict.fromkeys(timestamps, "nan"))
    gaps_df = run(
        "sampling_gaps", readings=readings, installations=make_installations(a=None)
    )
    assert collect_sorted_tuples(gaps_df, "gap_start", "gap_s", "missed") == [
        (timestamps[1], 300.000001, 2),
        (timestamps[2], 420.0, 3),
    ]


def test_failing_slots_half_an_hour_apart_merge_into_one_outage_across_midnight(run):
    statuses_by_slot = {
        110: [500, None, 599, 201, 201, 404],
        140: [503] * 3,
        180: [503] * 3,
    }
    statuses_by_slot |= {160: [503] * 3 + [201] * 4, 170: [503] * 2}
    attempts = [
        {
            "response_id": 10 * minute + n,
            "sensor_id": "ab"[n % 2],
            "sent_at": at(minute),
        }
        | {"batch_id": minute, "pos": n, "status_code": status}
        for minute, statuses in statuses_by_slot.items()
        for n, status in enumerate(statuses)
    ]
    outages_df = run("server_outages", observation_responses=attempts + attempts[-1:])
    assert collect_sorted_tuples(outages_df) == [
        (at(110), at(150), 2, 9, 6, 2),
        (at(180), at(190), 1, 3, 3, 2),
    ]


def test_spike_requires_full_window_nonzero_spread_and_deviation_above_threshold(run):
    def make_window(center, spread):
        values = [
            -spread,
            -spread,
            0,
            spread,
            spread,
            center,
            -spread,
            -spread,
            0,
            0,
            spread,
        ]
        return {at(minute): value for minute, value in enumerate(values)}

    readings = make_sensor_readings("a", make_window(7.42, 1)) + make_sensor_readings(
        "b", make_window(7.413, 1)
    )
    readings += (
        make_sensor_readings("c", make_window(99, 0))
        + make_sensor_readings("d", make_window(99, 1))[1:]
    )
    assert collect_sorted_tuples(run("spike_points", readings=readings)) == [
        ("a", at(5), "bar", 7.42, 0, 1)
    ]


def test_pump_run_tolerates_gaps_of_at_most_two_hours(run):
    speeds = {
        at(0): 2,
        at(120): 4,
        at(240) + ONE_MICROSECOND: 5,
        at(250): 0,
        at(260): 7,
    }
    runs_df = run(
        "pump_runs",
        readings=make_sensor_readings("s", speeds),
        installations=make_installations(s="speed"),
    )
    assert collect_sorted_tuples(
        runs_df, "started_at", "ended_at", "points", "mean_speed", "ended_by"
    ) == [
        (at(0), at(120), 2, 3, "gap"),
        (at(240) + ONE_MICROSECOND, at(240) + ONE_MICROSECOND, 1, 5, "stop"),
        (at(260), at(260), 1, 7, "open"),
    ]


def test_pressure_is_forward_filled_for_one_hour_and_ties_use_lowest_sensor_id(run):
    readings = make_sensor_readings(
        "f", {at(0): 1, at(60): 2, at(60) + ONE_MICROSECOND: 3}
    )
    readings += (
        make_sensor_readings("i", {at(0): 10})
        + make_sensor_readings("j", {at(0): 99})
        + make_sensor_readings("o", {at(60): 25})
    )
    installations = make_installations(f="flow", i="inlet", j="inlet", o="outlet")
    points_df = run(
        "pump_operating_points", readings=readings, installations=installations
    )
    assert collect_sorted_tuples(
        points_df, "flow", "inlet", "outlet", "speed", "lift"
    ) == [
        (1, 10, None, None, None),
        (2, 10, 25, None, 15),
        (3, None, 25, None, None),
    ]


def test_interval_spanning_midnight_is_split_using_interpolated_flow(run):
    readings = make_sensor_readings(
        "f", {at(90): 0, at(210): 40, at(330) + ONE_MICROSECOND: 40}
    )
    volumes_df = run(
        "daily_pumped_volume",
        readings=readings,
        installations=make_installations(f="flow"),
    )
    assert collect_sorted_tuples(volumes_df, "utc_day", "covered_s", "volume_m3") == [
        (date(2026, 3, 28), 1800, pytest.approx(2.5)),
        (date(2026, 3, 29), 5400, pytest.approx(37.5)),
    ]


def test_resampling_interpolates_gaps_of_at_most_two_hours(run):
    readings = make_sensor_readings(
        "a", {at(0): 0, at(120): 8, at(240) + ONE_MICROSECOND: 1}
    )
    assert collect_sorted_tuples(
        run("resample_series", readings=readings).drop("sensor_id", "base_unit")
    ) == [(at(15 * step), pytest.approx(step), 0 < step < 8) for step in range(9)]


def test_reverting_to_previous_id_creates_new_registry_version(run):
    entity_ids = ["1", "2", "2", None, "", "1"]
    responses = [
        make_entity_response(n, "Datastream", "a", entity_id)
        for n, entity_id in enumerate(entity_ids)
    ]
    history_df = run(
        "registry_history",
        registry=make_registry_rows(a="1"),
        entity_responses=responses * 2,
    )
    assert collect_sorted_tuples(history_df) == [
        ("a", 1, "1", None, at(1), False),
        ("a", 2, "2", at(1), at(5), False),
        ("a", 3, "1", at(5), None, True),
    ]


def test_malformed_map_removes_all_mappings_and_empty_id_counts_as_entry(run):
    datastream_maps = [
        '{"a": 7, "b": "1", "c": null}',
        '{"a": "7", "b": ""}',
        '{"a": 7',
    ]
    deployments = [
        {
            "config_id": config_id,
            "bridge_id": 1,
            "deployed_at": at(0),
            "datastream_map": map_json,
        }
        for config_id, map_json in enumerate(datastream_maps)
    ]
    changes_df = run("mapping_changes", connector_settings=deployments)
    assert collect_sorted_tuples(changes_df.drop("bridge_id", "deployed_at")) == [
        (0, "a", "added", None, "7"),
        (0, "b", "added", None, "1"),
        (1, "b", "changed", "1", ""),
        (2, "a", "removed", "7", None),
        (2, "b", "removed", "", None),
    ]


def test_duplicate_batch_detection_handles_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_entry_hash", lambda: lit(0))
    batch_values = [(1, 2), (2, 1), ("nan", 0.0), (2, 1), (1, 2), ("nan", -0.0), (2, 1)]
    rows = [
        reading(batch_id, pos * (batch_id + 1), value=value)
        for batch_id, values in enumerate(batch_values)
        for pos, value in enumerate(values)
    ]
    duplicates_df = repeats.repeated_batches(make_df(spark, "readings", rows))
    assert collect_sorted_tuples(
        duplicates_df, "batch_id", "original_batch_id", "copy_no"
    ) == [(3, 1, 1), (4, 0, 1), (5, 2, 1), (6, 1, 2)]
