"""Tests for tables that are loaded once and then updated incrementally."""

import math
from pathlib import Path

import pytest

from gaugeline.jobs import screening, store
from gaugeline.sources.tables import Tables
from tests.support.compare import collect_sorted_tuples
from tests.support.crashes import crash_at_commit
from tests.support.rows import (
    at,
    make_element,
    make_envelope,
    make_df,
    reading,
    make_unit_rule,
)

FIRST_DAY = "2026-03-28"


@pytest.fixture
def archive(spark):
    values_by_minute = {0: 1, 180: 2, 190: 4, 240: 8}
    rows = [
        reading(50, pos, "a", value, minute)
        for pos, (minute, value) in enumerate(values_by_minute.items())
    ]
    return make_df(spark, "readings", rows)


def make_request_batch(spark, batch_id, values_by_minute):
    """Build a single request with a reading for each given minute, timestamped in UTC+02:00."""
    elements = [
        make_element(value=value, timestamp=f"{at(minute + 120).isoformat()}+02:00")
        for minute, value in values_by_minute.items()
    ]
    return make_df(spark, "envelopes", [make_envelope(batch_id, elements)])


def read_incremental_rows(table):
    """Read all rows from a store's Parquet files, excluding the initial load."""
    return table.spark.read.parquet(table.path).filter("run > 0")


def test_merge_is_atomic_and_idempotent(spark, archive, out):
    envelopes_df = make_request_batch(spark, 1, {180: 20, 200: 30})
    table = store.get_observation_store(out)
    store.merge_observation_store(archive, make_request_batch(spark, 0, {}), out)
    with crash_at_commit("observations", committed=False):
        store.merge_observation_store(archive, envelopes_df, out)
    assert collect_sorted_tuples(table.read(), "value") == [(1,), (2,), (4,), (8,)]

    merged_df = store.merge_observation_store(archive, envelopes_df, out)
    expected_actions = [
        (1, "kept"),
        (4, "kept"),
        (8, "kept"),
        (20, "updated"),
        (30, "inserted"),
    ]
    assert collect_sorted_tuples(merged_df, "value", "action") == expected_actions
    rerun_df = store.merge_observation_store(archive, envelopes_df, out)
    assert collect_sorted_tuples(rerun_df.drop("action")) == collect_sorted_tuples(
        merged_df.drop("action")
    )
    assert collect_sorted_tuples(read_incremental_rows(table), "value") == [
        (20,),
        (30,),
    ]


def test_merge_reads_only_affected_day_partitions(spark, archive, out):
    store.merge_observation_store(archive, make_request_batch(spark, 0, {}), out)
    (first_day_file,) = Path(out.folder, "observations").glob(
        f"*/*={FIRST_DAY}/*.parquet"
    )
    # Deliberately corrupt the file so that any attempt to read it fails.
    first_day_file.write_bytes(b"unreadable")
    store.merge_observation_store(archive, make_request_batch(spark, 1, {180: 20}), out)
    second_day_df = (
        store.get_observation_store(out).read().filter(f"utc_day > '{FIRST_DAY}'")
    )
    assert collect_sorted_tuples(second_day_df, "value") == [(4,), (8,), (20,)]


def test_refreshes_are_cumulative_and_update_only_affected_hours(spark, archive, out):
    rules_df = make_df(spark, "unit_rules", [make_unit_rule(max_value=100.0)])
    table = store.get_hourly_means_store(out)

    def refresh(envelopes_df):
        store.refresh_hourly_means(archive, envelopes_df, rules_df, out)
        return collect_sorted_tuples(table.read(), "hour_start", "points", "mean")

    correction_df = make_request_batch(spark, 2, {180: 20, 240: 999})
    assert refresh(correction_df) == [(at(0), 1, 1), (at(180), 2, 12)]
    assert refresh(correction_df) == [(at(0), 1, 1), (at(180), 2, 12)]
    assert collect_sorted_tuples(read_incremental_rows(table), "hour_start") == [
        (at(180),),
        (at(240),),
    ]
    assert refresh(make_request_batch(spark, 1, {200: 30, 240: 9})) == [
        (at(0), 1, 1),
        (at(180), 3, 18),
        (at(240), 1, 9),
    ]
    assert read_incremental_rows(table).count() == 4


def test_publish_observations_is_idempotent(spark, archive, out):
    readings_df = archive.unionByName(
        make_df(spark, "readings", [reading(51, value=math.inf)])
    )
    first_df = screening.publish_observations(readings_df, out)
    second_df = screening.publish_observations(readings_df, out)
    assert set(second_df.inputFiles()) == set(first_df.inputFiles())
    assert collect_sorted_tuples(
        out.log("observations", "utc_day").read([FIRST_DAY]), "result"
    ) == [(1,)]
    assert collect_sorted_tuples(out.log("non_finite_readings").read(), "batch_id") == [
        (51,)
    ]


def test_range_check_outputs_every_reading_exactly_once(spark, awkward_folder, out):
    tables = Tables(spark, awkward_folder)
    violations_df = screening.check_units_and_ranges(
        tables.readings, tables.unit_rules, out
    )
    combined_df = (
        out.snapshot("checked_readings")
        .read()
        .unionByName(violations_df.select(tables.readings.columns))
    )
    assert collect_sorted_tuples(
        combined_df, "batch_id", "pos"
    ) == collect_sorted_tuples(tables.readings, "batch_id", "pos")
