"""Tests for entity creation and idempotency in the registration jobs."""

import json
from dataclasses import replace

import pytest

from gaugeline.jobs import delivery
from gaugeline.operators.registry import upsert_registry
from gaugeline.settings import Settings
from gaugeline.sources.tables import Tables
from tests.support.compare import collect_sorted_tuples
from tests.support.crashes import crash_at_commit
from tests.support.rows import make_df, make_registry_rows, reading

LIVE_SETTINGS = Settings(base_url="http://store.test/v1", connections=3)


@pytest.fixture
def readings(spark):
    rows = [
        reading(1, 0, "known", 0),
        reading(1, 1, "a", 1, thing_name="North"),
        reading(1, 2, "a", 2, sensor_name="Renamed"),
        reading(2, 0, "blank", 3, thing_name="North"),
        reading(2, 1, "a", float("nan")),
    ]
    return make_df(spark, "readings", rows)


@pytest.fixture
def registry(spark):
    return make_df(spark, "registry", make_registry_rows(known="1", blank=""))


@pytest.mark.parametrize("table", ["parent_ids", "registry", "delivery_log"])
def test_onboarding_retry_after_crash_sends_no_duplicates(
    readings, registry, out, server, table
):
    with crash_at_commit(table, committed=False):
        delivery.onboard_and_backfill(readings, registry, out, LIVE_SETTINGS, server)
    assert bool(server.results()) == out.snapshot("registry").exists()
    sensors_df = delivery.onboard_and_backfill(
        readings, registry, out, LIVE_SETTINGS, server
    )
    assert collect_sorted_tuples(sensors_df.drop("datastream_id")) == [
        ("a", 2, 2, 2),
        ("blank", 1, 1, 1),
    ]
    entity_types = [request["url"].rpartition("/")[2] for request in server.requests()]
    assert sorted(entity_types[:4]) == [
        "ObservedProperties",
        "Sensors",
        "Sensors",
        "Things",
    ]
    assert entity_types[4:] == ["Datastreams"] * 2 + ["Observations"] * 3


def test_job_without_preview_mode_requires_base_url(readings, registry, out, server):
    with pytest.raises(ValueError, match="base_url"):
        delivery.deliver_in_bulk(readings, registry, out, Settings(), server)


def test_registry_upsert_is_idempotent(spark, awkward_folder):
    tables = Tables(spark, awkward_folder)
    first_df = upsert_registry(tables.registry, tables.entity_responses)
    second_df = upsert_registry(first_df, tables.entity_responses)
    assert collect_sorted_tuples(
        second_df, "sensor_id", "datastream_id"
    ) == collect_sorted_tuples(first_df, "sensor_id", "datastream_id")
    assert second_df.filter("action <> 'unchanged'").isEmpty()
