"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from gaugeline.operators import documents, observations, routing, validation
from gaugeline.plans.catalogue import REHEARSED_PLANS as PLANS
from gaugeline.settings import Settings
from gaugeline.skew.series import OrderedSeries
from gaugeline.sources.tables import Tables
from gaugeline.workspace import stage
from tests.support.sessions import session_settings


@pytest.fixture
def explained(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_requests_are_parsed_once_and_previewed_without_shuffle(
    spark, awkward_folder, explained
):
    validated_df = validation.check_envelopes(
        Tables(spark, awkward_folder).read("envelopes")
    )
    batches_df = validation.reject_invalid_batches(validated_df)
    for df in (
        validation.accepted_readings(validated_df),
        documents.registration_plan(batches_df, Settings()),
    ):
        plan = explained(df)
        assert plan.count("parseJson") == 1
        assert count_nodes(plan, "Exchange") == 0
        assert "Python" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "stuck_sensor_runs",
        "spike_points",
        "range_excursions",
        "sampling_gaps",
        "resample_series",
        "pump_operating_points",
        "daily_pumped_volume",
        "pump_runs",
    ],
)
def test_time_series_query_shuffles_once_and_prunes_name_columns(
    spark, awkward_folder, explained, name
):
    plan = explained(PLANS[name](spark, awkward_folder))
    assert count_nodes(plan, "Exchange") == 1
    assert not re.search("sensor_name|thing_name|Python|Cartesian|NestedLoop", plan)


def test_only_latest_readings_are_shuffled_even_without_broadcast(
    spark, awkward_folder, explained, forced_skew
):
    plan = explained(PLANS["latest_observations"](spark, awkward_folder))
    nodes = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert nodes.index("WindowGroupLimit") < nodes.index("Exchange")
    assert not re.search("sensor_name|thing_name|Python|Cartesian|NestedLoop", plan)


def test_routing_does_not_shuffle_readings(spark, awkward_folder, explained):
    tables = Tables(spark, awkward_folder)
    batches_df = validation.reject_invalid_batches(
        stage(validation.check_envelopes(tables.envelopes))
    )
    history_df = routing.settings_history(
        routing.settings_versions(tables.connector_settings)
    )
    plan = explained(
        routing.with_effective_settings(batches_df, history_df, Settings())
    )
    assert [count_nodes(plan, name) for name in ("Exchange", "Sort", "Window")] == [
        0,
        0,
        0,
    ]

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = explained(routing.route_batches(batches_df, history_df, Settings()))
    shuffle_inputs = re.findall(r"^\(\d+\) Exchange\n(.*)", plan, re.MULTILINE)
    assert shuffle_inputs and not any(
        "readings#" in columns for columns in shuffle_inputs
    )


def test_registry_uses_filter_pushdown_and_is_broadcast_only_when_small(
    spark, awkward_folder, explained
):
    tables = Tables(spark, awkward_folder)
    plan = explained(observations.resolve_datastreams(tables.readings, tables.registry))
    assert "Not(EqualTo(datastream_id,))" in plan and "BroadcastHashJoin" in plan
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert "Broadcast" not in explained(
            observations.resolve_datastreams(tables.readings, tables.registry)
        )


@pytest.mark.parametrize(
    "name", ["daily_completeness", "server_outages", "pump_operating_points"]
)
def test_skew_split_plans_avoid_cross_joins(
    spark, awkward_folder, explained, forced_skew, name
):
    assert not re.search(
        "Cartesian|NestedLoop", explained(PLANS[name](spark, awkward_folder))
    )


@pytest.mark.parametrize("name", ["delivery_summary", "approx_delivery_delay"])
def test_attempt_log_is_never_broadcast(spark, awkward_folder, explained, name):
    assert (
        count_nodes(explained(PLANS[name](spark, awkward_folder)), "SortMergeJoin") == 1
    )


def test_series_boundaries_filter_to_hot_keys_directly_after_scan(
    spark, explained, forced_skew
):
    skewed_df = stage(spark.range(900).selectExpr("id", "IF(id % 2 = 0, 0, id) AS key"))
    plan = explained(
        OrderedSeries.of(skewed_df, ["key"], ["id"]).numbered("number").rows
    )
    assert re.search(
        r"ReadSchema: .*\n\n\(\d+\) Filter\n.*\nCondition : .*xxhash64\(key", plan
    )


def test_existing_row_lookup_pushes_key_range_down_to_log_scan(spark, out, explained):
    log = out.log("log")
    log.append(spark.range(10))
    plan = explained(log.unseen(spark.range(8, 20), ["id"]))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(id,.*LessThanOrEqual\(id,", plan
    )
