"""Tests for optimizations that limit runtime, shuffle volume and task size as the archive grows."""

import re
import sys
import uuid
from operator import length_hint
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, spark_partition_id

from gaugeline.jobs import bridges, delivery, repairs, store
from gaugeline.operators.delivery_reports import delivery_log
from gaugeline.plans import streams
from gaugeline.settings import Settings
from gaugeline.sinks import outbox, sender
from gaugeline.sinks.pacing import RateLimitConfig
from gaugeline.sinks.sender import REQUEST_COLUMNS, RequestSender
from gaugeline.sinks.tables import AppendLog
from gaugeline.sinks.transport import HttpResponse
from gaugeline.skew.task_sizes import TASK_ROWS_SETTING, reduce_by_key
from gaugeline.sources.tables import Tables
from gaugeline.workspace import stage
from tests.support.compare import collect_sorted_tuples
from tests.support.rows import (
    at,
    make_element,
    make_envelope,
    make_df,
    make_registry_rows,
    reading,
    make_unit_rule,
    write_tables,
)
from tests.support.servers import accepting
from tests.support.sessions import session_settings

LIVE_SETTINGS = Settings(base_url="http://store.test/v1", connections=3)


@pytest.fixture
def steps(capsys):
    """Return a function that lists (name, details) for each physical plan operator, bottom-up."""

    def explain(df):
        df.explain("formatted")
        return re.findall(
            r"^\(\d+\) (\w+).*\n((?:.+\n)*)", capsys.readouterr().out, re.MULTILINE
        )

    return explain


def measure_shuffle_rows(spark, action):
    """Run the action and return the number of shuffle records written by each stage."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return [
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    ]


def find_first_buffering_operator(plan):
    """Return the first operator to buffer rows: Sort (all rows) or HashAggregate (one per key)."""
    return next(name for name, _ in plan if name in ("Sort", "HashAggregate"))


def spy_on_stage(module):
    return mock.patch.object(module, "stage", wraps=stage)


def make_renamed_sensor_readings(spark, count):
    """Build two batches for sensors a and b, latest first, with a unique sensor name per row."""
    rows = [
        reading(batch_id, pos, "ab"[pos % 2], sensor_name=f"Gauge {batch_id}.{pos}")
        for batch_id in (1, 2)
        for pos in range(count // 2)
    ]
    return make_df(spark, "readings", rows[::-1])


def make_skewed_readings(spark, num_sensors):
    """Stage two readings per sensor, latest first, plus about num_sensors more for hot key s0."""
    sensor_numbers = [*range(num_sensors), *[0] * (num_sensors // 2)]
    rows = [
        reading(
            batch_id, pos, f"s{sensor_number}", sensor_name=f"Gauge {batch_id}.{pos}"
        )
        for batch_id in (1, 2)
        for pos, sensor_number in enumerate(sensor_numbers)
    ]
    return stage(make_df(spark, "readings", rows[::-1]))


def requests(count):
    return pa.record_batch({name: ["text"] * count for name in REQUEST_COLUMNS})


def count_calls_per_post(**options):
    """Count the Python function calls a sender makes per request, including the transport."""
    created_response = HttpResponse(201)
    batch = requests(1_000)
    events = []
    responses = RequestSender(
        LIVE_SETTINGS, lambda *_: created_response, 1, **options
    ).post_partition(iter([batch, batch]))
    next(responses)
    sys.setprofile(lambda _frame, event, _value: events.append(event))
    try:
        response_batch = next(responses)
    finally:
        sys.setprofile(None)
    assert response_batch["status_code"].to_pylist() == [201] * len(batch)
    return events.count("call") // len(batch)


def test_batch_by_range_yields_ordered_batches_without_sorting_backlog(spark, steps):
    positions_df = spark.range(30_000).selectExpr("id * 7919 % 30000 AS place")
    backlog_df = stage(
        positions_df.selectExpr("place div 7 AS batch_id", "place % 7 AS pos", "place")
    )
    with spy_on_stage(outbox) as stage_spy:
        batches = list(
            outbox.batch_by_range(backlog_df, ["batch_id", "pos"], 2, wave_rows=4_000)
        )
    batch_positions = [
        [position for (position,) in collect_sorted_tuples(batch.rows, "place")]
        for batch in batches
    ]
    assert sum(batch_positions, []) == list(range(30_000))
    assert [batch.longest for batch in batches] == [
        len(positions) for positions in batch_positions
    ]
    assert [batch.longest for batch in batches[:-1]] == pytest.approx(
        [8_000] * 3, rel=0.1
    )
    assert not {"Sort", "Window"} & set(dict(steps(stage_spy.call_args.args[0])))


@pytest.mark.parametrize("room, unread", [(100, 0), (2, 3)])
def test_sender_fills_read_ahead_buffer_before_first_post(room, unread):
    batches = iter([requests(4)] * 5)
    with mock.patch.object(sender, "_READ_AHEAD_BYTES", room * requests(4).nbytes):
        responses = RequestSender(
            LIVE_SETTINGS, lambda *_: HttpResponse(201), 1
        ).post_partition(batches)
        first_batch = next(responses)
        assert length_hint(batches) == unread
        assert [len(batch) for batch in (first_batch, *responses)] == [4] * 5


def test_refresh_does_not_shuffle_store_with_auto_broadcast_disabled(spark, out):
    rows = [
        reading(50, pos, f"s{pos // 2}", pos, minute=pos % 2) for pos in range(2_000)
    ]
    archive_df = make_df(spark, "readings", rows)
    rules_df = make_df(spark, "unit_rules", [make_unit_rule()])
    mean_changes = []

    def apply_correction(batch_id, value):
        correction = make_element(
            sensor_id="s0", value=value, timestamp=at(0).isoformat()
        )
        envelopes_df = make_df(
            spark, "envelopes", [make_envelope(batch_id, [correction])]
        )
        report_df = store.refresh_hourly_means(archive_df, envelopes_df, rules_df, out)
        mean_changes.extend(collect_sorted_tuples(report_df, "old_mean", "new_mean"))

    with session_settings(spark, {TASK_ROWS_SETTING: "500"}):
        apply_correction(1, 5)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            0 < max(measure_shuffle_rows(spark, lambda: apply_correction(2, 9))) < 100
        )
    assert mean_changes == [(0.5, 3), (3, 5)]


@pytest.mark.parametrize("by_range", [False, True])
def test_hot_key_is_pre_aggregated_before_shuffle(spark, forced_skew, by_range):
    skewed_df = stage(
        spark.range(1_000).selectExpr("IF(id < 100, id, 0) AS key", "1L AS n")
    )
    totals = []

    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    reduced_df = reduce_by_key(skewed_df, ["key"], sum_by_key, 4, by_range)
    assert (
        max(
            measure_shuffle_rows(
                spark, lambda: totals.extend(collect_sorted_tuples(reduced_df))
            )
        )
        == 100
    )
    assert totals == [(0, 901), *((key, 1) for key in range(1, 100))]


def test_post_makes_one_function_call_in_addition_to_transport():
    assert count_calls_per_post() == 2


def test_push_writes_outcomes_without_sorting_a_union(spark, out, steps):
    readings_df = make_df(spark, "readings", [reading(1, 0, "a"), reading(1, 1, "x")])
    registry_df = make_df(spark, "registry", make_registry_rows(a="1"))
    with mock.patch.object(
        AppendLog, "append", autospec=True, side_effect=AppendLog.append
    ) as append_spy:
        log_df = delivery.push_observations(
            readings_df, registry_df, out, LIVE_SETTINGS, accepting
        )
    assert collect_sorted_tuples(log_df, "pos", "outcome") == [
        (0, "sent"),
        (1, "unmapped"),
    ]
    assert not any(
        "Union" in dict(steps(call.args[1])) for call in append_spy.call_args_list
    )


def test_rate_limiting_adds_three_function_calls_per_post():
    assert (
        count_calls_per_post(pacing=RateLimitConfig(1e9)) == count_calls_per_post() + 3
    )


@pytest.mark.parametrize("count", [100, 1_000])
def test_delivery_log_partition_size_stays_bounded_as_archive_grows(
    spark, steps, count
):
    readings_df = make_df(
        spark, "readings", [reading(batch_id) for batch_id in range(count)]
    )
    rows = [
        {
            "response_id": response_id,
            "batch_id": response_id // 2,
            "status_code": [500, 201][response_id % 2],
        }
        | {"pos": 0, "sensor_id": "a", "sent_at": at(0)}
        for response_id in range(count)
    ]
    attempts_df = make_df(spark, "observation_responses", rows)
    with session_settings(spark, {TASK_ROWS_SETTING: "100"}):
        log_df = delivery_log(
            readings_df,
            make_df(spark, "registry", make_registry_rows(a="1")),
            attempts_df,
        )
    operator_names = [name for name, _ in steps(log_df)]
    assert ("SortAggregate", "Exchange") not in zip(operator_names, operator_names[1:])
    assert max(
        collect_sorted_tuples(log_df.groupBy(spark_partition_id()).count(), "count")
    ) <= (100,)
    assert collect_sorted_tuples(log_df, "batch_id", "status_code") == [
        (batch_id, 201 if batch_id < count // 2 else None) for batch_id in range(count)
    ]


def test_repost_shuffles_wide_rows_once_and_preserves_batch_locality(spark, out, steps):
    readings_df = make_df(
        spark, "readings", [reading(1, pos, "ab"[pos % 2]) for pos in range(40)]
    )
    remap_response = {
        "response_id": 1,
        "batch_id": 1,
        "pos": 0,
        "kind": "Datastream",
        "local_key": "a",
    }
    remap_response |= {"responded_at": at(30), "response_text": '{"id": "new"}'}
    rows = [
        {
            "response_id": pos,
            "batch_id": 1,
            "pos": pos,
            "sent_at": at(pos),
            "status_code": 201,
        }
        for pos in range(40)
    ]
    tables = (
        stage(readings_df),
        make_df(spark, "registry", make_registry_rows(a="old", b="same")),
        make_df(spark, "entity_responses", [remap_response]),
        make_df(spark, "observation_responses", rows),
    )
    with spy_on_stage(repairs) as stage_spy:
        reposted_df = repairs.repost_to_current_datastreams(
            *tables, out, LIVE_SETTINGS, accepting
        )
    assert collect_sorted_tuples(reposted_df, "pos", "old_ids", "datastream_id") == [
        (pos, ["old"], "new") for pos in range(0, 31, 2)
    ]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = steps(stage_spy.call_args.args[0].select("*"))
    (wide_row_exchange,) = [
        details
        for name, details in plan
        if name == "Exchange" and "sensor_name" in details
    ]
    assert "thing_name" not in wide_row_exchange and not re.search(
        r"hashpartitioning\(.*pos#", wide_row_exchange
    )


def test_sensor_registration_does_not_sort_readings(spark, awkward_folder, out, steps):
    tables = Tables(spark, awkward_folder)
    with spy_on_stage(bridges) as stage_spy:
        bridges.register_bridge_sensors(
            tables.readings, tables.connector_settings, out, LIVE_SETTINGS, accepting
        )
    assert (
        find_first_buffering_operator(steps(stage_spy.call_args_list[0].args[0]))
        == "HashAggregate"
    )


def test_large_micro_batch_is_partitioned_by_time_into_small_tasks(
    spark, tmp_path, out
):
    rows = [
        reading(batch_id, pos, value=pos, minute=pos / 5)
        for batch_id in (1, 2)
        for pos in range(600)
    ]
    folder = write_tables(tmp_path / "tables", readings=rows)
    with session_settings(spark, {TASK_ROWS_SETTING: "100"}):
        deduplicated_df = streams.stream_drop_repeats(spark, folder, out.folder)
    assert collect_sorted_tuples(deduplicated_df, "value") == [
        (value,) for value in range(600)
    ]
    rows_per_file = collect_sorted_tuples(
        deduplicated_df.groupBy(input_file_name()).count(), "count"
    )
    assert max(rows_per_file) <= (100,) and len(rows_per_file) <= 12 + 1
