"""Streaming results are independent of micro-batch boundaries, restarts and crashes."""

import random
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from gaugeline.jobs import ingest
from gaugeline.plans import streams
from gaugeline.plans.catalogue import REHEARSED_PLANS as PLANS
from gaugeline.plans.sql import load_statements
from gaugeline.settings import Settings
from gaugeline.sources.tables import FILES_PER_TRIGGER_SETTING, Tables
from gaugeline.streaming import alerts, requests
from gaugeline.workspace import CHECKPOINT_SETTING
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import (
    assert_same_rows,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)
from tests.support.crashes import PARTIAL_WRITE, crash_at_commit
from tests.support.rows import (
    add_file,
    at,
    make_element,
    make_envelope,
    make_registry_rows,
    reading,
    make_unit_rule,
    write_tables,
)
from tests.support.sessions import session_settings

LIVE_SETTINGS = Settings(base_url="http://store.test/v1")

# Each case is (plan name, streamed input tables, table whose write is made to crash).
ORDER_INDEPENDENT_STREAMS = [
    ("stream_preview", ["envelopes"], "observations"),
    ("stream_ingest", ["envelopes"], "observation_responses"),
    ("stream_discover_sensors", ["envelopes"], "registration_queue"),
    ("stream_bridge_sessions", ["envelopes"], "sessions"),
    ("stream_drop_repeats", ["readings"], "measurements"),
    ("stream_window_stats", ["readings"], "windows"),
    ("stream_sensor_state", ["readings"], "sensor_state"),
    ("stream_delivery_health", ["observation_responses"], "attempts_seen"),
    ("stream_delivery_health", ["observation_responses"], "health"),
    ("stream_overdue_deliveries", ["readings", "observation_responses"], "overdue"),
]
ORDER_DEPENDENT_STREAMS = [
    ("stream_bridge_sessions", ["envelopes"], "sessions"),
    ("stream_late_readings", ["readings"], "high_water_marks"),
    ("stream_range_alerts", ["readings"], "alerts"),
]


def check_in_three_runs(spark, tmp_path, plan_name, tables, streamed, crash_table):
    input_dir = write_tables(
        tmp_path / "in", **{t: rows for t, rows in tables.items() if t not in streamed}
    )
    output_dir = str(tmp_path / "out")
    for run in range(3):
        for table in streamed:
            size = len(tables[table])
            add_file(
                input_dir, table, tables[table][run * size // 3 : (run + 1) * size // 3]
            )
        if run == 1:
            with crash_at_commit(crash_table, committed=PARTIAL_WRITE):
                PLANS[plan_name](spark, input_dir, output_dir)
        else:
            result_df = PLANS[plan_name](spark, input_dir, output_dir)
    assert_same_rows(
        collect_dicts(result_df), run_sql(input_dir, load_statements()[plan_name])
    )


@pytest.mark.parametrize("name, streamed, crash_table", ORDER_INDEPENDENT_STREAMS)
def test_result_is_independent_of_arrival_order(
    spark, tmp_path, name, streamed, crash_table
):
    check_in_three_runs(
        spark, tmp_path, name, generate_edge_case_tables(seed=2), streamed, crash_table
    )


@pytest.mark.parametrize("name, streamed, crash_table", ORDER_DEPENDENT_STREAMS)
def test_ordered_stream_is_independent_of_batch_boundaries(
    spark, tmp_path, name, streamed, crash_table
):
    tables = generate_edge_case_tables(seed=3)
    random.Random(3).shuffle(tables[streamed[0]])
    tables[streamed[0]].sort(key=lambda row: row["received_at"])
    check_in_three_runs(spark, tmp_path, name, tables, streamed, crash_table)


def test_lateness_ignores_readings_with_same_arrival_time_across_batches(
    spark, tmp_path
):
    def make_reading(pos, event_minute, received_minute):
        return reading(
            1, pos, event_time=at(event_minute), received_at=at(received_minute)
        )

    input_dir = write_tables(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    for rows in (
        [make_reading(0, 100, 0), make_reading(1, 500, 1)],
        [make_reading(2, 40, 1), make_reading(3, 39, 1), make_reading(4, 40, 2)],
    ):
        add_file(input_dir, "readings", rows)
        late_df = PLANS["stream_late_readings"](spark, input_dir, output_dir)
    assert collect_sorted_tuples(late_df, "pos", "newest_known") == [
        (3, at(100)),
        (4, at(500)),
    ]


def test_late_request_merges_two_sessions_across_midnight(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    for minutes, expected_sessions in (([0, 180], 2), ([90], 1)):
        add_file(
            input_dir,
            "envelopes",
            [make_envelope(minute, "é", minute) for minute in minutes],
        )
        sessions_df = PLANS["stream_bridge_sessions"](spark, input_dir, output_dir)
        assert sessions_df.count() == expected_sessions
    assert collect_sorted_tuples(sessions_df) == [(1, at(0), at(180), 3, 6)]


def test_new_request_writes_only_affected_session(spark, tmp_path, out):
    envelopes = [
        make_envelope(bridge_id, "", bridge_id=bridge_id) for bridge_id in range(20)
    ]
    input_dir = write_tables(tmp_path / "in", envelopes=envelopes)
    PLANS["stream_bridge_sessions"](spark, input_dir, out.folder)
    add_file(input_dir, "envelopes", [make_envelope(99, "", minute=30, bridge_id=7)])
    assert PLANS["stream_bridge_sessions"](spark, input_dir, out.folder).count() == 20
    assert collect_sorted_tuples(
        requests.sessions_table(out).log.read_run(1), "bridge_id", "requests"
    ) == [(7, 2)]


def test_running_ingest_picks_up_registration_and_does_not_resend_on_restart(
    spark, tmp_path, out, server
):
    input_dir = write_tables(
        tmp_path / "in", envelopes=[make_envelope(1, [make_element(value=1)], minute=0)]
    )
    tables = Tables(spark, input_dir)

    def start_query(trigger_interval):
        sources = (
            tables.stream("envelopes"),
            lambda: tables.registry,
            tables.stream("entity_responses"),
        )
        return requests.stream_ingest(
            *sources, out, LIVE_SETTINGS, server, trigger_interval
        )

    query = start_query("100 milliseconds")
    try:
        query.processAllAvailable()
        response = {
            "response_id": 1,
            "kind": "Datastream",
            "local_key": "a",
            "responded_at": at(5),
        }
        add_file(
            input_dir, "entity_responses", [{**response, "response_text": '{"id": 7}'}]
        )
        add_file(
            input_dir,
            "envelopes",
            [make_envelope(n, [make_element(value=n)], minute=3 + n) for n in (2, 3)],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    start_query(None).awaitTermination()
    assert collect_sorted_tuples(
        out.log("delivery_log").read(), "batch_id", "datastream_id"
    ) == [(1, None), (2, None), (3, "7")]
    assert server.results() == [3]


def test_landed_readings_feed_downstream_query_across_restarts(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in", unit_rules=[make_unit_rule(max_value=5.0)]
    )
    landing_dir = str(tmp_path / "landing")
    output_dir = str(tmp_path / "out")
    for minute in (0, 359, 360):
        add_file(
            input_dir,
            "envelopes",
            [make_envelope(minute, [make_element(value=9), None], minute)],
        )
        landed_df = PLANS["stream_land_readings"](spark, input_dir, landing_dir)
        alerts_df = PLANS["stream_range_alerts"](
            spark, f"{input_dir},{landing_dir}", output_dir
        )
    assert collect_sorted_tuples(landed_df, "batch_id") == [(0,), (359,), (360,)]
    assert collect_sorted_tuples(alerts_df, "batch_id") == [(0,), (360,)]
    assert (
        collect_sorted_tuples(
            spark.read.parquet(f"{landing_dir}/rejected_elements.parquet"), "pos"
        )
        == [(1,)] * 3
    )


def test_alert_tie_break_is_independent_of_batch_boundaries(spark, tmp_path, out):
    input_dir = write_tables(
        tmp_path / "in", unit_rules=[make_unit_rule(max_value=5.0)]
    )
    for arrivals in ([(9, 0), (5, 400)], [(3, 400)], [(4, 400), (1, 401), (2, 760)]):
        add_file(
            input_dir,
            "readings",
            [reading(n, value=9, minute=minute) for n, minute in arrivals],
        )
        if len(arrivals) == 1:
            with crash_at_commit("alerts", committed=True):
                PLANS["stream_range_alerts"](spark, input_dir, out.folder)
        alerts_df = PLANS["stream_range_alerts"](spark, input_dir, out.folder)
    assert collect_sorted_tuples(alerts_df, "received_at", "batch_id") == [
        (at(0), 9),
        (at(400), 3),
        (at(760), 2),
    ]


def test_previews_and_dry_runs_do_not_consume_live_ingest_input(
    spark, tmp_path, out, server
):
    envelopes = [make_envelope(1, [make_element(value=4)]), make_envelope(2, "{")]
    input_dir = write_tables(
        tmp_path / "in", envelopes=envelopes, registry=make_registry_rows(a="7")
    )
    assert streams.stream_preview(spark, input_dir, out.folder).count() == 1
    dry_run_df = streams.stream_ingest(spark, input_dir, out.folder, transport=server)
    assert collect_sorted_tuples(dry_run_df, "datastream_id", "status_code") == [
        ("7", None)
    ]
    assert collect_sorted_tuples(
        ingest.get_dry_runs_table(out).read(), "batch_id", "mode"
    ) == [(1, "preview")]
    assert server.results() == []

    live_df = streams.stream_ingest(
        spark, input_dir, out.folder, settings=LIVE_SETTINGS, transport=server
    )
    assert collect_sorted_tuples(live_df, "datastream_id", "status_code") == [
        ("7", 201)
    ]
    assert server.results() == [4]
    assert collect_sorted_tuples(out.log("rejected_envelopes").read(), "batch_id") == [
        (2,)
    ]


def test_ingest_without_mappings_writes_dry_runs(spark, tmp_path, out, server):
    input_dir = write_tables(
        tmp_path / "in", envelopes=[make_envelope(1, [make_element()])]
    )
    streams.stream_ingest(
        spark, input_dir, out.folder, settings=LIVE_SETTINGS, transport=server
    )
    assert collect_sorted_tuples(
        ingest.get_dry_runs_table(out).read(), "mode", "preview.mode"
    ) == [("preview", "live")]

    other_input_dir = write_tables(tmp_path / "other", envelopes=[make_envelope(2, [])])
    assert collect_sorted_tuples(
        PLANS["dry_run"](spark, other_input_dir, out.folder), "batch_id"
    ) == [(2,)]
    assert collect_sorted_tuples(ingest.get_dry_runs_table(out).read(), "batch_id") == [
        (1,),
        (2,),
    ]


def test_restart_reads_only_new_registration_files(spark, tmp_path, out, server):
    input_dir = write_tables(tmp_path / "in")
    for i, sensor_id in enumerate("ab"):
        response = {"response_id": i, "kind": "Datastream", "local_key": sensor_id}
        creation_fields = {
            "responded_at": at(-1),
            "location_header": f"/Datastreams({i})",
        }
        add_file(input_dir, "entity_responses", [response | creation_fields])
        add_file(
            input_dir,
            "envelopes",
            [make_envelope(i, [make_element(), make_element(sensor_id="b")])],
        )
        log_df = streams.stream_ingest(
            spark, input_dir, out.folder, settings=LIVE_SETTINGS, transport=server
        )
        # Corrupt the processed files so that reading them again would fail.
        for file in Path(input_dir, "entity_responses.parquet").iterdir():
            file.write_bytes(b"unreadable")
    assert collect_sorted_tuples(log_df, "batch_id", "datastream_id") == [
        (0, None),
        (0, "0"),
        (1, "0"),
        (1, "1"),
    ]


def test_crash_within_micro_batch_does_not_resend_logged_requests(
    spark, tmp_path, out, server
):
    envelopes = [make_envelope(1, [make_element(value=i) for i in range(7)])]
    input_dir = write_tables(
        tmp_path / "in", envelopes=envelopes, registry=make_registry_rows(a="7")
    )
    options = {"settings": replace(LIVE_SETTINGS, wave_rows=3), "transport": server}
    with crash_at_commit("observation_responses", committed=True):
        streams.stream_ingest(spark, input_dir, out.folder, **options)
    assert server.results() == [0, 1, 2]
    assert (
        streams.stream_ingest(spark, input_dir, out.folder, **options)
        .filter("ok")
        .count()
        == 7
    )
    assert server.results() == list(range(7))


def test_new_reading_writes_only_affected_windows(spark, tmp_path, out):
    input_dir = write_tables(
        tmp_path / "in", readings=[reading(n, minute=60 * n) for n in range(24)]
    )
    PLANS["stream_window_stats"](spark, input_dir, out.folder)
    add_file(input_dir, "readings", [reading(99, minute=600)])
    windows_df = PLANS["stream_window_stats"](spark, input_dir, out.folder)
    written_df = out.log("windows", "utc_day").read_run("windows_1")
    assert written_df.count() == windows_df.filter("readings = 4").count() == 3


def test_deduplicating_late_readings_scans_only_matching_hour_partitions(
    spark, tmp_path, out
):
    input_dir = write_tables(
        tmp_path / "in", readings=[reading(n, minute=60 * n) for n in (3, 4, 5)]
    )
    PLANS["stream_drop_repeats"](spark, input_dir, out.folder)
    _, middle_file, _ = sorted(Path(out.folder, "measurements").rglob("*.parquet"))
    # Corrupt the file so that reading it would fail.
    middle_file.write_bytes(b"unreadable")
    add_file(input_dir, "readings", [reading(8, minute=180), reading(9, minute=301)])
    PLANS["stream_drop_repeats"](spark, input_dir, out.folder)
    written_df = out.log("measurements", "utc_hour").read_run("measurements_1")
    assert collect_sorted_tuples(written_df, "instant") == [(at(301),)]


def test_backlog_is_processed_in_micro_batches_and_staging_is_cleaned_up(
    spark, tmp_path, out
):
    input_dir = write_tables(tmp_path / "in", readings=[reading(1)])
    add_file(input_dir, "readings", [reading(2), reading(3, value=2)])
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    initial_staging_dirs = set(checkpoint_dir.glob("stage-*"))
    with session_settings(spark, {FILES_PER_TRIGGER_SETTING: "1"}):
        measurements_df = PLANS["stream_drop_repeats"](spark, input_dir, out.folder)
    assert collect_sorted_tuples(measurements_df, "value") == [(1,), (2,)]
    assert len(list(Path(out.folder, "measurements").glob("*/run=*"))) == 2
    assert set(checkpoint_dir.glob("stage-*")) == initial_staging_dirs


@pytest.mark.parametrize("per_period", [1, 3, 1_000])
def test_alerts_are_independent_of_breach_limit_per_pass(spark, per_period):
    rng = random.Random(per_period)
    cooldown = timedelta(minutes=100)
    minutes_by_sensor = {
        "busy": rng.choices(range(500), k=400) + [900, 950, 1000],
        "calm": [0, 99, 100, 700],
    }
    rows = [
        (sensor_id, at(minute), i, 0, 9.0, "bar", "high", 6.0)
        for sensor_id, minutes in minutes_by_sensor.items()
        for i, minute in enumerate(minutes)
    ]
    expected, last_alert_at = [], {}
    for sensor_id, received_at, batch_id, *_ in sorted(rows):
        if (
            sensor_id not in last_alert_at
            or received_at >= last_alert_at[sensor_id] + cooldown
        ):
            last_alert_at[sensor_id] = received_at
            expected.append((sensor_id, received_at, batch_id))

    schema = "sensor_id string, received_at timestamp_ntz, batch_id long, pos int, "
    breaches_df = spark.createDataFrame(
        rows, schema + "value double, unit string, side string, limit_value double"
    )
    alerts_df = alerts.select_alerts(breaches_df, None, cooldown, per_period)
    assert (
        collect_sorted_tuples(alerts_df, "sensor_id", "received_at", "batch_id")
        == expected
    )
