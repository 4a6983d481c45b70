"""Tests that readings stay in the backlog until their bridge's settings allow delivery."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gaugeline.jobs.delivery import delivery_log
from gaugeline.jobs.ingest import get_dry_runs_table
from gaugeline.plans import bridges, rehearsals
from gaugeline.plans.sql import load_statements
from gaugeline.settings import Settings
from gaugeline.sinks import rehearsal
from gaugeline.sources.tables import FILES_PER_TRIGGER_SETTING, Tables
from gaugeline.streaming import go_live, slow_lane
from gaugeline.streaming.backlog import Backlog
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
    make_deployment,
    make_element,
    make_envelope,
    write_tables,
)
from tests.support.servers import accepting, make_timeout_transport
from tests.support.sessions import session_settings

# Fake server URLs for testing.
NORTH = "http://north.test"
SOUTH = "http://south.test"


def merge_events_by_time(tables):
    """Merge requests and deployments in timestamp order, with deployments first on ties."""
    events = [(row["deployed_at"], 0, row) for row in tables["connector_settings"]]
    events += [(row["received_at"], 1, row) for row in tables["envelopes"]]
    return sorted(events, key=lambda event: event[:2])


@pytest.mark.parametrize("crash_table", ["backlog", "waiting_sensors", "delivery_log"])
def test_stream_posts_each_released_reading_once_across_restarts_and_crash(
    spark, tmp_path, out, server, crash_table
):
    folder = write_tables(tmp_path / "in")
    events = merge_events_by_time(generate_edge_case_tables(seed=4))
    server.transport = rehearsal.FaultyServer()
    options = {"settings": rehearsal.DRY_RUN_SETTINGS, "transport": server}
    for start, end in ((-10, 400), (400, 900), (900, 2000)):
        for table_index, table in enumerate(["connector_settings", "envelopes"]):
            rows = [
                row
                for time, source_index, row in events
                if source_index == table_index and at(start) <= time < at(end)
            ]
            add_file(folder, table, rows)
        if start == 400:
            with crash_at_commit(crash_table, PARTIAL_WRITE):
                bridges.stream_go_live(spark, folder, out.folder, **options)
        else:
            result_df = bridges.stream_go_live(spark, folder, out.folder, **options)
    assert_same_rows(
        collect_dicts(result_df), run_sql(folder, load_statements()["stream_go_live"])
    )
    assert (
        len(server.requests())
        == result_df.filter("released_at IS NOT NULL").count()
        > 0
    )
    unreleased_rows = collect_sorted_tuples(
        result_df.filter("released_at IS NULL"), "batch_id", "pos", "held_for"
    )
    backlog_df = Backlog(out).readings()
    assert (
        collect_sorted_tuples(backlog_df, "batch_id", "pos", "held_for")
        == unreleased_rows
    )
    earliest_received_df = backlog_df.groupBy("bridge_id", "sensor_id").agg(
        F.min("received_at")
    )
    assert collect_sorted_tuples(Backlog(out).sensors()) == collect_sorted_tuples(
        earliest_received_df
    )


def test_small_micro_batches_never_process_requests_before_their_settings(
    spark, tmp_path
):
    tables = generate_edge_case_tables(seed=5)
    folder = write_tables(tmp_path / "in")
    for part in range(2):
        add_file(folder, "envelopes", tables["envelopes"][part::2])
    for part in range(4):
        add_file(folder, "connector_settings", tables["connector_settings"][part::4])
    with session_settings(spark, {FILES_PER_TRIGGER_SETTING: "2"}):
        result_df = rehearsals.stream_go_live(spark, folder)
    assert_same_rows(
        collect_dicts(result_df), run_sql(folder, load_statements()["stream_go_live"])
    )


def test_settings_arriving_after_last_request_release_backlog(
    spark, tmp_path, out, server
):
    body = [
        make_element(value=1),
        make_element(sensor_id="b", value=2),
        make_element(sensor_id="never"),
    ]
    requests = [
        make_envelope(1, body, minute=0),
        make_envelope(2, body[:1], minute=10),
        make_envelope(3, "{"),
    ]
    folder = write_tables(tmp_path / "in", envelopes=requests)
    first_run_df = bridges.stream_go_live(spark, folder, out.folder, transport=server)
    assert (
        collect_sorted_tuples(first_run_df, "held_for", "released_at")
        == [("no_server", None)] * 4
    )
    assert collect_sorted_tuples(
        get_dry_runs_table(out).read(), "batch_id", "mode"
    ) == [(1, "preview"), (2, "preview")]
    assert collect_sorted_tuples(out.log("rejected_envelopes").read(), "batch_id") == [
        (3,)
    ]

    tables = Tables(spark, folder)
    sources = tables.stream("envelopes"), tables.stream(
        "connector_settings", eager=True
    )
    query = go_live.stream_go_live(
        *sources, out, Settings(), server, "100 milliseconds"
    )
    try:
        # Late-arriving deployments: the first took effect before the second request was received.
        late_deployments = [
            make_deployment(1, NORTH, {}, minute=5),
            make_deployment(2, NORTH, {"a": 7}, minute=20),
        ]
        for deployments in (
            late_deployments,
            [make_deployment(3, SOUTH, {"a": 8, "b": 9}, minute=30)],
        ):
            add_file(folder, "connector_settings", deployments)
            query.processAllAvailable()
    finally:
        query.stop()

    result_df = bridges.stream_go_live(spark, folder, out.folder, transport=server)
    assert collect_sorted_tuples(result_df.drop("sensor_id")) == [
        (1, 0, "no_server", at(20), 2, "7", 201),
        (1, 1, "no_server", at(30), 3, "9", 201),
        (1, 2, "no_server", None, None, None, None),
        (2, 0, "no_datastreams", at(20), 2, "7", 201),
    ]
    urls = [f"{base_url}/Observations" for base_url in (NORTH, NORTH, SOUTH)]
    assert [request["url"] for request in server.requests()] == urls
    assert collect_sorted_tuples(delivery_log(out).read().filter("ok"), "endpoint") == [
        (url,) for url in urls
    ]
    assert collect_sorted_tuples(Backlog(out).readings(), "sensor_id") == [("never",)]
    assert delivery_log(out).log.read_run(2).count() == 1


def test_backlog_is_scanned_only_for_bridges_with_new_settings(
    spark, tmp_path, out, server
):
    folder = write_tables(
        tmp_path / "in",
        envelopes=[make_envelope(1, [make_element(value=1)], bridge_id=1)],
    )
    bridges.stream_go_live(spark, folder, out.folder, transport=server)
    (backlog_file,) = Path(out.folder, "backlog").rglob("*.parquet")
    # Corrupt the file so that any attempt to read it fails.
    backlog_file.write_bytes(b"unreadable")
    add_file(
        folder,
        "envelopes",
        [make_envelope(n, [make_element(value=n)], 0, n - 1) for n in (2, 3)],
    )
    add_file(
        folder, "connector_settings", [make_deployment(1, NORTH, {"a": 7}, bridge_id=2)]
    )
    result_df = bridges.stream_go_live(spark, folder, out.folder, transport=server)
    assert collect_sorted_tuples(result_df, "batch_id", "held_for") == [
        (1, "no_server"),
        (2, "no_server"),
        (3, None),
    ]
    assert server.results() == [3]


def test_release_prunes_days_before_oldest_pending_reading_of_sensor(
    spark, tmp_path, out, server
):
    minutes_per_day = 24 * 60
    never_mapped_envelopes = [
        make_envelope(n, [make_element(sensor_id="never")], minute=n * minutes_per_day)
        for n in range(3)
    ]
    new_sensor_envelopes = [
        make_envelope(10 + n, [make_element(value=n)], minute=n * minutes_per_day)
        for n in (1, 2)
    ]
    folder = write_tables(
        tmp_path / "in", envelopes=never_mapped_envelopes + new_sensor_envelopes
    )
    bridges.stream_go_live(spark, folder, out.folder, transport=server)
    # Corrupt the first day's file so that any attempt to read it fails.
    min(Path(out.folder, "backlog").rglob("*.parquet")).write_bytes(b"unreadable")

    # The sensor is mapped for one minute between its two readings, and later mapped permanently.
    temporary_deployments = [
        make_deployment(1, NORTH, {"a": 7}, minutes_per_day + 1),
        make_deployment(2, NORTH, {"b": 8}, minutes_per_day + 2),
    ]
    add_file(folder, "connector_settings", temporary_deployments)
    bridges.stream_go_live(spark, folder, out.folder, transport=server)
    assert collect_sorted_tuples(Backlog(out).sensors()) == [
        (1, "a", at(2 * minutes_per_day)),
        (1, "never", at(0)),
    ]

    add_file(
        folder,
        "connector_settings",
        [make_deployment(3, NORTH, {"a": 9}, 3 * minutes_per_day)],
    )
    result_df = bridges.stream_go_live(spark, folder, out.folder, transport=server)
    assert collect_sorted_tuples(
        result_df, "batch_id", "held_for", "datastream_id"
    ) == [
        (0, "no_server", None),
        (1, "no_server", None),
        (2, "unmapped", None),
        (11, "no_server", "7"),
        (12, "unmapped", "9"),
    ]
    assert server.results() == [1, 2]
    assert collect_sorted_tuples(out.log("waiting_sensors").read_run(2)) == [
        (1, "a", None)
    ]


@pytest.fixture
def two_servers(tmp_path):
    """Write two request files, routing even batch IDs to NORTH and odd ones to SOUTH."""
    deployments = [
        make_deployment(n, url, {"a": n}, bridge_id=n)
        for n, url in enumerate([NORTH, SOUTH])
    ]
    add_file(tmp_path / "in", "connector_settings", deployments)
    for batch_ids in (range(6), range(6, 12)):
        requests = [
            make_envelope(n, [make_element(value=n)], bridge_id=n % 2)
            for n in batch_ids
        ]
        add_file(tmp_path / "in", "envelopes", requests)
    return str(tmp_path / "in")


def test_unresponsive_server_does_not_delay_later_micro_batches(
    spark, two_servers, out, server
):
    options = {
        "settings": Settings(timeout_s=0.4, connections=2, patience=1),
        "transport": server,
    }
    server.transport = make_timeout_transport(SOUTH)
    with session_settings(spark, {FILES_PER_TRIGGER_SETTING: "1"}):
        for _ in range(2):
            result_df = bridges.stream_go_live(
                spark, two_servers, out.folder, **options
            )
    posted_values = server.results()
    assert sorted(posted_values[:7]) == sorted([1, *range(0, 12, 2)]) and posted_values[
        7:
    ] == [3, 5, 7, 9, 11]
    expected_statuses = [(n, None if n % 2 else 201) for n in range(12)]
    assert (
        collect_sorted_tuples(result_df, "batch_id", "status_code") == expected_statuses
    )


def test_stalled_server_stays_in_slow_lane_until_it_responds_promptly(
    spark, tmp_path, out, server
):
    options = {
        "settings": Settings(timeout_s=0.4, connections=1, patience=1),
        "transport": server,
    }
    folder = write_tables(
        tmp_path / "in", connector_settings=[make_deployment(1, SOUTH, {"a": 7})]
    )
    stalled_flags = []
    for batch_id, transport in enumerate(
        [
            make_timeout_transport(SOUTH),
            make_timeout_transport(SOUTH),
            accepting,
            accepting,
        ]
    ):
        server.transport = transport
        add_file(
            folder,
            "envelopes",
            [make_envelope(batch_id, [make_element(value=batch_id)])],
        )
        bridges.stream_go_live(spark, folder, out.folder, **options)
        stalled_flags.append(
            slow_lane.SlowLaneTables(out).stalled_servers() is not None
        )
    assert stalled_flags == [True, True, False, False]
    assert collect_sorted_tuples(
        out.log(slow_lane.DEFERRED_ATTEMPTS_TABLE).read(), "batch_id"
    ) == [(1,), (2,)]
    assert server.results() == [0, 1, 2, 3]


def test_slow_lane_runs_concurrently_with_main_stream(spark, two_servers, out, server):
    tables, server.transport = Tables(spark, two_servers), make_timeout_transport(SOUTH)
    sources = tables.stream("envelopes"), tables.stream(
        "connector_settings", eager=True
    )
    stream_args = (
        out,
        Settings(timeout_s=0.4, connections=2, patience=1),
        server,
        "100 milliseconds",
    )
    queries = [
        go_live.stream_go_live(*sources, *stream_args),
        slow_lane.stream_slow_lane(*stream_args),
    ]
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert sorted(server.results()) == list(range(12))
    assert go_live.read_current_outcomes(out).filter("endpoint IS NULL").isEmpty()


def test_replay_leaves_deferred_readings_to_slow_lane(spark, two_servers, out, server):
    options = {
        "settings": Settings(timeout_s=0.4, connections=2, patience=1),
        "transport": server,
    }
    server.transport = make_timeout_transport(SOUTH)
    with crash_at_commit("deferred_readings", PARTIAL_WRITE):
        bridges.stream_go_live(spark, two_servers, out.folder, **options)
    server.transport = accepting
    bridges.stream_go_live(spark, two_servers, out.folder, **options)
    assert sorted(server.results()) == list(range(12))
    assert not out.log(slow_lane.DEFERRED_ATTEMPTS_TABLE).read().isEmpty()
    assert collect_sorted_tuples(
        go_live.read_current_outcomes(out), "batch_id", "endpoint", "ok"
    ) == [(n, f"{[NORTH, SOUTH][n % 2]}/Observations", n != 1) for n in range(12)]
