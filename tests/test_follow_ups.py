"""Tests for the jobs that register a stream's backlogged sensors and retry its failed posts."""

from gaugeline.plans import bridges
from gaugeline.settings import Settings
from gaugeline.sources.tables import Tables
from gaugeline.streaming import follow_ups, go_live
from gaugeline.streaming.backlog import Backlog
from tests.support.compare import collect_sorted_tuples
from tests.support.crashes import PARTIAL_WRITE, crash_at_commit
from tests.support.rows import (
    add_file,
    at,
    make_deployment,
    make_element,
    make_envelope,
    write_tables,
)
from tests.support.servers import (
    accepting,
    make_status_transport,
    make_timeout_transport,
)

# Fake server URLs for testing.
NORTH = "http://north.test"
SOUTH = "http://south.test"


def test_running_stream_releases_readings_of_concurrently_registered_sensors(
    spark, tmp_path, out, server
):
    body = [
        make_element(),
        make_element(sensor_id="new"),
        make_element(sensor_id="unlucky"),
    ]
    folder = write_tables(
        tmp_path / "in",
        envelopes=[
            make_envelope(1, body, minute=5),
            make_envelope(2, body[1:2], bridge_id=2),
        ],
        connector_settings=[make_deployment(1, NORTH, {"a": 7})],
    )
    tables = Tables(spark, folder)
    backlog_snapshots = []
    sources = tables.stream("envelopes"), tables.stream(
        "connector_settings", eager=True
    )
    query = go_live.stream_go_live(
        *sources, out, Settings(), server, "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        for transport in (
            make_status_transport(500, if_body_has='"sensor_id":"unlucky"'),
            accepting,
        ):
            server.transport = transport
            follow_ups.register_backlog_sensors(
                tables.connector_settings, out, Settings(), server
            )
            query.processAllAvailable()
            backlog_snapshots.append(
                collect_sorted_tuples(Backlog(out).sensors(), "bridge_id", "sensor_id")
            )
    finally:
        query.stop()

    assert backlog_snapshots == [[(1, "unlucky"), (2, "new")], [(2, "new")]]
    posted_sensor_ids = [
        body["properties"]["sensor_id"] for body in server.bodies("/Datastreams")
    ]
    assert (
        sorted(posted_sensor_ids) == ["new", "unlucky", "unlucky"]
        and len(server.bodies("/Things")) == 1
    )
    outcomes_df = go_live.read_current_outcomes(out)
    assert collect_sorted_tuples(
        outcomes_df, "batch_id", "pos", "held_for", "released_at", "config_id", "ok"
    ) == [
        (1, 0, None, at(5), 1, True),
        (1, 1, "unmapped", at(5).replace(microsecond=1), -1, True),
        (1, 2, "unmapped", at(5).replace(microsecond=2), -2, True),
        (2, 0, "no_server", None, None, False),
    ]
    assert len(server.results()) == 3


def test_datastream_id_is_reused_after_crash_but_not_after_server_change(
    spark, tmp_path, out, server
):
    folder = write_tables(
        tmp_path / "in",
        envelopes=[
            make_envelope(n, [make_element(value=n)], bridge_id=n) for n in (1, 2)
        ],
        connector_settings=[make_deployment(n, NORTH, {}, bridge_id=n) for n in (1, 2)],
    )
    with crash_at_commit("completed_settings", PARTIAL_WRITE):
        bridges.onboard_held_sensors(spark, folder, out.folder, transport=server)

    new_deployments = [
        make_deployment(3, NORTH, {}, 10, bridge_id=1),
        make_deployment(4, SOUTH, {}, 10, bridge_id=2),
    ]
    add_file(folder, "connector_settings", new_deployments)
    add_file(
        folder,
        "envelopes",
        [make_envelope(n + 2, [make_element(value=n + 2)], 20, n) for n in (1, 2)],
    )
    result_df = bridges.onboard_held_sensors(
        spark, folder, out.folder, transport=server
    )

    urls = sorted(request["url"] for request in server.requests("/Datastreams"))
    assert urls == [f"{base_url}/Datastreams" for base_url in (NORTH, NORTH, SOUTH)]
    datastream_ids = dict(collect_sorted_tuples(result_df, "batch_id", "datastream_id"))
    assert (
        datastream_ids[1] == datastream_ids[3] != datastream_ids[4]
        and None not in datastream_ids.values()
    )
    assert datastream_ids[4] in server.requests(f"{SOUTH}/Datastreams")[0]["answer"]
    assert sorted(server.results()) == [1, 2, 3, 4]


def test_main_and_slow_lane_failures_are_retried_against_original_endpoint(
    spark, tmp_path, out, server
):
    options = {
        "settings": Settings(timeout_s=0.4, connections=1, patience=1),
        "transport": server,
    }
    body = [
        make_element(value=1),
        make_element(value=2),
        make_element(value=3, unit="refused"),
    ]
    folder = write_tables(
        tmp_path / "in",
        envelopes=[make_envelope(1, body)],
        connector_settings=[make_deployment(1, SOUTH, {"a": 7})],
    )
    server.transport = make_timeout_transport(SOUTH)
    bridges.stream_go_live(spark, folder, out.folder, **options)

    server.transport = make_status_transport(400, if_body_has="refused")
    add_file(
        folder, "connector_settings", [make_deployment(2, NORTH, {"a": 8}, minute=5)]
    )
    for _ in range(2):
        result_df = bridges.retry_released_readings(
            spark, folder, out.folder, **options
        )
    assert collect_sorted_tuples(
        result_df, "pos", "datastream_id", "rounds", "outcome"
    ) == [(0, "7", 1, "delivered"), (1, "7", 1, "delivered"), (2, "7", 1, "permanent")]
    assert [request["url"] for request in server.requests()] == [
        f"{SOUTH}/Observations"
    ] * 6
    assert collect_sorted_tuples(
        go_live.retry_output(out).snapshot("dead_letters").read(), "value"
    ) == [(3.0,)]
    assert collect_sorted_tuples(
        go_live.read_current_outcomes(out), "pos", "status_code", "ok"
    ) == [(0, 201, True), (1, 201, True), (2, 400, False)]
