"""Tests for delivery and sensor registration with per-bridge servers and datastream maps.

All servers and tokens in this module are dummy test values.
"""

import json
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, inline, lit

from gaugeline.jobs import bridges, delivery, ingest
from gaugeline.operators.observations import UNMAPPED_MESSAGE
from gaugeline.operators.registry import load_datastream_maps
from gaugeline.operators.routing import MESSAGES, NO_DATASTREAMS, NO_SERVER
from gaugeline.settings import Settings
from gaugeline.sinks import outbox
from gaugeline.sinks.server import UNORDERED_KEY
from gaugeline.sinks.transport import HttpResponse, HttpTransport
from gaugeline.sources.datastream_map import read_datastream_map
from tests.support.compare import collect_dicts, collect_sorted_tuples
from tests.support.rows import (
    make_deployment,
    make_element,
    make_envelope,
    make_df,
    reading,
)
from tests.support.servers import (
    accepting,
    make_status_transport,
    make_timeout_transport,
)

NORTH = "http://north.test"
SOUTH = "http://south.test"


def make_inputs_per_url(spark, urls):
    """Build the envelopes and connector settings DataFrames, each with one row per URL."""
    versions = [
        make_deployment(n, url, {"a": n}, bridge_id=n) for n, url in enumerate(urls)
    ]
    requests = [
        make_envelope(n, [make_element(value=n)], bridge_id=n) for n in range(len(urls))
    ]
    return make_df(spark, "envelopes", requests), make_df(
        spark, "connector_settings", versions
    )


def test_single_run_delivers_to_each_bridge_server_with_its_token(spark, out, server):
    settings = Settings(
        "http://a.test", "made-up-a", server_tokens={"http://b.test/": "made-up-b"}
    )
    tables = make_inputs_per_url(
        spark, ["http://a.test/", "http://b.test", "http://a.test.other", ""]
    )
    log = bridges.deliver_per_bridge(*tables, out, settings, server).outcomes
    assert collect_sorted_tuples(log, "batch_id", "ok") == [
        (0, True),
        (1, True),
        (2, True),
    ]
    sent = sorted(
        (
            record["body"]["result"],
            record["url"],
            record["headers"].get("Authorization"),
        )
        for record in server.requests()
    )
    assert sent == [
        (0, "http://a.test/Observations", "Bearer made-up-a"),
        (1, "http://b.test/Observations", "Bearer made-up-b"),
        (2, "http://a.test.other/Observations", None),
    ]
    logged = collect_sorted_tuples(
        out.log(delivery.ATTEMPTS_TABLE).read(), "batch_id", "endpoint"
    )
    assert (
        logged
        == collect_sorted_tuples(log, "batch_id", "endpoint")
        == [post[:2] for post in sent]
    )


def test_malformed_bridge_url_is_logged_as_failed_post(spark, out):
    # These URLs are rejected before any connection is opened.
    tables = make_inputs_per_url(spark, ["store.test", "http://[store.test"])
    log = bridges.deliver_per_bridge(*tables, out, Settings(), HttpTransport()).outcomes
    assert collect_sorted_tuples(log, "outcome", "ok") == [("sent", False)] * 2


def test_each_request_uses_settings_as_of_arrival_time(spark, out, server):
    versions = [
        make_deployment(1, NORTH, {}, minute=10),
        make_deployment(2, SOUTH, {"a": "replaced at once"}, minute=20),
        make_deployment(3, NORTH, {"a": 7, "b": ""}, minute=20),
    ]
    body = [make_element(value=1), make_element(sensor_id="b"), make_element(value=2)]
    arrivals = [(1, body, 9), (2, body, 10), (3, body, 20), (4, [], 21), (5, "{", 22)]
    requests = make_df(
        spark, "envelopes", [make_envelope(*arrival) for arrival in arrivals]
    )
    args = (make_df(spark, "connector_settings", versions), out, Settings(), server)
    server.transport = make_status_transport(None, if_body_has='"result":1.0')

    responses = bridges.deliver_per_bridge(requests, *args).answers
    assert collect_sorted_tuples(
        responses, "batch_id", "config_id", "mode", "endpoint", "sent"
    ) == [
        (1, None, "preview", None, 0),
        (2, 1, "preview", f"{NORTH}/Observations", 0),
        (3, 3, "live", f"{NORTH}/Observations", 2),
        (4, 3, "live", f"{NORTH}/Observations", 0),
    ]
    results = responses.select("batch_id", inline("results")).drop("body").collect()
    assert results == [
        (3, "a", "7", None, False, None),
        (3, "b", None, None, False, UNMAPPED_MESSAGE),
        (3, "a", "7", 201, True, None),
    ]

    rerun_responses = bridges.deliver_per_bridge(
        requests.filter("batch_id = 3"), *args
    ).answers
    assert collect_dicts(rerun_responses) == collect_dicts(
        responses.filter("batch_id = 3")
    )
    assert server.results() == [1, 2]
    assert out.changes("answers", ["batch_id"]).read().count() == 4
    assert collect_sorted_tuples(
        ingest.get_dry_runs_table(out).read(), "batch_id", "message"
    ) == [(1, MESSAGES[NO_SERVER]), (2, MESSAGES[NO_DATASTREAMS])]


@pytest.mark.parametrize(
    "largest, total, connections, widths",
    [
        ([90, 10], 100, 12, [10, 2]),
        ([998, 1, 1], 1000, 3, [1, 1, 1]),
        ([50, 25, 5, 5], 100, 4, [2, 1]),
        ([1, 1], 100, 2, []),
        ([], 0, 4, []),
    ],
)
def test_allocates_lanes_by_server_backlog(largest, total, connections, widths):
    assert outbox.allocate_lanes(largest, total, connections) == widths


@pytest.mark.parametrize("servers", ["aaaaaaaabbc", "aaaaaaaabcdefghi"])
def test_hot_server_gets_dedicated_partitions_and_small_servers_use_one_each(
    spark, servers
):
    readings = make_df(spark, "readings", map(reading, range(20 * len(servers))))
    backlog = readings.withColumn(
        "server", expr(f"substr('{servers}', batch_id div 20 + 1, 1)")
    )
    (batch,) = outbox.batch_by_server(
        backlog, UNORDERED_KEY, connections=4, wave_rows=1000
    )
    assignments = set(
        collect_sorted_tuples(
            batch.dealt().selectExpr("server", "spark_partition_id()")
        )
    )
    hot_partitions = {partition for name, partition in assignments if name == "a"}
    assert not hot_partitions & {
        partition for name, partition in assignments if name != "a"
    }
    assert Counter(name for name, _ in assignments) == {
        **dict.fromkeys(servers, 1),
        "a": 2,
    }


def test_unresponsive_server_is_deferred_until_others_are_posted_and_logged(
    spark, out, server
):
    versions = [
        make_deployment(n, url, {"a": n}, bridge_id=n)
        for n, url in enumerate([NORTH, SOUTH])
    ]
    requests = [
        make_envelope(n, [make_element(value=n)], bridge_id=n % 2) for n in range(24)
    ]
    tables = make_df(spark, "envelopes", requests), make_df(
        spark, "connector_settings", versions
    )
    settings = Settings(timeout_s=0.4, connections=2, wave_rows=4, patience=2)
    server.transport = make_timeout_transport(SOUTH)
    log = bridges.deliver_per_bridge(*tables, out, settings, server).outcomes

    posted = server.results()
    assert sorted(posted[:14]) == sorted([1, 3, *range(0, 24, 2)])
    assert sorted(posted[14:]) == list(range(5, 24, 2))
    assert collect_sorted_tuples(log, "batch_id", "ok") == [
        (n, n % 2 == 0) for n in range(24)
    ]
    logged = collect_sorted_tuples(
        out.log(delivery.ATTEMPTS_TABLE).read(), "response_id", "batch_id"
    )
    assert {batch_id for _, batch_id in logged[14:]} == set(posted[14:])
    responses = collect_sorted_tuples(
        out.log("answers").read_with_runs(), "batch_id", "run", "sent"
    )
    assert responses == [(n, str(n % 2), 1) for n in range(24)]


def test_retries_use_original_server_and_update_responses(spark, out, server):
    def respond_by_value(url, body, headers, timeout):
        statuses = [[201], [503, 500, 201], [400], [503, 503, 503]][
            int(json.loads(body)["result"])
        ]
        return HttpResponse(statuses[int(headers.get("Retry-Attempt", 0))])

    requests, versions = make_inputs_per_url(spark, [NORTH, SOUTH, NORTH, NORTH])
    server.transport = respond_by_value
    bridges.deliver_per_bridge(requests, versions, out, Settings(), server)
    updated_versions = versions.replace(SOUTH, "http://new.test", "base_url")
    for _ in range(2):
        outcomes = bridges.retry_per_bridge(
            requests, updated_versions, out, Settings(), server, max_rounds=2
        )
        assert collect_sorted_tuples(outcomes, "batch_id", "rounds", "outcome") == [
            (1, 2, "delivered"),
            (2, 0, "permanent"),
            (3, 2, "exhausted"),
        ]
    assert sorted(server.results()) == [0, 1, 1, 1, 2, 3, 3, 3]
    assert len(server.requests(f"{SOUTH}/Observations")) == 3
    responses = out.changes("answers", ["batch_id"]).read()
    assert collect_sorted_tuples(responses, "batch_id", "results.status_code") == [
        (0, [201]),
        (1, [201]),
        (2, [400]),
        (3, [503]),
    ]
    dead_letters = out.snapshot("dead_letters").read()
    assert collect_sorted_tuples(dead_letters, "value", "server") == [
        (2, NORTH),
        (3, NORTH),
    ]


@pytest.fixture
def fleet(spark):
    """Return readings and settings for three bridges sharing sensor ID ``a``. The third has no settings."""
    readings = [
        reading(1, 0, "a", bridge_id=1, sensor_name="North a", thing_name="North"),
        reading(1, 1, "known", bridge_id=1),
        reading(
            2, 0, "a", "nan", bridge_id=2, sensor_name="South a", thing_name="South"
        ),
        reading(3, 0, "a", bridge_id=2, sensor_name="Renamed"),
        reading(4, 0, "a", bridge_id=3, thing_name="East"),
        reading(4, 1, "b", bridge_id=3, thing_name="West"),
    ]
    versions = [
        make_deployment(1, SOUTH, {"a": "outdated"}, minute=0),
        make_deployment(2, f"{NORTH}/", {"known": 5, "a": "", "unused": ""}, minute=1),
        make_deployment(3, SOUTH, None, bridge_id=2, connector_name="south link"),
    ]
    return make_df(spark, "readings", readings), make_df(
        spark, "connector_settings", versions
    )


def get_created_ids(server, url):
    """Map the name of each entity posted to ``url`` to the ID the server returned."""
    records = server.requests(url)
    return {
        record["body"]["name"]: json.loads(record["answer"])["@iot.id"]
        for record in records
    }


def test_bridges_sharing_sensor_id_get_separate_entities_and_maps(
    spark, fleet, out, server, tmp_path
):
    settings = Settings(server_tokens={SOUTH: "made-up"})
    report = bridges.register_bridge_sensors(*fleet, out, settings, server)
    (north_id,) = get_created_ids(server, f"{NORTH}/Datastreams").values()
    south_id = get_created_ids(server, f"{SOUTH}/Datastreams")["South a Datastream"]
    assert collect_sorted_tuples(report) == [
        (1, 2, NORTH, "live", 1, 1, [("a", north_id), ("known", "5"), ("unused", "")]),
        (2, 3, SOUTH, "live", 1, 1, [("a", south_id)]),
        (3, None, None, "preview", 2, 0, []),
    ]
    assert [record["url"].endswith("/Datastreams") for record in server.requests()] == [
        0
    ] * 6 + [1] * 2
    (request,) = server.requests(f"{SOUTH}/Datastreams")
    assert request["body"]["Sensor"] == {
        "@iot.id": get_created_ids(server, f"{SOUTH}/Sensors")["South a"]
    }
    assert request["body"]["properties"]["connector"] == "south link"
    assert all(
        ("Authorization" in r["headers"]) == (SOUTH in r["url"])
        for r in server.requests()
    )

    (document,) = collect_dicts(out.documents("registration_previews").read())
    planned = [
        (stream["sensor_id"], stream["thing_name"])
        for stream in document["preview"]["datastreams"]
    ]
    assert (document["bridge_id"], planned) == (3, [("a", "East"), ("b", "West")])
    assert [thing["name"] for thing in document["preview"]["things"]] == [
        "East",
        "West",
    ]

    maps = out.documents("datastream_maps").read()
    deployed = maps.withColumns({"config_id": col("bridge_id"), "deployed_at": lit(0)})
    loaded = collect_sorted_tuples(
        load_datastream_maps(deployed), "bridge_id", "sensor_id", "datastream_id"
    )
    assert loaded == collect_sorted_tuples(
        report.select("bridge_id", inline("entries"))
    )
    (tmp_path / "south.map").write_text(
        maps.filter("bridge_id = 2").first().datastream_map
    )
    assert collect_sorted_tuples(
        read_datastream_map(spark, str(tmp_path / "south.map"))
    ) == [("a", south_id)]


def test_registration_rerun_posts_only_entities_without_id_on_target_server(
    fleet, out, server
):
    readings, versions = fleet
    settings = Settings(connections=2)
    server.transport = make_status_transport(500, if_body_has="South a")
    first_report = bridges.register_bridge_sensors(
        readings, versions, out, settings, server
    )
    assert collect_sorted_tuples(first_report, "bridge_id", "registered") == [
        (1, 1),
        (2, 0),
        (3, 0),
    ]
    assert server.bodies(f"{SOUTH}/Datastreams")[0]["Sensor"] == {"@iot.id": None}

    server.transport = accepting
    updated_versions = versions.replace(f"{NORTH}/", "http://new.test", "base_url")
    second_report = bridges.register_bridge_sensors(
        readings, updated_versions, out, settings, server
    )
    assert collect_sorted_tuples(second_report, "bridge_id", "registered") == [
        (1, 1),
        (2, 1),
        (3, 0),
    ]
    rerun_urls = [record["url"] for record in server.requests()[8:]]
    assert [url for url in rerun_urls if SOUTH in url] == [
        f"{SOUTH}/Sensors",
        f"{SOUTH}/Datastreams",
    ]
    assert len(rerun_urls) == 2 + 4


def test_unresponsive_server_does_not_delay_other_bridge_maps(fleet, out, server):
    settings = Settings(timeout_s=0.4, connections=2, patience=1)
    server.transport = make_timeout_transport(SOUTH)
    report = bridges.register_bridge_sensors(*fleet, out, settings, server)
    urls = [record["url"] for record in server.requests()]
    assert urls[4] == f"{NORTH}/Datastreams" and urls[-1] == f"{SOUTH}/Datastreams"
    assert len(urls) == len(set(urls)) == 8
    assert collect_sorted_tuples(report, "bridge_id", "registered") == [
        (1, 1),
        (2, 0),
        (3, 0),
    ]
    first_maps, last_maps = (
        collect_sorted_tuples(out.documents("datastream_maps").read(run))
        for run in (0, 1)
    )
    assert first_maps == last_maps


def test_backfill_delivers_readings_covered_by_latest_maps(spark, out, server):
    reading_specs = [
        (1, "a", 0),
        (1, "b", 1),
        (1, "a", "inf"),
        (2, "a", 3),
        (2, "a", 4),
        (3, "a", 5),
    ]
    rows = [
        reading(n, 0, *rest, bridge_id=bridge)
        for n, (bridge, *rest) in enumerate(reading_specs)
    ]
    versions = [
        make_deployment(1, NORTH, {"a": 7}),
        make_deployment(2, SOUTH, {"a": 8}, bridge_id=2),
    ]
    settings = Settings(timeout_s=0.4, connections=2, patience=1)
    server.transport = make_timeout_transport(SOUTH)

    def push():
        tables = make_df(spark, "readings", rows), make_df(
            spark, "connector_settings", versions
        )
        log = bridges.push_per_bridge(*tables, out, settings, server)
        return [
            outcome for _, outcome in collect_sorted_tuples(log, "batch_id", "outcome")
        ]

    assert push() == ["sent", "unmapped", "invalid", "sent", "sent", "preview"]
    versions.append(make_deployment(3, NORTH, {"a": 7, "b": 9}, minute=60))
    assert push() == ["sent", "sent", "invalid", "sent", "sent", "preview"]
    posted = [
        (body["result"], body["Datastream"]["@iot.id"]) for body in server.bodies()
    ]
    assert sorted(posted) == [(0, "7"), (1, "9"), (3, "8"), (4, "8")]
    assert len(server.requests(f"{SOUTH}/Observations")) == 2
