"""Tests for the four ingestion modes, using a synthetic pumping station."""

import json
from pathlib import Path

import pytest

from gaugeline.jobs import delivery, ingest
from gaugeline.operators.routing import MESSAGES, NO_DATASTREAMS, NO_SERVER
from gaugeline.settings import Settings
from tests.support.compare import collect_dicts, collect_sorted_tuples
from tests.support.rows import (
    at,
    make_element,
    make_envelope,
    make_df,
    make_registry_rows,
)
from tests.support.servers import make_status_transport

LIVE_SETTINGS = Settings(base_url="http://store.test/v1//")
ENDPOINT = "http://store.test/v1/Observations"
PUMP_SENSOR = {
    "sensor_id": "rpm",
    "sensor_name": "Tacho",
    "observed_property": "pump_speed",
    "unit": "rpm",
}
STATION_ELEMENTS = [
    make_element(sensor_id="inlet", value=1.82, thing_name="North"),
    make_element(sensor_id="outlet", value=1.37),
    make_element(sensor_id="main", observed_property="flow", unit="m3/h", value=24.6),
    make_element(**PUMP_SENSOR, value=1450, thing_name="South"),
]
MEASUREMENT = {
    "phenomenonTime": "2026-04-17T10:00:00Z",
    "result": 1450.0,
    "resultQuality": "good",
}


@pytest.fixture
def envelopes(spark):
    return make_df(
        spark,
        "envelopes",
        [
            make_envelope(1, STATION_ELEMENTS),
            make_envelope(2, []),
            make_envelope(3, [*STATION_ELEMENTS, 7]),
        ],
    )


def registry(spark, **ids):
    return make_df(spark, "registry", make_registry_rows(**ids))


def documents(out, table_name):
    lines = [
        line
        for file in Path(out.folder, table_name).rglob("part-*")
        for line in file.read_text().splitlines()
    ]
    return {document["batch_id"]: document for document in map(json.loads, lines)}


def test_preview_includes_readings_and_observations(envelopes, out):
    ingest.ingest_preview(envelopes, out, Settings())
    previews = documents(out, "previews")
    assert previews[2] == {
        "batch_id": 2,
        "connector": "field link",
        "mode": "preview",
        "observations_endpoint": None,
        "readings": [],
        "payloads": [],
    }
    assert previews[1]["readings"][3] == {**STATION_ELEMENTS[3], "quality": "good"}
    assert previews[1]["payloads"][3] == {
        **MEASUREMENT,
        "parameters": {**PUMP_SENSOR, "thing_name": "South"},
    }
    assert set(previews) == {1, 2}
    assert collect_sorted_tuples(out.log("rejected_envelopes").read(), "batch_id") == [
        (3,)
    ]


def test_registration_preview_includes_full_entities(envelopes, out):
    settings = Settings(
        base_url="http://s/", things_path="/Assets", project="p", connector_name="c"
    )
    ingest.registration_preview(envelopes, out, settings)
    plan = documents(out, "registration_previews")[1]
    assert plan["thing"] == {
        "name": "North",
        "description": "Monitored asset",
        "properties": {"project": "p", "connector": "c"},
    }
    assert [entity["name"] for entity in plan["observed_properties"]] == [
        "Pressure",
        "Flow",
        "Pump Speed",
    ]
    assert plan["datastreams"][3]["unitOfMeasurement"] == {
        "name": "rpm",
        "symbol": "rpm",
        "definition": "rpm",
    }
    assert plan["datastreams"][3]["properties"] == {
        "sensor_id": "rpm",
        "unit": "rpm",
        "connector": "c",
    }
    assert plan["endpoints"]["things"] == "http://s/Assets"


def test_dry_runs_use_bridge_settings(spark, envelopes, out):
    version = {
        "config_id": 1,
        "bridge_id": 1,
        "deployed_at": at(0),
        "connector_name": "north link",
    }
    versions_df = make_df(
        spark, "connector_settings", [{**version, "base_url": "http://n/"}]
    )
    ingest.route_and_dry_run(envelopes, versions_df, out, Settings())
    dry_run = documents(out, "push_dry_runs")[1]
    assert (dry_run["mode"], dry_run["message"]) == (
        "preview",
        MESSAGES[NO_DATASTREAMS],
    )
    preview = dry_run["preview"]
    assert (preview["mode"], preview["connector"], len(preview["payloads"])) == (
        "live",
        "north link",
        4,
    )
    assert preview["observations_endpoint"] == "http://n/Observations"
    assert documents(out, "register_dry_runs") == {}


def test_delivery_continues_after_failures_and_counts_them_as_sent(
    spark, envelopes, out, server
):
    server.transport = make_status_transport(500, if_body_has="inlet")
    registry_df = registry(spark, inlet="1", outlet="", main="3", rpm="42")
    responses_df = ingest.ingest_and_deliver(
        envelopes, registry_df, out, LIVE_SETTINGS, server
    )
    assert collect_sorted_tuples(responses_df.drop("results")) == [
        (1, "live", 3, 2, 1, ENDPOINT),
        (2, "live", 0, 0, 0, ENDPOINT),
        (3, "rejected", 0, 0, 0, None),
    ]
    results = collect_dicts(responses_df.filter("batch_id = 1"))[0]["results"]
    assert [result["status_code"] for result in results] == [500, None, 201, 201]
    assert sorted(server.results()) == [1.82, 24.6, 1450]
    assert {request["url"] for request in server.requests()} == {ENDPOINT}
    assert server.bodies()[server.results().index(1450)] == {
        **MEASUREMENT,
        "Datastream": {"@iot.id": "42"},
        "parameters": PUMP_SENSOR,
    }
    assert delivery.delivery_log(out).read().count() == 4


@pytest.mark.parametrize(
    "settings, ids, reason, inner_mode",
    [
        (Settings(), {"rpm": "1"}, NO_SERVER, "preview"),
        (LIVE_SETTINGS, {}, NO_DATASTREAMS, "live"),
    ],
)
def test_delivery_falls_back_to_dry_run_without_server_or_datastreams(
    spark, envelopes, out, server, settings, ids, reason, inner_mode
):
    responses_df = ingest.ingest_and_deliver(
        envelopes, registry(spark, **ids), out, settings, server
    )
    assert collect_sorted_tuples(responses_df.filter("batch_id = 1")) == [
        (1, "preview", 0, 0, 0, [], None)
    ]
    dry_run = documents(out, "push_dry_runs")[1]
    assert (dry_run["message"], dry_run["preview"]["mode"]) == (
        MESSAGES[reason],
        inner_mode,
    )
    assert server.requests() == []


def test_delivery_with_blank_datastream_ids_is_live_but_sends_nothing(
    spark, envelopes, out, server
):
    responses_df = ingest.ingest_and_deliver(
        envelopes, registry(spark, rpm=""), out, LIVE_SETTINGS, server
    )
    assert collect_sorted_tuples(
        responses_df.filter("batch_id = 1").drop("results")
    ) == [(1, "live", 0, 0, 4, ENDPOINT)]
    assert server.requests() == []


def test_registration_creates_parents_first_and_links_their_ids(
    spark, envelopes, out, server
):
    responses_df = ingest.ingest_and_register(
        envelopes, registry(spark, old="9"), out, LIVE_SETTINGS, server
    )
    assert collect_sorted_tuples(responses_df, "batch_id", "mode", "created") == [
        (1, "live", 4),
        (2, "live", 0),
        (3, "rejected", 0),
    ]
    entity_types = [request["url"].rpartition("/")[2] for request in server.requests()]
    assert (
        sorted(entity_types[:9])
        == ["ObservedProperties"] * 3 + ["Sensors"] * 4 + ["Things"] * 2
    )
    assert entity_types[9:] == ["Datastreams"] * 4

    ids_by_name = {
        request["body"]["name"]: json.loads(request["answer"])
        for request in server.requests()
    }
    assert {
        "name": "Tacho Datastream",
        "description": "Datastream for Tacho",
        "observationType": "OM_Measurement",
        "unitOfMeasurement": {"name": "rpm", "symbol": "rpm", "definition": "rpm"},
        "properties": {"sensor_id": "rpm", "unit": "rpm", "connector": "field link"},
        "Thing": ids_by_name["North"],
        "Sensor": ids_by_name["Tacho"],
        "ObservedProperty": ids_by_name["Pump Speed"],
    } in server.bodies("/Datastreams")
    saved_registry = dict(collect_sorted_tuples(out.snapshot("registry").read()))
    assert (saved_registry["old"], saved_registry["rpm"], len(saved_registry)) == (
        "9",
        ids_by_name["Tacho Datastream"]["@iot.id"],
        5,
    )


def test_registration_falls_back_to_dry_run_without_server(
    spark, envelopes, out, server
):
    responses_df = ingest.ingest_and_register(
        envelopes, registry(spark), out, Settings(), server
    )
    assert collect_sorted_tuples(responses_df.filter("batch_id = 1")) == [
        (1, "preview", None, 0, [])
    ]
    assert len(documents(out, "register_dry_runs")[1]["preview"]["sensors"]) == 4
    assert server.requests() == []


def test_dry_runs_and_responses_accumulate_across_runs(spark, envelopes, out, server):
    for job in (ingest.ingest_and_deliver, ingest.ingest_and_register):
        for batch_id in (1, 2, 2):
            job(
                envelopes.filter(f"batch_id = {batch_id}"),
                registry(spark),
                out,
                Settings(),
                server,
            )
    for table in (
        ingest.get_dry_runs_table(out, "push"),
        ingest.get_dry_runs_table(out, "register"),
        out.changes("answers", ["batch_id"]),
        out.changes("registration_answers", ["batch_id"]),
    ):
        assert collect_sorted_tuples(table.read(), "batch_id", "mode") == [
            (1, "preview"),
            (2, "preview"),
        ]
        assert table.log.read().count() == 3
