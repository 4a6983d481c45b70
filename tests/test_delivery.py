"""Tests for the delivery jobs' payloads, ordering and retries."""

import json
import time
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gaugeline.jobs import delivery
from gaugeline.operators import delivery_reports, server_health
from gaugeline.plans.catalogue import PLANS
from gaugeline.plans.sql import load_statements
from gaugeline.settings import Settings
from gaugeline.sinks import outbox, rehearsal
from gaugeline.sinks.pacing import RateLimitConfig
from gaugeline.sinks.server import REQUEST_SENSOR_KEY, SENSOR_KEY
from gaugeline.sinks.transport import HttpResponse
from tests.support.compare import (
    assert_same_rows,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)
from tests.support.crashes import crash_at_commit
from tests.support.rows import at, make_df, make_registry_rows, reading
from tests.support.servers import (
    accepting,
    make_status_transport,
    make_crash_once_transport,
)

LIVE_SETTINGS = Settings(base_url="http://store.test/v1", connections=3)


@pytest.fixture
def registry(spark):
    return make_df(spark, "registry", make_registry_rows(a="1", b="2", c="3"))


def make_numbered_readings(spark, sensors):
    """Build one reading per sensor letter, in batches of three, with its input index as the value."""
    rows = [
        reading(index // 3, index % 3, sensor, index)
        for index, sensor in enumerate(sensors)
    ]
    return make_df(spark, "readings", rows[::-1])


def make_previous_log(spark, statuses_by_index):
    """Build a log of previous attempts from a mapping of reading index to status codes."""
    attempts = [
        (index, status)
        for index, statuses in statuses_by_index.items()
        for status in statuses
    ]
    rows = [
        {
            "response_id": 1_000 + offset,
            "batch_id": index // 3,
            "pos": index % 3,
            "status_code": status,
        }
        | {"sensor_id": "a", "sent_at": at(0)}
        for offset, (index, status) in enumerate(attempts)
    ]
    return make_df(spark, "observation_responses", rows + rows[:1])


def count_waves(attempts):
    """Count the writes to a log. Part files from one Spark write share the suffix after the task number."""
    return len(
        {file.name.split("-", 2)[2] for file in Path(attempts.path).rglob("part-*")}
    )


@pytest.mark.parametrize("wave_rows, has_waves", [(1_000, False), (32, True)])
def test_readings_are_posted_once_in_input_order_per_sensor(
    spark, registry, out, server, wave_rows, has_waves
):
    sensors = "aaabaaac" * 40
    settings = replace(LIVE_SETTINGS, wave_rows=wave_rows)
    log = delivery.push_observations(
        make_numbered_readings(spark, sensors), registry, out, settings, server
    )
    assert log.count() == len(log.collect()) == len(sensors)
    for sensor in "abc":
        posted = [value for value in server.results() if sensors[int(value)] == sensor]
        assert posted == [
            index for index, sensor_id in enumerate(sensors) if sensor_id == sensor
        ]
    attempts = out.log(delivery.ATTEMPTS_TABLE)
    assert (count_waves(attempts) > 1) == has_waves
    assert attempts.read().select("response_id").distinct().count() == len(sensors)


def test_push_resumes_after_crash_between_batches(spark, registry, out, server):
    args = (
        make_numbered_readings(spark, "a" * 200),
        registry,
        out,
        replace(LIVE_SETTINGS, wave_rows=32),
        server,
    )
    with crash_at_commit(delivery.ATTEMPTS_TABLE, committed=True):
        delivery.push_observations(*args)
    assert 0 < len(server.results()) < 200
    assert delivery.push_observations(*args).filter("ok").count() == 200
    assert server.results() == list(range(200))


@pytest.mark.parametrize(
    "name", ["push_observations", "resume_delivery", "paced_live_delivery"]
)
def test_batching_does_not_change_results(spark, awkward_folder, out, name):
    settings = replace(rehearsal.DRY_RUN_SETTINGS, connections=2, wave_rows=150)
    result = PLANS[name](spark, awkward_folder, out.folder, settings)
    assert_same_rows(
        collect_dicts(result), run_sql(awkward_folder, load_statements()[name])
    )
    assert count_waves(out.log(delivery.ATTEMPTS_TABLE)) > 1


def test_large_backlog_is_split_into_full_batches_plus_remainder(spark):
    readings = make_numbered_readings(spark, "a" * 141)
    batches = list(
        outbox.batch_by_lane(readings, SENSOR_KEY, connections=2, wave_rows=2)
    )
    assert len(batches) == 71
    assert [collect_sorted_tuples(batches[n].rows, "value") for n in (0, 69, 70)] == [
        [(0,), (1,)],
        [(138,), (139,)],
        [(140,)],
    ]


def test_hot_sensor_gets_dedicated_partition_and_does_not_block_others(spark):
    readings = make_numbered_readings(spark, "aaaaaaabcd" * 5)
    first_batch, *later_batches = outbox.batch_by_lane(
        readings, SENSOR_KEY, connections=2, wave_rows=15
    )
    assignments = first_batch.dealt().selectExpr(
        "spark_partition_id()", "sensor_id = 'a'"
    )
    assert Counter(collect_sorted_tuples(assignments)) == {
        (0, True): 15,
        (1, False): 15,
    }
    assert [
        batch.rows.filter("sensor_id = 'a'").count() for batch in later_batches
    ] == [15, 5]


def test_large_request_preserves_per_sensor_order(spark, registry, out):
    rows = [reading(1, pos, "abc"[pos % 3]) for pos in range(25_000)]
    readings = make_df(spark, "readings", rows)
    delivery.push_observations(
        readings, registry, out, LIVE_SETTINGS, accepting, REQUEST_SENSOR_KEY
    )
    posts = collect_sorted_tuples(
        out.log(delivery.ATTEMPTS_TABLE).read(),
        "sensor_id",
        "sent_at",
        "response_id",
        "pos",
    )
    assert [pos for *_, pos in posts] == sorted(range(25_000), key=lambda pos: pos % 3)


def test_push_scans_readings_once(spark, registry, out, server):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    readings = make_numbered_readings(spark, "abxab")
    settings = replace(LIVE_SETTINGS, wave_rows=1)
    delivery.push_observations(
        readings.mapInArrow(count_rows, readings.schema),
        registry,
        out,
        settings,
        server,
    )
    assert rows_scanned.value == 5


def test_delivery_log_retains_readings_from_previous_runs(spark, registry, out, server):
    readings = make_numbered_readings(spark, "axaaaa")
    for batch_id in (0, 1, 1):
        batch = readings.filter(f"batch_id = {batch_id}")
        log = delivery.push_observations(batch, registry, out, LIVE_SETTINGS, server)
        assert collect_sorted_tuples(log, "batch_id") == [(batch_id,)] * 3
    outcome_counts = delivery.delivery_log(out).read().groupBy("outcome").count()
    assert collect_sorted_tuples(outcome_counts) == [("sent", 5), ("unmapped", 1)]


def test_rerun_of_one_reading_writes_one_row(spark, registry, out, server):
    readings = make_numbered_readings(spark, "ax" * 50)
    table = delivery.delivery_log(out)
    delivery.push_observations(readings, registry, out, LIVE_SETTINGS, server)
    updated_registry = make_df(spark, "registry", make_registry_rows(x="9"))
    delivery.push_observations(
        readings.filter("value = 1"), updated_registry, out, LIVE_SETTINGS, server
    )
    assert spark.read.parquet(table.log.path).count() == 100 + 1
    assert collect_sorted_tuples(table.read().groupBy("outcome").count()) == [
        ("sent", 51),
        ("unmapped", 49),
    ]


def test_rerun_after_task_failure_does_not_repost_completed_partitions(
    spark, registry, out, server
):
    attempts_path = Path(out.folder, delivery.ATTEMPTS_TABLE)

    def fail_after_other_partition_commits(url, body, headers, timeout):
        if '"sensor_id":"b"' not in body:
            return HttpResponse(201)
        deadline = time.monotonic() + 60
        while (
            not any(attempts_path.glob("run=*/part-*")) and time.monotonic() < deadline
        ):
            time.sleep(0.05)
        raise RuntimeError("lane lost")

    args = (
        make_numbered_readings(spark, "aaab" * 5),
        registry,
        out,
        replace(LIVE_SETTINGS, connections=2),
    )
    with pytest.raises(Exception, match="lane lost"):
        delivery.push_observations(*args, fail_after_other_partition_commits)
    assert delivery.push_observations(*args, server).filter("ok").count() == 20
    assert server.results() == [3, 7, 11, 15, 19]


def test_response_ids_grow_with_post_count_not_run_count(spark, registry, out, server):
    readings = make_numbered_readings(spark, "abc" * 3)
    for batch_id in range(3):
        batch = readings.filter(f"batch_id = {batch_id}")
        delivery.push_observations(batch, registry, out, LIVE_SETTINGS, server)
    ids = collect_sorted_tuples(
        out.log(delivery.ATTEMPTS_TABLE).read(), "response_id", "batch_id"
    )
    assert [batch_id for _, batch_id in ids] == [0, 0, 0, 1, 1, 1, 2, 2, 2]
    assert len(dict(ids)) == 9 and max(dict(ids)) <= 9 * LIVE_SETTINGS.connections


def test_rerun_posts_only_newly_deliverable_readings(spark, registry, out, server):
    readings = make_numbered_readings(spark, "axa")
    first_log = delivery.push_observations(
        readings, registry, out, LIVE_SETTINGS, server
    )
    assert collect_sorted_tuples(first_log, "pos", "outcome") == [
        (0, "sent"),
        (1, "unmapped"),
        (2, "sent"),
    ]
    second_log = delivery.push_observations(
        readings,
        make_df(spark, "registry", make_registry_rows(x="9")),
        out,
        LIVE_SETTINGS,
        server,
    )
    assert collect_sorted_tuples(second_log, "pos", "datastream_id") == [
        (0, "1"),
        (1, "9"),
        (2, "1"),
    ]
    assert server.results() == [0, 2, 1]


def test_auth_token_is_sent_but_never_stored(spark, registry, out, server):
    # The token is a dummy test value.
    settings = replace(LIVE_SETTINGS, auth_token="made-up-token")

    def echo_headers(url, body, headers, timeout):
        if '"sensor_id":"b"' in body:
            raise ConnectionError(f"could not send {headers}")
        return HttpResponse(401, str(headers), f"refused {headers}")

    server.transport = echo_headers
    log = delivery.push_observations(
        make_numbered_readings(spark, "ab"), registry, out, settings, server
    )
    request = server.requests()[0]
    assert (request["headers"]["Authorization"], request["timeout"]) == (
        "Bearer made-up-token",
        15,
    )
    assert request["headers"]["Content-Type"] == "application/json"
    stored = str(
        [
            collect_dicts(log),
            collect_dicts(out.log(delivery.ATTEMPTS_TABLE).read()),
            settings,
        ]
    )
    assert "could not send" in stored and "made-up-token" not in stored
    with pytest.raises(ValueError, match="^auth_token must be printable ASCII$"):
        Settings(auth_token="made-up-token\n")


def test_omits_authorization_header_without_token(spark, registry, out, server):
    delivery.push_observations(
        make_numbered_readings(spark, "a"), registry, out, LIVE_SETTINGS, server
    )
    assert "Authorization" not in server.requests()[0]["headers"]


def test_task_retry_reuses_idempotency_keys_and_logs_posts_once(
    spark, registry, out, server
):
    server.transport = make_crash_once_transport(if_body_has='"result":2.0')
    log = delivery.push_observations(
        make_numbered_readings(spark, "aaaa"), registry, out, LIVE_SETTINGS, server
    )
    assert server.results() == [0, 1, 2, 0, 1, 2, 3]
    assert (
        len({request["headers"]["Idempotency-Key"] for request in server.requests()})
        == 4
    )
    assert log.filter("ok").count() == log.count() == 4


def test_reports_read_attempts_log_written_by_push(spark, registry, out):
    readings = make_numbered_readings(spark, "abab")
    delivery.push_observations(
        readings,
        registry,
        out,
        LIVE_SETTINGS,
        make_status_transport(None, '"sensor_id":"b"'),
    )
    attempts = out.log(delivery.ATTEMPTS_TABLE).read()
    findings = delivery_reports.delivery_reconciliation(readings, registry, attempts)
    assert (
        collect_sorted_tuples(findings, "sensor_id", "finding")
        == [("b", "undelivered")] * 2
    )
    error_classes = server_health.delivery_error_classes(attempts)
    assert collect_sorted_tuples(error_classes, "status", "signature", "attempts") == [
        (0, "timeouterror", 2)
    ]


def test_resume_posts_unattempted_readings_once(spark, registry, out, server):
    readings = make_numbered_readings(spark, "aaxaa")
    previous_log = make_previous_log(spark, {0: [201], 3: [500]})
    for _ in range(2):
        resumed = delivery.resume_delivery(
            readings, registry, previous_log, out, LIVE_SETTINGS, server
        )
        assert collect_sorted_tuples(resumed, "batch_id", "pos", "send_no") == [
            (0, 1, 1),
            (1, 1, 2),
        ]
    assert server.results() == [1, 4]
    assert (
        out.log(delivery.ATTEMPTS_TABLE).read().filter("response_id <= 1001").isEmpty()
    )


def test_retries_stop_on_success_permanent_failure_or_max_rounds(
    spark, registry, out, server
):
    def respond_by_value(url, body, headers, timeout):
        statuses = {"0.0": [503, 201], "1.0": [400], "2.0": [429, 500, 503]}
        value = body.partition('"result":')[2][:3]
        return HttpResponse(statuses[value][int(headers["Retry-Attempt"]) - 1])

    server.transport = respond_by_value
    previous_log = make_previous_log(
        spark, {0: [None, 500], 1: [429], 2: [503], 3: [503, 404], 4: [201, 500]}
    )
    args = (
        make_numbered_readings(spark, "aaaaaa"),
        registry,
        previous_log,
        out,
        LIVE_SETTINGS,
        server,
        3,
        0.01,
    )
    with crash_at_commit(delivery.ATTEMPTS_TABLE, committed=True):
        delivery.retry_failed_deliveries(*args)
    for _ in range(2):
        assert collect_sorted_tuples(
            delivery.retry_failed_deliveries(*args).drop("sensor_id")
        ) == [
            (0, 0, 2, 2, 201, "delivered"),
            (0, 1, 1, 1, 400, "permanent"),
            (0, 2, 1, 3, 503, "exhausted"),
            (1, 0, 2, 0, 404, "permanent"),
        ]
    assert sorted(server.results()) == [0, 0, 1, 2, 2, 2]
    assert collect_sorted_tuples(out.snapshot("dead_letters").read(), "value") == [
        (1,),
        (2,),
        (3,),
    ]


def test_retries_stop_when_no_failures_remain(spark, registry, out, server):
    readings = make_numbered_readings(spark, "a")
    previous_log = make_previous_log(spark, {0: [503]})
    for _ in range(2):
        delivery.retry_failed_deliveries(
            readings, registry, previous_log, out, LIVE_SETTINGS, server
        )
    assert count_waves(out.log(delivery.ATTEMPTS_TABLE)) == 1


def test_reaches_target_rate_when_connections_far_exceed_cores(
    spark, registry, out, server
):
    readings = make_numbered_readings(spark, "a" * 400)
    settings = replace(LIVE_SETTINGS, connections=80)
    delivery.deliver_rate_limited(
        readings, registry, out, settings, server, RateLimitConfig(200)
    )
    attempts_by_lane = out.log(delivery.ATTEMPTS_TABLE).read().groupBy("lane")
    spans = collect_sorted_tuples(
        attempts_by_lane.agg((F.max("sent_at") - F.min("sent_at")).alias("span")),
        "span",
    )
    assert len(spans) == spark.sparkContext.defaultParallelism
    assert all(span.total_seconds() < 6 for (span,) in spans)


def test_throttled_rate_carries_over_to_next_batch(spark, registry, out):
    def throttle_once(url, body, headers, timeout):
        return HttpResponse(
            429 if '"result":1.0' in body and "Retry-Attempt" not in headers else 201
        )

    readings = make_numbered_readings(spark, "aaa")
    settings = replace(LIVE_SETTINGS, connections=1, wave_rows=2)
    delivery.deliver_rate_limited(
        readings, registry, out, settings, throttle_once, RateLimitConfig(1000)
    )
    second_batch = out.log(delivery.ATTEMPTS_TABLE).read().filter("pos = 2")
    assert collect_sorted_tuples(second_batch, "pace") == [(pytest.approx(0.54),)]


def test_rate_limit_applies_across_all_connections(spark, registry, out, server):
    readings = make_numbered_readings(spark, "a" * 180)
    outcomes = delivery.deliver_rate_limited(
        readings, registry, out, LIVE_SETTINGS, server, RateLimitConfig(90)
    )
    assert outcomes.filter("outcome = 'delivered'").count() == 180
    timestamps = [request["at"] / 1e9 for request in server.requests()]
    peak_posts_per_second = max(
        sum(start <= ts < start + 1 for ts in timestamps) for start in timestamps
    )
    assert peak_posts_per_second <= 90 + LIVE_SETTINGS.connections


def test_long_outage_leaves_backlog_pending_for_next_run(spark, registry, out, server):
    rate_limit = RateLimitConfig(10_000, first_pause_s=0.001, attempts=2, give_ups=1)
    settings = replace(LIVE_SETTINGS, wave_rows=10)
    args = (
        make_numbered_readings(spark, "abc" * 30),
        registry,
        out,
        settings,
        server,
        rate_limit,
    )
    server.transport = make_status_transport(503)
    outcomes = delivery.deliver_rate_limited(*args).groupBy("outcome").count()
    assert collect_sorted_tuples(outcomes) == [("pending", 90)]
    failed_post_count = len(server.results())
    assert failed_post_count <= 12

    server.transport = make_status_transport(400, if_body_has='"result":7.0')
    outcomes = delivery.deliver_rate_limited(*args).groupBy("outcome").count()
    assert collect_sorted_tuples(outcomes) == [("delivered", 89), ("refused", 1)]
    server.transport = accepting
    delivery.deliver_rate_limited(*args)
    assert sorted(server.results()[failed_post_count:]) == list(range(90))


def test_rejects_reusing_log_with_different_server(spark, registry, out, server):
    readings = make_numbered_readings(spark, "a")
    delivery.push_observations(readings, registry, out, LIVE_SETTINGS, server)
    other_settings = replace(LIVE_SETTINGS, base_url="http://other.test/v1")
    with pytest.raises(ValueError, match="another server"):
        delivery.push_observations(readings, registry, out, other_settings, server)


def test_bulk_request_is_data_array_sorted_by_time(spark, registry, out, server):
    rows = [
        reading(1, 0, "a", 1.5, minute=1, quality="süß"),
        reading(1, 1, "a", 1e-7, minute=0),
    ]
    server.transport = lambda *request: HttpResponse(
        201, text='["http://s/Observations(7)", "error"]'
    )
    outcomes = delivery.deliver_in_bulk(
        make_df(spark, "readings", rows), registry, out, LIVE_SETTINGS, server
    )
    ((data_array,),) = server.bodies("/v1/CreateObservations")
    assert data_array == {
        "Datastream": {"@iot.id": "1"},
        "components": ["phenomenonTime", "result", "resultQuality"],
        "dataArray": [
            ["2026-03-28T22:00:00Z", 1e-7, "good"],
            ["2026-03-28T22:01:00Z", 1.5, "süß"],
        ],
    }
    assert collect_sorted_tuples(outcomes, "pos", "observation_id", "ok") == [
        (0, None, False),
        (1, "7", True),
    ]


def test_bulk_rerun_retries_only_chunks_with_transient_errors(
    spark, registry, out, server
):
    def respond_by_datastream(url, body, headers, timeout):
        # The first response deliberately contains more links than the request has entries.
        responses = {
            "1": HttpResponse(201, text='["O(1)","O(2)","O(3)"]'),
            "2": HttpResponse(400),
        }
        return responses.get(
            json.loads(body)[0]["Datastream"]["@iot.id"], HttpResponse(503)
        )

    def run_bulk_delivery(transport):
        server.transport = transport
        readings = make_numbered_readings(spark, "abccc")
        outcomes = delivery.deliver_in_bulk(
            readings, registry, out, LIVE_SETTINGS, server, chunk_size=2
        )
        return collect_sorted_tuples(outcomes, "sensor_id", "status_code", "ok")

    terminal_outcomes = [("a", 201, True), ("b", 400, False)]
    assert (
        run_bulk_delivery(respond_by_datastream)
        == terminal_outcomes + [("c", 503, False)] * 3
    )
    created_response = HttpResponse(201, text='["O(4)","O(5)"]')
    assert (
        run_bulk_delivery(lambda *request: created_response)
        == terminal_outcomes + [("c", 201, True)] * 3
    )
    assert len(server.requests()) == 4 + 2
