"""Tests that compare column expressions with plain Python results."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, lit, struct

from gaugeline.functions import answers, json_values, text, times
from tests.support.sessions import session_settings

EPOCH = datetime(1970, 1, 1)
TIMESTAMPS = [
    datetime(2026, 3, 29, 2, 30),
    datetime(2026, 10, 25, 2, 30, 0, 120_000),
    datetime(2026, 3, 8, 2, 59, 59, 999_999),
    datetime(1969, 12, 31, 23, 59, 59, 1),
    datetime(1500, 2, 3, 4, 5),
    datetime(9999, 12, 30, 0, 0, 10),
]

# (response text, Location header, expected ID, ID source). The malformed responses are synthetic.
RESPONSE_CASES = [
    ('{"@iot.id": 0, "id": 7}', "/Things(42)", "0", "iot_id"),
    ('{"@iot.id": null, "id": 7}', None, "7", "id"),
    ('{"@iot.id": ""}', "/Things(42)", "", "iot_id"),
    (f' {{"id": {2**128}}}\n', None, str(2**128), "id"),
    ('[{"id": 1}]', "/Things(42)", "42", "location"),
    ("{'id': 1}", "/Things('a-b')", "a-b", "location"),
    ('{"id": 1, "cut', "/Things(1)/Datastreams(9)", "9", "location"),
    ("", "/Things('')", "", "location"),
    ('{"ID": 1, "error": {"id": 2}}', "/Things(42)/", None, "none"),
    (None, None, None, "none"),
]


def evaluate(spark, values, data_type, expression):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression(col("x"))).collect()]


def test_display_names_match_python_title_case(spark):
    rng = random.Random(0)
    keys = [
        "pump_speed",
        "h2s_GAS",
        "dissolved-oxygen",
        "pH",
        "één_meter",
        "motor's",
        " a  b ",
        "",
    ]
    keys += ["".join(rng.choices("aZ_ -'2éÉßǆжЖ水𐐨𝛼", k=8)) for _ in range(500)]
    expected = [key.replace("_", " ").title() for key in keys]
    assert evaluate(spark, keys, "string", text.display_name) == expected


def test_message_signatures_normalize_case_numbers_and_whitespace(spark):
    messages = ["\tRetry in 15 S,\r\n  Ärger 3.50 ", " x"]
    expected = ["retry in # s, Ärger #.#", " x"]
    assert evaluate(spark, messages, "string", text.message_signature) == expected


@pytest.mark.parametrize("zone", ["UTC", "Europe/Amsterdam", "America/St_Johns"])
def test_time_arithmetic_ignores_session_time_zone(spark, zone):
    quarter_hour = timedelta(minutes=15)
    offset = timedelta(hours=-3, minutes=-30)

    def apply_time_functions(timestamp):
        return struct(
            times.format_iso_time(timestamp, lit("-03:30")),
            times.to_utc_time(timestamp, lit("-03:30")),
            times.to_utc_time(timestamp, lit("+0200")),
            times.floor_time(timestamp, quarter_hour),
            times.epoch_micros(timestamp),
            times.from_epoch_micros(times.epoch_micros(timestamp)),
        )

    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        results = evaluate(spark, TIMESTAMPS, "timestamp_ntz", apply_time_functions)
    assert [tuple(result) for result in results] == [
        (
            timestamp.replace(tzinfo=timezone(offset)).isoformat(),
            timestamp - offset,
            timestamp,
            timestamp - (timestamp - EPOCH) % quarter_hour,
            times.to_micros(timestamp - EPOCH),
            timestamp,
        )
        for timestamp in TIMESTAMPS
    ]


def test_object_members_parses_only_json_objects(spark):
    json_strings = [
        '{"a": 1, "b": "x", "c": null, "d": ""}',
        "{}",
        "",
        "{",
        "[1]",
        "7",
        None,
    ]
    expected = [{"a": "1", "b": "x", "d": ""}, {}, None, None, None, None, None]
    assert (
        evaluate(spark, json_strings, "string", json_values.object_members) == expected
    )


def test_entity_id_in_body_takes_precedence_over_location_header(spark):
    rows = [case[:2] for case in RESPONSE_CASES]
    responses_df = spark.createDataFrame(
        rows, "response_text string, location_header string"
    )
    assert [
        tuple(row) for row in answers.with_entity_ids(responses_df).collect()
    ] == RESPONSE_CASES


def test_is_success_requires_response_with_non_error_status(spark):
    statuses = [200, 303, 399, 400, 599, 600, None]
    results = evaluate(spark, statuses, "int", lambda _: answers.is_success("x"))
    assert results == [True, True, True, False, False, True, False]
