"""Generate small random tables with many edge cases. All data is synthetic.

Timestamps fall on a five-minute grid with up to one microsecond of jitter, so ties and exact
threshold values are common. The data is skewed toward one sensor, one batch, one bridge and one
group of duplicates. Rows are in random order, and IDs are uncorrelated with time.
"""

import json
import math
import random
from datetime import datetime, timedelta

from gaugeline.sinks.rehearsal import DRY_RUN_SETTINGS
from tests.support.rows import (
    ABSENT,
    at,
    make_element,
    make_envelope,
    make_registry_rows,
    reading,
    make_unit_rule,
)

SENSORS = {
    "main": ("flow", "m3/h", "flow", 1, 60),
    "side": ("flow", "L/s", "flow", 1, 7000),
    "in-1": ("pressure", "bar", "inlet", 1, 600),
    "in-2": ("pressure", "kPa", "inlet", 1, 120),
    "out": ("pressure", "bar", "outlet", 1, 0),
    "rpm": ("shaft_speed", "rpm", "speed", 1, None),
    "": ("h2s_GAS", "", "flow", 2, 240),
    " MAIN ": ("flow", "m3/h", "Flow", 2, 900),
    "égout-𝛼": ("eau-d'égout", "°C", None, 2, 100_000),
    "égout-～": ("", "bar", "speed", 2, 300),
}
RULES = [
    make_unit_rule(1, "flow", "m3/h", min_value=0.0, max_value=5.0),
    make_unit_rule(
        2, "flow", "L/s", base_unit="m3/h", factor=3.6, min_value=0.0, max_value=3.0
    ),
    make_unit_rule(3, "pressure", "bar", min_value=1.0),
    make_unit_rule(
        4, "pressure", "kPa", base_unit="bar", factor=0.01, shift=0.5, max_value=4.0
    ),
    make_unit_rule(5, "shaft_speed", "rpm"),
    make_unit_rule(6, "h2s_GAS", "", min_value=-1.0, max_value=3.0),
]
OFFSET_MINUTES = {
    "Z": 0,
    None: 0,
    "+02:00": 120,
    "-03:30": -210,
    "-00:30": -30,
    "+0200": 0,
    "": 0,
}

# Deliberately malformed or unusual request and response values.
BODIES = [None, "", " ", "restart", '{"readings":[{', "[]", "7", "null", '"x"', "{}"]
BODIES += [
    '{"readings":null}',
    '{"readings":{}}',
    '{"readings":"[]"}',
    '{"Readings":[]}',
]
VALUES = [
    "1.5",
    "-2e1",
    "+.5",
    True,
    False,
    10**30,
    "",
    "3,5",
    "12d",
    "NaN",
    "1e999",
    [1],
    None,
]
VALUES += [" 1_0_0.5\t", "1__0"]
TIMES = [
    1774735200,
    1774735200.25,
    1774735200250,
    -1.5,
    2e10,
    1e18,
    "2026-03-29",
    True,
    None,
]
TIMES += [
    "2026-03-29 02:30",
    "2026-03-29T02:30:00.1234567+0545",
    "2026-03-29T01:00-00:00",
]
TIMES += [
    "2026-02-30T10:00Z",
    "2026-03-29T24:00",
    "2026-03-29Z",
    "2026-03-29T10:00Z\n",
    "10:00",
]
TIMES += ["1774735200.5", "2026-03-29t02:30:00,5z"]
ID_TEXTS = [
    '{"@iot.id":%d}',
    '{"@iot.id":"%d"}',
    '{"@iot.id":null,"id":%d}',
    '[{"id":%d}]',
]
ID_TEXTS += [
    '{"@iot.id":"","id":%d}',
    '{"ID":%d}',
    '{"a":{"id":%d}}',
    '{"id":%d',
    "é" * 600 + "%d",
]
MAPS = [None, "", "{", "[1]", "{}", '{"a":null}', '{"":""}']
LOCATIONS = [
    None,
    "",
    "/T(4)",
    "/T('a-b')",
    "/T('')",
    "/T(1)/D(9)",
    "/T(4)/",
    "/T((2)",
    "/T(3)\n",
]
STATUSES = [201] * 6 + [200, 303, 400, 404, 429, 500, 503, 503, 599, 600, None, None]


def generate_edge_case_tables(seed):
    """Return shuffled rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    readings = _readings(rng)
    installed_sensors = {**SENSORS, "mute": ("flow", 3, 60)}
    tables = {
        "readings": readings,
        "envelopes": _random_envelopes(rng, readings),
        "registry": make_registry_rows(
            **{
                "main": "1",
                "side": "1",
                "Main": "0",
                "in-1": "x y",
                "out": "",
                "rpm": None,
                "": "7",
            }
        ),
        "connector_settings": _random_connector_settings(rng),
        "entity_responses": _random_entity_responses(rng, readings),
        "observation_responses": _random_attempts(rng, readings),
        "installations": [
            {
                "sensor_id": sensor_id,
                "sensor_role": role,
                "station_id": station_id,
                "interval_s": interval,
            }
            for sensor_id, (*_, role, station_id, interval) in installed_sensors.items()
        ],
        "unit_rules": RULES,
    }
    tables["connector_settings"] += _random_working_settings(rng)
    tables["field_checks"] = _random_field_checks(rng)
    return {table: rng.sample(rows, len(rows)) for table, rows in tables.items()}


def _random_time(rng, slots=300):
    return at(5 * rng.randrange(slots)) + timedelta(
        microseconds=rng.choice([0] * 8 + [1, -1])
    )


def _random_sensor(rng):
    return rng.choice(["main"] * 5 + list(SENSORS))


def _random_reading(rng):
    sensor_id = _random_sensor(rng)
    utc_time = _random_time(rng)
    if rng.random() < 0.02:
        utc_time = datetime(1969, 12, 31, 23, 20, 0, 500_000) + timedelta(
            minutes=rng.randrange(80)
        )
    hour = utc_time.hour
    value = [0, 2.5, 7, -2][hour % 4] if hour < 12 else round(rng.gauss(2, 0.3), 2)
    if rng.random() < 0.1:
        value = rng.choice([math.nan, math.inf, -math.inf, -0.0, 5, 40, -900, 1e-5])
    offset = rng.choice(list(OFFSET_MINUTES))
    return reading(
        sensor_id=sensor_id,
        sensor_name=rng.choice([f'Gauge "{sensor_id}"'] * 15 + [""]),
        observed_property=SENSORS[sensor_id][0],
        unit=rng.choice([SENSORS[sensor_id][1]] * 20 + ["L/s"]),
        value=value,
        event_time=utc_time + timedelta(minutes=OFFSET_MINUTES[offset]),
        utc_offset=offset,
        quality=rng.choice(["good"] * 8 + [None] * 4 + ["bad", "Good", ""]),
        thing_name=rng.choice(
            ["North"] * 12 + [None, "", "Wastewater Treatment Demo", "Süd"]
        ),
    )


def _readings(rng):
    batches = [
        [_random_reading(rng) for _ in range(rng.randint(1, 9))] for _ in range(120)
    ]
    batches += (
        [batches[0]] * 25 + batches[1:6] + [batch[::-1] for batch in batches[6:12]]
    )
    batches.append([_random_reading(rng) for _ in range(300)])
    rows = []
    for batch_id, batch in zip(rng.sample(range(-500, 500), len(batches)), batches):
        batch_metadata = {
            "batch_id": batch_id,
            "bridge_id": rng.choice([1, 1, 2]),
            "received_at": _random_time(rng),
        }
        positions = sorted(rng.sample(range(3 * len(batch)), len(batch)))
        rows += [
            {**row, **batch_metadata, "pos": pos} for row, pos in zip(batch, positions)
        ]
    return rows


def _random_element(rng, readings):
    source_row = rng.choice(readings)
    fields = {
        **{
            name: source_row[name]
            for name in ("sensor_id", "observed_property", "unit")
        },
        "value": rng.choice([1, 2.25, 99]),
        "timestamp": source_row["event_time"].isoformat()
        + (source_row["utc_offset"] or ""),
        "quality": rng.choice([ABSENT, ABSENT, "good", "bad", ""]),
        "thing_name": rng.choice([ABSENT, "North", ""]),
        "Unit": rng.choice([ABSENT] * 9 + [None, [], {"a": 1}, 1e300, False]),
    }
    edge_cases = {
        "value": VALUES,
        "timestamp": TIMES,
        "unit": [ABSENT, 1, {}],
        "quality": [None, 0],
    }
    for name, choices in edge_cases.items():
        if rng.random() < 0.008 * len(choices):
            fields[name] = rng.choice(choices)
    return rng.choice(
        [None, 7, "end", [fields["sensor_id"]]] + [make_element(**fields)] * 150
    )


def _random_envelopes(rng, readings):
    bodies = [
        [_random_element(rng, readings) for _ in range(rng.randrange(6))]
        for _ in range(200)
    ]
    bodies += BODIES + bodies[:5]
    return [
        {
            **make_envelope(batch_id, body, 0, rng.choice([1] * 12 + [2, 3, 4])),
            "received_at": _random_time(rng),
        }
        for batch_id, body in zip(rng.sample(range(-2000, -500), len(bodies)), bodies)
    ]


def _random_connector_settings(rng):
    def make_datastream_map():
        ids = [rng.randrange(60), str(rng.randrange(60)), "", None]
        return json.dumps(
            {f"s{rng.randrange(50)}": rng.choice(ids) for _ in range(3)}
            | {"k": ids[0] % 2}
        )

    return [
        {
            "config_id": config_id,
            "bridge_id": rng.choice([1, 1, 1, 2, 3, 9]),
            "deployed_at": at(60 * rng.randint(1, 20)),
            "connector_name": rng.choice([None, "", "north link"]),
            "base_url": rng.choice(
                [None, "", "//", " ", "http://a/v1//"] + [DRY_RUN_SETTINGS.base] * 4
            ),
            "datastream_map": rng.choice([f" {make_datastream_map()}\n"] * 10 + MAPS),
        }
        for config_id in range(60)
    ]


def _random_working_settings(rng):
    """Generate config versions that map active sensors, so that readings are posted and released."""

    def make_datastream_map():
        ids = [rng.randrange(60), str(rng.randrange(60)), "", None]
        return json.dumps({_random_sensor(rng): rng.choice(ids) for _ in range(5)})

    return [
        {
            "config_id": config_id,
            "bridge_id": rng.choice([1, 1, 1, 2]),
            "deployed_at": _random_time(rng, slots=330),
            "connector_name": None,
            "base_url": rng.choice(
                ["/", "http://a/v1/", DRY_RUN_SETTINGS.base, DRY_RUN_SETTINGS.base]
            ),
            "datastream_map": make_datastream_map(),
        }
        for config_id in range(-20, 0)
    ]


def _random_field_checks(rng):
    # Some of the values are deliberately invalid.
    values = [
        1.0,
        1.0,
        1.1,
        0.9,
        2.0,
        0.5,
        10.0,
        -1.0,
        0.0,
        -0.0,
        math.nan,
        math.inf,
        None,
    ]
    check_keys = [
        (rng.choice([_random_sensor(rng)] * 9 + ["Main"]), _random_time(rng))
        for _ in range(70)
    ]
    return [
        {
            "check_id": check_id,
            "sensor_id": sensor_id,
            "checked_at": checked_at,
            "shown_value": rng.choice(values[:6] * 3 + values),
            "reference_value": rng.choice(values[:4] * 6 + values),
        }
        for check_id, (sensor_id, checked_at) in enumerate(
            rng.choices(check_keys, k=140)
        )
    ]


def _random_entity_responses(rng, readings):
    source_rows = [row for row in readings if row["batch_id"] % 9 == 0] + readings[-40:]
    key_columns = {"Thing": "bridge_id", "ObservedProperty": "observed_property"}
    rows = []
    for response_id in range(-100, 300):
        source_row = rng.choice(source_rows)
        entity_type = rng.choice(
            ["Thing", "Sensor", "ObservedProperty", "thing"] + ["Datastream"] * 4
        )
        rows.append(
            {
                "response_id": response_id,
                "batch_id": rng.choice([source_row["batch_id"]] * 20 + [9999]),
                "pos": source_row["pos"],
                "kind": entity_type,
                "local_key": str(source_row[key_columns.get(entity_type, "sensor_id")]),
                "responded_at": _random_time(rng),
                "status_code": rng.choice(STATUSES),
                "location_header": rng.choice(LOCATIONS),
                "response_text": rng.choice(
                    [None] + [template % rng.randrange(3) for template in ID_TEXTS]
                ),
            }
        )
    return rows + rng.sample(rows, 30) + rows[:1] * 50


def _random_attempts(rng, readings):
    source_rows = (
        rng.choices(readings, k=900)
        + readings[:1] * 120
        + [reading(9999, 0, "ghost")] * 3
    )
    rows = [
        {
            **{name: source_row[name] for name in ("batch_id", "pos")},
            "response_id": response_id,
            "sensor_id": rng.choice([source_row["sensor_id"]] * 30 + ["other"]),
            "sent_at": source_row["received_at"] + (_random_time(rng, 5) - at(5)),
            "latency_ms": rng.choice([None, 5, 2_000_000_000]),
            "status_code": rng.choice(STATUSES),
            "response_text": rng.choice(
                [None, "", " Busy\t12 Ä\r\n", "busy 7 Ä", "𝛼" * 600]
            ),
            "transport_error": rng.choice([None] * 5 + ["", "no answer in 15 s"]),
        }
        for response_id, source_row in zip(
            rng.sample(range(5000), len(source_rows)), source_rows
        )
    ]
    return rows + rng.sample(rows, 60) + rows[:1] * 100
