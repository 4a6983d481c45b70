"""Build small input tables for tests. All sensors, stations and values are synthetic."""

import json
import os
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gaugeline.sources.schemas import SCHEMAS_BY_TABLE

START = datetime(2026, 3, 28, 22)
ABSENT = object()

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def at(minutes):
    """Return the timestamp the given number of minutes after START."""
    return START + timedelta(minutes=minutes)


def reading(batch_id=1, pos=0, sensor_id="a", value=1.0, minute=0, **changes):
    """Build a ``readings`` row that was measured and received at the given minute."""
    return {
        "batch_id": batch_id,
        "pos": pos,
        "bridge_id": 1,
        "received_at": at(minute),
        "sensor_id": sensor_id,
        "sensor_name": f"Gauge {sensor_id}",
        "observed_property": "pressure",
        "unit": "bar",
        "value": float(value),
        "event_time": at(minute),
        "utc_offset": "Z",
        **changes,
    }


def make_element(**changes):
    """Build a raw reading payload as sent by a bridge, omitting fields set to ABSENT."""
    fields = {
        "sensor_id": "a",
        "sensor_name": "Gauge a",
        "observed_property": "pressure",
        "unit": "bar",
        "value": 1.5,
        "timestamp": "2026-04-17T10:00:00Z",
        **changes,
    }
    return {name: value for name, value in fields.items() if value is not ABSENT}


def make_envelope(batch_id, body, minute=0, bridge_id=1):
    """Build an ``envelopes`` row. A list body is serialized as JSON under the ``readings`` key."""
    body_text = json.dumps({"readings": body}) if isinstance(body, list) else body
    return {
        "batch_id": batch_id,
        "bridge_id": bridge_id,
        "received_at": at(minute),
        "body": body_text,
    }


def make_deployment(config_id, base_url, ids, minute=0, bridge_id=1, **changes):
    """Build a ``connector_settings`` row, where ``ids`` maps sensor IDs to datastream IDs."""
    version_fields = {
        "config_id": config_id,
        "bridge_id": bridge_id,
        "deployed_at": at(minute),
    }
    return {
        **version_fields,
        "base_url": base_url,
        "datastream_map": json.dumps(ids),
        **changes,
    }


def make_registry_rows(**ids):
    """Build ``registry`` rows that map sensor IDs to datastream IDs."""
    return [
        {"sensor_id": sensor_id, "datastream_id": datastream_id}
        for sensor_id, datastream_id in ids.items()
    ]


def make_unit_rule(rule_id=1, observed_property="pressure", unit="bar", **changes):
    """Build a ``unit_rules`` row, defaulting to an identity conversion with no value bounds."""
    key_fields = {
        "rule_id": rule_id,
        "observed_property": observed_property,
        "unit": unit,
    }
    return {**key_fields, "base_unit": unit, "factor": 1.0, "shift": 0.0, **changes}


def make_arrow_table(table, rows):
    columns = [column.split() for column in SCHEMAS_BY_TABLE[table].split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[sql_type]) for name, sql_type in columns])
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark, table, rows):
    """Create a DataFrame from the rows using the table's schema."""
    return spark.createDataFrame(make_arrow_table(table, rows), SCHEMAS_BY_TABLE[table])


def add_file(folder, table, rows):
    """Append the rows to a table as a new Parquet part file."""
    table_dir = Path(folder, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    filename = f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    # Streams ignore hidden files, so write to one and rename it to avoid exposing a partial file.
    pq.write_table(make_arrow_table(table, rows), table_dir / f".{filename}")
    (table_dir / f".{filename}").rename(table_dir / filename)


def write_tables(folder, **tables):
    """Write all input tables to a folder. Tables that are not provided are written empty."""
    for table in SCHEMAS_BY_TABLE:
        add_file(folder, table, tables.get(table, []))
    return str(folder)


def find_sample_folder():
    """Return the sample data folder, or None if TEST_DATA_DIR is not set."""
    data_dir = os.environ.get("TEST_DATA_DIR")
    return data_dir and os.path.join(data_dir, "sf0.01")
