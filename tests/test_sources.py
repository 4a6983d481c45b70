"""Tests for the supported input table formats."""

import json
import os
from datetime import datetime

import pytest

from gaugeline.plans.streams import stream_drop_repeats, stream_preview
from gaugeline.sources.tables import Tables
from tests.support.compare import collect_sorted_tuples
from tests.support.rows import (
    at,
    make_element,
    make_df,
    make_registry_rows,
    reading,
    write_tables,
)

MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@pytest.mark.parametrize(
    "form, options",
    [
        ("orc", {}),
        ("json", MICROSECOND_TIMESTAMP_OPTIONS),
        ("csv", {"header": True, "escape": '"', **MICROSECOND_TIMESTAMP_OPTIONS}),
    ],
)
def test_readings_round_trip_through_each_format(spark, tmp_path, form, options):
    edge_case_row = reading(
        2, sensor_name='Süd, "a"\nb\\', event_time=at(270).replace(microsecond=1)
    )
    readings_df = make_df(
        spark, "readings", [reading(1, value="inf", utc_offset=None), edge_case_row]
    )
    readings_df.write.save(str(tmp_path / f"readings.{form}"), form, **options)
    assert collect_sorted_tuples(
        Tables(spark, str(tmp_path)).readings
    ) == collect_sorted_tuples(readings_df)


def test_rejects_csv_with_mismatched_header(spark, tmp_path):
    (tmp_path / "registry.csv").write_text("datastream_id,sensor_id\n1,a\n")
    with pytest.raises(Exception, match="header"):
        Tables(spark, str(tmp_path)).registry.collect()


def test_later_folders_append_readings_but_replace_registry(spark, tmp_path, out):
    folder = write_tables(
        tmp_path / "in",
        readings=[reading(1)],
        registry=make_registry_rows(a="1", b="2"),
    )
    out.log("readings").append(make_df(spark, "readings", [reading(2)]))
    out.publish("registry", make_df(spark, "registry", make_registry_rows(a="3")))
    tables = Tables(spark, f"{folder},{out.folder}")
    assert collect_sorted_tuples(tables.readings, "batch_id") == [(1,), (2,)]
    assert collect_sorted_tuples(tables.registry) == [("a", "3")]
    with pytest.raises(ValueError, match="cannot be read as a stream"):
        tables.stream("registry")


def test_output_log_is_streaming_source_for_downstream_job(spark, tmp_path, out):
    for value in (1, 2):
        out.log("readings").append(
            make_df(spark, "readings", [reading(value, value=value)])
        )
        deduplicated_df = stream_drop_repeats(spark, out.folder, str(tmp_path / "next"))
    assert collect_sorted_tuples(deduplicated_df, "value") == [(1,), (2,)]


def test_missing_table_or_folder_raises(spark, tmp_path, awkward_folder):
    with pytest.raises(FileNotFoundError, match="no table registry"):
        Tables(spark, str(tmp_path)).read("registry")
    with pytest.raises(FileNotFoundError, match="mistyped"):
        Tables(spark, f"{awkward_folder},{tmp_path}/mistyped").read("registry")


@pytest.mark.parametrize(
    "text, entries",
    [
        ('{"a": 1,\n "b": "x", "c": null}', [("a", "1"), ("b", "x")]),
        ("", []),
        ("[1]", []),
    ],
)
def test_reads_registry_from_json_map(spark, tmp_path, text, entries):
    (tmp_path / "registry.map").write_text(text)
    assert collect_sorted_tuples(Tables(spark, str(tmp_path)).registry) == entries


def test_reads_spooled_request_files_as_table_or_stream(spark, tmp_path, out):
    spool_dir = tmp_path / "envelopes.spool"
    spool_dir.mkdir()
    body = json.dumps({"readings": [make_element()]}, indent=2)
    # The second request is deliberately invalid UTF-8, and the third is still being written.
    files = {"7-1.json": body.encode(), "8-2.json": b"\xff", "8-3.tmp": b"{"}
    for name, content in files.items():
        (spool_dir / name).write_bytes(content)
        os.utime(spool_dir / name, (1774751400, 1774751400))

    received_at = datetime(2026, 3, 29, 2, 30)
    envelopes_df = Tables(spark, str(tmp_path)).envelopes
    assert collect_sorted_tuples(envelopes_df) == [
        (1, 7, received_at, body),
        (2, 8, received_at, None),
    ]
    observations_df = stream_preview(spark, str(tmp_path), out.folder)
    assert collect_sorted_tuples(observations_df, "batch_id", "result") == [(1, 1.5)]
    assert collect_sorted_tuples(out.log("rejected_envelopes").read(), "batch_id") == [
        (2,)
    ]


def test_rejects_request_file_without_ids_in_filename(spark, tmp_path):
    (tmp_path / "envelopes.spool").mkdir()
    (tmp_path / "envelopes.spool" / "request.json").write_text("{}")
    with pytest.raises(Exception, match="request.json"):
        Tables(spark, str(tmp_path)).envelopes.collect()
