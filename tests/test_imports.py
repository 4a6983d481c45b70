"""Tests for importing JSON Lines files with one request per line."""

import gzip
import json
from datetime import datetime

import pytest

from gaugeline.plans.requests import import_request_files
from gaugeline.sources.tables import Tables
from tests.support.compare import collect_sorted_tuples
from tests.support.crashes import PARTIAL_WRITE, crash_at_commit
from tests.support.rows import make_element
from tests.support.sessions import session_settings

LINE_KEY = ["file_name", "line_no"]


@pytest.fixture
def spool(tmp_path):
    (tmp_path / "spool").mkdir()
    return tmp_path / "spool"


def request(*values):
    return json.dumps(
        {"readings": [make_element(value=value) for value in values]}
    ).encode()


def test_imports_each_line_as_separate_request(spark, spool, out):
    # Deliberately invalid lines: blank, not UTF-8, truncated, or containing a null value.
    invalid_lines = [b"", b"\xff", b"{\r", request(3, None)]
    lines = [request(1, 2), request(1, 2) + b"\r", *invalid_lines, request()]
    (spool / "a b+2026-04-02-07.jsonl").write_bytes(b"\n".join(lines))
    (spool / "still-open.tmp").write_bytes(request(9))
    results = (
        import_request_files(spark, str(spool), out.folder)
        .orderBy("request_id")
        .collect()
    )
    assert [row[:2] for row in results] == [
        ("a b+2026-04-02-07.jsonl", n) for n in range(1, 8)
    ]
    assert [
        (row.verdict, [reading.value for reading in row.readings]) for row in results
    ] == [
        *[("accepted", [1, 2])] * 2,
        *[("malformed", [])] * 3,
        ("rejected", []),
        ("accepted", []),
    ]

    output_tables = Tables(spark, out.folder)
    request_ids = [row.request_id for row in results]
    assert collect_sorted_tuples(output_tables.envelopes, "batch_id") == [
        (request_id,) for request_id in request_ids
    ]
    assert collect_sorted_tuples(
        output_tables.readings, "batch_id", "value", "received_at"
    ) == [
        (request_id, value, datetime(2026, 4, 2, 7))
        for request_id in request_ids[:2]
        for value in (1, 2)
    ]
    rejected_df = out.log("rejected_lines").read()
    assert collect_sorted_tuples(rejected_df, "line_no", "body", "faults.reason") == [
        (3, "", ["not_json"]),
        (4, None, ["not_json"]),
        (5, "{\r", ["not_json"]),
        (6, lines[5].decode(), ["null"]),
    ]


def test_request_ids_are_independent_of_file_splits(spark, spool):
    (spool / "2026-04-02.jsonl").write_bytes(
        b"".join(request(n) + b"\n\n" for n in range(100))
    )
    unsplit_df = import_request_files(spark, str(spool))
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "1500",
        "spark.sql.files.openCostInBytes": "1",
    }
    with session_settings(spark, small_split_conf):
        split_df = import_request_files(spark, str(spool))
    assert len(split_df.inputFiles()) > 5
    assert collect_sorted_tuples(split_df) == collect_sorted_tuples(unsplit_df)
    accepted_rows = collect_sorted_tuples(
        split_df.filter("verdict = 'accepted'"), "line_no", "readings.value"
    )
    assert accepted_rows == [(2 * n + 1, [n]) for n in range(100)]


def test_incremental_import_adds_only_new_lines_even_after_crash(spark, spool, out):
    (spool / "2026-04-02-07-m.jsonl").write_bytes(
        request(1) + b"\n" + request(2) + b"\n"
    )
    (spool / "undated.jsonl").write_bytes(request(3))
    initial_rows = collect_sorted_tuples(
        import_request_files(spark, str(spool), out.folder), "request_id", *LINE_KEY
    )

    (spool / "2026-04-02-06.jsonl.gz").write_bytes(
        gzip.compress(request(4) + b"\n" + request(5))
    )
    (spool / "2026-04-02-07-a.jsonl").write_bytes(request(6))
    (spool / "2026-13-45.jsonl").write_bytes(request(7))
    for table in ("imported_files", "readings"):
        with crash_at_commit(table, PARTIAL_WRITE):
            import_request_files(spark, str(spool), out.folder)
    for _ in range(2):
        rerun_rows = collect_sorted_tuples(
            import_request_files(spark, str(spool), out.folder), "request_id", *LINE_KEY
        )
        assert (
            set(initial_rows) < set(rerun_rows)
            and len(dict(row[:2] for row in rerun_rows)) == len(rerun_rows) == 7
        )
    sorted_readings = collect_sorted_tuples(
        out.log("readings").read(), "batch_id", "value"
    )
    assert [value for _, value in sorted_readings] == [3, 7, 4, 5, 1, 2, 6]
