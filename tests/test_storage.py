"""Tests for output tables and the shared staging folder."""

import json
from datetime import date, datetime
from pathlib import Path
from unittest import mock
from urllib.parse import urlsplit

import duckdb
import pytest
from pyspark.sql.functions import assert_true, col

from gaugeline import workspace
from gaugeline.files import TempFolder
from tests.support.compare import collect_sorted_tuples
from tests.support.crashes import PARTIAL_WRITE, crash_at_commit

MONDAY = date(2026, 3, 30)
TUESDAY = date(2026, 3, 31)
WEDNESDAY = date(2026, 4, 1)


def make_daily_df(spark, *rows):
    return spark.createDataFrame(list(rows), "utc_day date, value int")


def test_reading_missing_table_raises(out):
    assert not out.snapshot("table").exists()
    with pytest.raises(FileNotFoundError):
        out.snapshot("table").read()


def test_failed_write_preserves_previous_snapshot(spark, out):
    table = out.snapshot("table")
    original_df = table.replace(spark.range(3))
    with pytest.raises(Exception, match="task failed"):
        table.replace(
            spark.range(8).filter(assert_true(col("id") < 7, "task failed").isNull())
        )
    with crash_at_commit("table", committed=False):
        table.replace(spark.range(9))
    assert table.read().count() == 3
    assert table.replace(spark.range(5)).count() == 5
    assert original_df.count() == 3


def test_replayed_run_appends_only_missing_rows(spark, out):
    log = out.log("log")
    for _ in range(2):
        log.complete_run(spark.range(2), ["id"], "first")
    for committed in (False, PARTIAL_WRITE):
        with crash_at_commit("log", committed):
            log.complete_run(spark.range(2, 8), ["id"], "second")
    assert 0 < log.read_run("second").count() < 6
    log.complete_run(spark.range(2, 8), ["id"], "second")
    log.append_new(spark.range(9), ["id"])
    assert collect_sorted_tuples(log.read()) == [(i,) for i in range(9)]
    assert log.read_run("never").collect() == []


def test_log_is_readable_as_partitioned_parquet(spark, out):
    log = out.log("log", by="utc_day")
    log.append(make_daily_df(spark, (MONDAY, 1), (TUESDAY, 2)), "first")
    log.append(make_daily_df(spark, (TUESDAY, 3)), "second")
    expected = [(1, MONDAY, "first"), (2, TUESDAY, "first"), (3, TUESDAY, "second")]
    assert collect_sorted_tuples(spark.read.parquet(log.path)) == expected
    relation = duckdb.read_parquet(f"{log.path}/*/*/*.parquet", hive_partitioning=True)
    assert sorted(relation.select("value, utc_day, run").fetchall()) == expected


def test_log_rejects_mismatched_schema(spark, out):
    out.log("log").append(spark.range(1))
    with pytest.raises(ValueError, match="another job"):
        out.log("log").append(make_daily_df(spark, (MONDAY, 1)))


def test_change_table_returns_latest_row_per_key_and_prunes_partitions(spark, out):
    table = out.changes("table", ["utc_day"], by="utc_day")
    table.complete_run(
        make_daily_df(spark, (MONDAY, 1), (TUESDAY, 2), (WEDNESDAY, 3)),
        9,
        make_daily_df(spark),
    )
    monday_files = table.read([str(MONDAY)]).inputFiles()
    table.complete_run(
        make_daily_df(spark, (TUESDAY, 20)),
        10,
        removed=make_daily_df(spark, (WEDNESDAY, 3)),
    )
    assert collect_sorted_tuples(table.read(), "utc_day", "value") == [
        (MONDAY, 1),
        (TUESDAY, 20),
    ]
    assert collect_sorted_tuples(table.read(before=10), "value") == [(1,), (2,), (3,)]
    assert collect_sorted_tuples(table.read([str(TUESDAY), "1999-01-01"]), "value") == [
        (20,)
    ]
    assert table.read([]).collect() == []
    assert table.read([str(MONDAY)]).inputFiles() == monday_files
    assert table.log.periods(of=make_daily_df(spark, (MONDAY, 0), (date.min, 0))) == [
        str(MONDAY)
    ]


def test_store_applies_changes_atomically_without_rewriting_initial_load(spark, out):
    table = out.store("table", ["value"])
    table.append(make_daily_df(spark, (MONDAY, 1), (TUESDAY, 2)))
    initial_files = set(table.read().inputFiles())
    changeset = make_daily_df(spark, (TUESDAY, 20)), make_daily_df(spark, (TUESDAY, 2))
    with crash_at_commit("table", committed=False):
        table.append(*changeset)
    assert collect_sorted_tuples(table.read(), "value") == [(1,), (2,)]
    table.append(*changeset)
    assert collect_sorted_tuples(table.read(), "value") == [(1,), (20,)]
    assert initial_files < set(table.read().inputFiles())


def test_documents_preserve_null_fields_and_microseconds(spark, out):
    row = (datetime(2026, 3, 29, 2, 30, 0, 123_456), None, "")
    stored_df = out.documents("docs").replace(
        spark.createDataFrame([row], "at timestamp_ntz, a string, b string")
    )
    (line,) = [
        line
        for file in Path(out.folder).rglob("part-*.json")
        for line in file.read_text().splitlines()
    ]
    assert json.loads(line) == {"at": "2026-03-29T02:30:00.123456", "a": None, "b": ""}
    assert collect_sorted_tuples(stored_df) == [row]


def test_stage_writes_to_configured_checkpoint_folder(spark):
    shared_folder = spark.conf.get(workspace.CHECKPOINT_SETTING)
    assert all(
        shared_folder in file for file in workspace.stage(spark.range(3)).inputFiles()
    )


def test_cluster_session_does_not_fall_back_to_local_temp_folder():
    cluster_session = mock.Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_SETTING):
        workspace.get_shared_folder(cluster_session)


def test_staging_scope_cleans_up_only_its_own_data(spark):
    def get_staging_folder(staged_df):
        return Path(urlsplit(staged_df.inputFiles()[0]).path).parent

    before_scope = get_staging_folder(workspace.stage(spark.range(3)))
    with pytest.raises(
        RuntimeError, match="micro-batch failed"
    ), workspace.staging_scope():
        in_scope = get_staging_folder(workspace.stage(spark.range(3)))
        assert in_scope.exists()
        raise RuntimeError("micro-batch failed")
    after_scope = get_staging_folder(workspace.stage(spark.range(3)))
    assert (before_scope.exists(), in_scope.exists(), after_scope.exists()) == (
        True,
        False,
        True,
    )


def test_temp_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        TempFolder(spark, str(tmp_path))


def test_stage_result_keeps_output_and_cleans_up_intermediate_data(spark):
    shared_folder = Path(workspace.get_shared_folder(spark))
    conf_key = "spark.sql.shuffle.partitions"
    existing_folders = set(shared_folder.glob("stage-*"))
    original_value = spark.conf.get(conf_key)

    def build():
        return workspace.stage(spark.range(int(spark.conf.get(conf_key))))

    assert workspace.stage_result(spark, build, {conf_key: "3"}).count() == 3
    assert len(set(shared_folder.glob("stage-*")) - existing_folders) == 1
    assert spark.conf.get(conf_key) == original_value
