"""Tests for the command-line interface."""

import json
import re
from pathlib import Path

import pytest

from gaugeline import cli
from gaugeline.plans.catalogue import PLANS
from gaugeline.sinks.output import JobOutput
from tests.support.compare import collect_sorted_tuples
from tests.support.rows import (
    make_element,
    make_envelope,
    make_registry_rows,
    reading,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path, out):
    tables = {
        "readings": [reading()],
        "registry": make_registry_rows(a="1"),
        "envelopes": [make_envelope(1, [make_element()])],
    }
    folder = write_tables(tmp_path / "in", **tables)

    def run_plan(plan, *options):
        cli.main([plan, "--tables", folder, "--out", out.folder, *options])
        return out.snapshot("result").read()

    return run_plan


def test_help_lists_every_plan(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(PLANS) <= set(capsys.readouterr().out.split())


def test_docs_list_every_plan():
    plans_doc = (Path(__file__).parents[1] / "docs" / "plans.md").read_text("utf-8")
    assert re.findall(r"^\| \[?`(\w+)`", plans_doc, re.MULTILINE) == list(PLANS)


def test_report_is_written_to_result_snapshot(run):
    assert collect_sorted_tuples(
        run("approx_chatty_sensors"), "sensor_id", "readings"
    ) == [("a", 1)]


def test_push_defaults_to_preview_without_server_or_rehearse_flag(run):
    assert collect_sorted_tuples(run("push_observations"), "outcome") == [("preview",)]
    assert collect_sorted_tuples(run("push_observations", "--rehearse"), "outcome") == [
        ("sent",)
    ]


def test_options_override_settings_file(run, tmp_path):
    settings_file = tmp_path / "settings.json"
    settings_file.write_text(
        json.dumps({"connector_name": "north link", "base_url": "http://old"})
    )
    previews = run(
        "ingest_preview", "--settings", str(settings_file), "--base-url", "http://new/"
    )
    assert collect_sorted_tuples(previews, "connector", "observations_endpoint") == [
        ("north link", "http://new/Observations")
    ]


def test_paced_delivery_to_real_server_requires_rate_limit(run):
    with pytest.raises(ValueError, match="rate limit"):
        run("paced_live_delivery", "--base-url", "http://store.test")
    outcomes = run("paced_live_delivery", "--rehearse", "--posts-per-second", "100")
    assert collect_sorted_tuples(outcomes, "outcome") == [("delivered",)]


def test_jobs_chain_by_passing_upstream_outputs_as_inputs(spark, tmp_path):
    spool = tmp_path / "data" / "envelopes.spool"
    spool.mkdir(parents=True)
    elements = [
        make_element(sensor_id="known"),
        make_element(sensor_id="new"),
        make_element(value=None),
    ]
    (spool / "7-1.json").write_text(json.dumps({"readings": elements}))
    (spool.parent / "registry.map").write_text('{\n  "known": 42\n}\n')

    folders = [str(spool.parent)]
    for plan, *options in (
        ["land_readings", "--skip-result"],
        ["register_new_sensors", "--rehearse", "--skip-result"],
        ["push_observations", "--rehearse", "--skip-result"],
        ["delivery_summary"],
    ):
        cli.main(
            [
                plan,
                "--tables",
                ",".join(folders),
                "--out",
                str(tmp_path / plan),
                *options,
            ]
        )
        folders.append(str(tmp_path / plan))
    assert [path.parent.name for path in tmp_path.glob("*/result")] == [
        "delivery_summary"
    ]
    summary = JobOutput(spark, folders[-1]).snapshot("result").read()
    assert collect_sorted_tuples(
        summary, "batch_id", "readings", "sent", "unmapped"
    ) == [(1, 2, 2, 0)]
