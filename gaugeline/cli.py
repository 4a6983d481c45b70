"""Run a plan from the command line."""

from __future__ import annotations

import argparse
import inspect
import json
import os
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from gaugeline.plans.catalogue import PLANS
from gaugeline.session import build_session
from gaugeline.settings import Settings
from gaugeline.sinks import rehearsal
from gaugeline.sinks.output import JobOutput
from gaugeline.sinks.pacing import RateLimitConfig

# Read the token from the environment because command-line arguments are visible to other users.
AUTH_TOKEN_ENV_VAR = "GAUGELINE_AUTH_TOKEN"


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected plan and write its output to the ``result`` table."""
    options = vars(_build_parser().parse_args(argv))
    plan_name = options.pop("plan")
    input_dirs = options.pop("tables")
    output_dir = options["out"]
    parameters = inspect.signature(PLANS[plan_name]).parameters
    if "settings" in parameters:
        options["settings"] = _settings(options["settings"], options["base_url"])
    plan_kwargs = {
        key: options[key] for key in parameters if options.get(key) is not None
    }

    spark = build_session(f"gaugeline {plan_name}")
    result_df = PLANS[plan_name](spark, input_dirs, **plan_kwargs)
    if not options.get("skip_result"):
        published_df = JobOutput(spark, output_dir).publish("result", result_df)
        print(f"{plan_name}: {published_df.count()} rows in {output_dir}/result")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gaugeline", description=__doc__)
    subparsers = parser.add_subparsers(dest="plan", required=True, metavar="PLAN")
    for name, plan in PLANS.items():
        doc = inspect.getdoc(plan)
        _add_options(
            subparsers.add_parser(name, help=doc.splitlines()[0], description=doc), plan
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, plan: Callable) -> None:
    parameters = inspect.signature(plan).parameters
    parser.add_argument(
        "--tables", required=True, help="input folders, with commas between them"
    )
    parser.add_argument(
        "--out", required=True, help="output folder; reuse it to resume"
    )
    if "out" in parameters:
        parser.add_argument(
            "--skip-result", action="store_true", help="write only the job's own tables"
        )
    if "settings" in parameters:
        parser.add_argument(
            "--settings", type=Path, help="JSON file with fields of Settings"
        )
        server_group = parser.add_mutually_exclusive_group()
        server_group.add_argument(
            "--base-url", help=f"the server; put its token in {AUTH_TOKEN_ENV_VAR}"
        )
        server_group.add_argument(
            "--rehearse",
            dest="base_url",
            action="store_const",
            const=rehearsal.DRY_RUN_SETTINGS.base_url,
            help="post to a stand-in inside the tasks instead of a server",
        )
    if "every" in parameters:
        parser.add_argument(
            "--every", help='keep running at this interval, such as "1 minute"'
        )
    if "day" in parameters:
        parser.add_argument(
            "--day", type=date.fromisoformat, required=True, help="YYYY-MM-DD"
        )
    if "first_pause_s" in parameters:
        parser.add_argument(
            "--first-pause-s",
            type=float,
            default=5.0,
            help="pause before the second retry",
        )
    if "pacing" in parameters:
        parser.add_argument(
            "--posts-per-second",
            dest="pacing",
            metavar="RATE",
            type=lambda rate: RateLimitConfig(float(rate)),
            help="the server's rate limit",
        )


def _settings(config_path: Path | None, base_url: str | None) -> Settings:
    config = json.loads(config_path.read_text("utf-8")) if config_path else {}
    overrides = {"base_url": base_url, "auth_token": os.environ.get(AUTH_TOKEN_ENV_VAR)}
    config.update({key: value for key, value in overrides.items() if value is not None})
    return Settings(**config)
