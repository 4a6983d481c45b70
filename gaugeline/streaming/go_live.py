"""Take bridges from preview to live without losing what they sent in the meantime."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from gaugeline.functions.answers import is_success
from gaugeline.functions.readings import INPUT_ORDER
from gaugeline.jobs.delivery import ATTEMPTS_TABLE, delivery_log
from gaugeline.jobs.ingest import write_dry_runs
from gaugeline.jobs.screening import validate_envelopes
from gaugeline.operators import releases, routing, validation
from gaugeline.settings import Settings
from gaugeline.sinks.output import JobOutput
from gaugeline.sinks.server import ObservationPoster
from gaugeline.sinks.tables import AppendLog
from gaugeline.sinks.transport import Transport
from gaugeline.skew.ranking import last_rows
from gaugeline.sources import schemas
from gaugeline.sources.tables import repartition_envelopes
from gaugeline.streaming.backlog import Backlog
from gaugeline.streaming.runner import (
    MicroBatch,
    read_log_stream,
    ensure_log,
    for_each_batch_pair,
)
from gaugeline.streaming.slow_lane import DEFERRED_ATTEMPTS_TABLE, SlowLaneTables
from gaugeline.workspace import stage

_ARRIVAL_COLUMNS = ["bridge_id", "received_at"]
_RESPONSE_COLUMNS = ["status_code", "endpoint"]


def completed_settings(out: JobOutput) -> AppendLog:
    """The versions of the settings that the stream follows beside those in its input."""
    return ensure_log(out, "completed_settings", schemas.CONNECTOR_SETTINGS)


def retry_output(out: JobOutput) -> JobOutput:
    """The folder for the attempts that repeat the stream's failed posts."""
    return JobOutput(out.spark, f"{out.folder}/retries")


def read_current_outcomes(out: JobOutput) -> DataFrame:
    """One row for every accepted reading: whether it waits, and else where it went and how."""
    outcomes = delivery_log(out).read()
    for later in (
        out.log(DEFERRED_ATTEMPTS_TABLE),
        retry_output(out).log(ATTEMPTS_TABLE),
    ):
        if later.exists():
            outcomes = _with_latest_responses(outcomes, later.read())
    return outcomes


def stream_go_live(
    envelopes: DataFrame,
    connector_settings: DataFrame,
    out: JobOutput,
    settings: Settings,
    transport: Transport,
    every: str | None = None,
) -> StreamingQuery:
    """Post each reading once, under the first settings of its bridge that allow it.

    Both inputs are streams. A reading without a server or a datastream waits in ``backlog``, and a
    request that finds no server or no map at all gets a document in ``push_dry_runs``. New settings
    release the backlog of their own bridge, even if no request follows them.
    ``delivery_log`` has a row for every accepted reading, which a release replaces.

    Settings should be in their stream by the time that they take effect. If they come later, the
    waiting readings are judged again, but a post that was made under older settings stands.

    The readings of a server that stalls are left to ``stream_slow_lane``, which has to run too.
    """
    known = out.log("settings_versions")
    backlog = Backlog(out)
    handover = SlowLaneTables(out)
    poster = ObservationPoster(
        out.log(ATTEMPTS_TABLE), settings, transport, routed=True
    )

    def advance(requests: DataFrame, deployments: DataFrame, batch: MicroBatch) -> None:
        known.complete_run(
            routing.settings_versions(deployments), ["config_id"], batch.run
        )
        batches = validation.reject_invalid_batches(
            validate_envelopes(repartition_envelopes(requests), out)
        )
        arrived = validation.accepted_readings(batches)
        arrived = arrived.withColumn("was_held_for", lit(None).cast("string"))
        waiting = arrived.limit(0)
        deployed = known.read_run(batch.run)
        if batch.number and not deployed.isEmpty():
            affected = backlog.affected_by(deployed, batch.number)
            waiting = stage(affected.withColumnRenamed("held_for", "was_held_for"))

        arrivals = batches.select(_ARRIVAL_COLUMNS).union(
            waiting.select(_ARRIVAL_COLUMNS)
        )
        versions = stage(releases.versions_since(known.read(), arrivals))
        history = routing.settings_history(versions)
        configured = routing.with_effective_settings(batches, history, settings)
        write_dry_runs(configured, out, settings, routing.PUSH)

        readings = routing.with_effective_settings(
            arrived.unionByName(waiting), history, settings
        )
        scheduled = stage(releases.schedule_releases(readings, versions))
        handover.post_or_defer(
            scheduled.filter("released_at IS NOT NULL"), poster, batch.run
        )
        outcomes = _build_outcomes(
            releases.filter_status_changes(scheduled), poster.log.read_run(batch.run)
        )
        delivery_log(out).complete_run(outcomes, batch.number)
        backlog.update(scheduled, batch.number)

    completed = read_log_stream(completed_settings(out))
    all_settings = connector_settings.select(completed.columns).union(completed)
    return for_each_batch_pair(envelopes, all_settings, out, "go_live", advance, every)


def _build_outcomes(news: DataFrame, attempts: DataFrame) -> DataFrame:
    answers = attempts.select(*INPUT_ORDER, *_RESPONSE_COLUMNS)
    schedule = ["sensor_id", "held_for", "released_at", "config_id", "datastream_id"]
    outcomes = news.select(*INPUT_ORDER, *schedule).join(answers, INPUT_ORDER, "left")
    return outcomes.withColumn("ok", is_success())


def _with_latest_responses(outcomes: DataFrame, attempts: DataFrame) -> DataFrame:
    last = last_rows(attempts, INPUT_ORDER, ["response_id"])
    answers = last.select(*INPUT_ORDER, struct(*_RESPONSE_COLUMNS).alias("later"))
    later = col("later")
    filled = {
        name: coalesce(later, struct(*_RESPONSE_COLUMNS))[name]
        for name in _RESPONSE_COLUMNS
    }
    completed = outcomes.join(answers, INPUT_ORDER, "left").withColumns(filled)
    return completed.withColumn("ok", is_success()).drop("later")
