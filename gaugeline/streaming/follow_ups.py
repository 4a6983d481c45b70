"""Follow-up jobs for ``stream_go_live``: register unmapped sensors and retry failed posts.

Both run against the stream's output folder once its first micro-batch has completed. They never
write to the same tables as the stream, so they can run concurrently with it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from gaugeline.jobs import bridges
from gaugeline.jobs.delivery import ATTEMPTS_TABLE, finalise_retries
from gaugeline.operators import commissioning, validation
from gaugeline.settings import Settings
from gaugeline.sinks.output import JobOutput
from gaugeline.sinks.server import ObservationPoster
from gaugeline.sinks.transport import Transport
from gaugeline.sources import schemas
from gaugeline.streaming.backlog import Backlog
from gaugeline.streaming.go_live import completed_settings, retry_output
from gaugeline.streaming.slow_lane import DEFERRED_ATTEMPTS_TABLE
from gaugeline.workspace import stage


def register_backlog_sensors(
    connector_settings: DataFrame,
    out: JobOutput,
    settings: Settings,
    transport: Transport,
) -> DataFrame:
    """Register backlogged sensors on their bridges' servers and publish the ids to the stream.

    Each bridge that gains an id gets a new version in ``completed_settings``: its latest settings
    with the updated datastream map. The stream's next micro-batch then releases those sensors'
    readings. A rerun retries only failed registrations. If newer settings drop a sensor that still
    reports, its previous id is restored unless they specify a different server.

    Returns the report from ``register_bridge_sensors``.
    """
    completed_log = completed_settings(out)
    backlog_readings = stage(Backlog(out).readings())
    input_versions = connector_settings.select(schemas.columns("connector_settings"))
    versions = stage(input_versions.unionByName(completed_log.read()))
    report = bridges.register_bridge_sensors(
        backlog_readings, versions, out, settings, transport
    )
    datastream_maps = out.documents(bridges.DATASTREAM_MAPS_TABLE).read()
    updated_maps = datastream_maps.join(
        report.filter("registered > 0"), "bridge_id", "semi"
    )
    completed_log.append(
        commissioning.build_next_settings_versions(
            updated_maps, versions, backlog_readings
        )
    )
    return report


def retry_releases(
    envelopes: DataFrame,
    out: JobOutput,
    settings: Settings,
    transport: Transport,
    max_rounds: int = 5,
    first_pause_s: float = 0.0,
) -> DataFrame:
    """Retry released readings that hit a transient error in the main stream or the slow lane.

    Only requests with a failed post are reparsed. Retries use the server and datastream of the
    original release. Each reading ends up as ``delivered``, or in ``retries/dead_letters`` as
    ``permanent`` or ``exhausted``. A rerun skips completed rounds and picks up new failures.
    """
    attempt_logs = [out.log(name) for name in (ATTEMPTS_TABLE, DEFERRED_ATTEMPTS_TABLE)]
    failures = [
        bridges.get_failed_first_attempts(log.read())
        for log in attempt_logs
        if log.exists()
    ]
    if not failures:
        raise FileNotFoundError(f"No stream has posted from {out.folder}")
    retry_targets = stage(reduce(DataFrame.unionByName, failures))
    affected_envelopes = envelopes.join(
        retry_targets.select("batch_id").distinct(), "batch_id", "semi"
    )
    requests = validation.check_envelopes(affected_envelopes)

    retry_out = retry_output(out)
    poster = ObservationPoster(
        retry_out.log(ATTEMPTS_TABLE), settings, transport, routed=True
    )
    failed = bridges.retry_request_readings(
        requests, retry_targets, poster, max_rounds, first_pause_s
    )
    return finalise_retries(failed, retry_out).select(bridges.RETRY_REPORT_COLUMNS)
