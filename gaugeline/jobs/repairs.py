"""Repair incomplete registrations and misrouted observations. Nothing is deleted on the server.

Input logs are not modified. New responses are logged in the output and continue their id sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, isnull, when

from gaugeline.functions.answers import is_success
from gaugeline.functions.readings import INPUT_ORDER
from gaugeline.jobs.delivery import ATTEMPTS_TABLE
from gaugeline.jobs.registration import PARENT_IDS, RESPONSES, Registrar, save_registry
from gaugeline.operators import entities, repairs
from gaugeline.operators.delivery_reports import last_attempt_value
from gaugeline.settings import Settings
from gaugeline.sinks.output import JobOutput
from gaugeline.sinks.server import POSTED_COLUMNS, EntityPoster, ObservationPoster
from gaugeline.sinks.transport import Transport
from gaugeline.workspace import stage


def repair_registrations(
    readings: DataFrame,
    registry: DataFrame,
    responses: DataFrame,
    out: JobOutput,
    settings: Settings,
    transport: Transport,
) -> DataFrame:
    """Create the missing parents and a fully linked Datastream for each incomplete registration.

    A sensor's outcome is ``repaired``, ``failed`` if its Datastream got no id, or ``blocked`` if a
    parent still has no id, in which case the Datastream is not posted. New ids are saved to a copy
    of the registry in the ``registry`` table. A rerun posts only entities that still have no id.
    """
    poster = EntityPoster(out.log(RESPONSES), settings, transport, earlier=responses)
    registrar = Registrar(poster, settings)
    incomplete = stage(repairs.find_incomplete_registrations(readings, responses))
    registrar.post_parents(registrar.unknown(repairs.find_missing_parents(incomplete)))
    linked = stage(repairs.fill_parent_ids(incomplete, stage(registrar.parent_ids())))

    has_parents = concat(*PARENT_IDS).isNotNull()
    datastreams = entities.as_datastreams(linked.filter(has_parents))
    registrar.post_datastreams(registrar.unknown(datastreams))
    save_registry(registry, registrar.log.read(), out)

    outcome = when(~has_parents, "blocked").when(isnull("datastream_id"), "failed")
    return linked.join(registrar.datastream_ids(), "sensor_id", "left").select(
        "sensor_id",
        "batch_id",
        *PARENT_IDS,
        "old_id",
        "datastream_id",
        outcome.otherwise("repaired").alias("outcome"),
    )


def repost_to_current_datastreams(
    readings: DataFrame,
    registry: DataFrame,
    responses: DataFrame,
    earlier: DataFrame,
    out: JobOutput,
    settings: Settings,
    transport: Transport,
) -> DataFrame:
    """Repost each reading stored only in outdated datastreams to its sensor's current datastream.

    ``earlier`` is the log of the original delivery attempts. Each new attempt is logged with its
    datastream, and a rerun retries only those that did not succeed.
    """
    attempts = out.log(ATTEMPTS_TABLE)
    post_key = [*INPUT_ORDER, "datastream_id"]
    poster = ObservationPoster(attempts, settings, transport, earlier)
    observations = repairs.find_misrouted_observations(
        readings, registry, responses, earlier
    )
    pending = misrouted = stage(observations.select(*POSTED_COLUMNS, "old_ids"))
    if attempts.exists():
        pending = stage(
            misrouted.join(attempts.read().filter(is_success()), post_key, "anti")
        )
    poster.drain(pending, ["batch_id", repairs.position_bucket()])

    status = last_attempt_value("status_code").alias("status_code")
    latest_statuses = attempts.read().groupBy(*post_key).agg(status)
    return misrouted.join(latest_statuses.hint("merge"), post_key).select(
        *INPUT_ORDER,
        "sensor_id",
        "old_ids",
        "datastream_id",
        "status_code",
        is_success().alias("ok"),
    )
