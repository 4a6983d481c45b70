"""Jobs for a fleet in which each bridge has its own target server and datastream map.

These jobs post to whichever server a bridge's settings specify. Each server receives only the
token configured for it in ``Settings``. Unresponsive servers are deferred: a job completes all
steps and writes the results for the other bridges before waiting on those servers.

Within a request, readings with the same sensor and timestamp are posted in order, so corrections
arrive last. All other readings are distributed across their server's connections.
"""

from __future__ import annotations

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, when

from gaugeline.functions.answers import is_success, is_valid_id
from gaugeline.functions.readings import INPUT_ORDER
from gaugeline.functions.text import joined
from gaugeline.jobs import delivery
from gaugeline.jobs.ingest import write_dry_runs
from gaugeline.jobs.registration import RESPONSES, Registrar
from gaugeline.jobs.screening import validate_envelopes
from gaugeline.operators import commissioning, entities, entity_ids, routing
from gaugeline.operators.delivery_reports import build_request_responses
from gaugeline.operators.documents import LIVE, PREVIEW
from gaugeline.operators.registry import current_settings
from gaugeline.operators.validation import accepted_readings, reject_invalid_batches
from gaugeline.settings import Settings
from gaugeline.sinks.output import JobOutput
from gaugeline.sinks.server import (
    CREATION_KEY,
    REQUEST_MEASUREMENT_KEY,
    EntityPoster,
    ObservationPoster,
)
from gaugeline.sinks.transport import Transport
from gaugeline.skew.lookup import lookup
from gaugeline.sources.datastream_map import explode_map_entries
from gaugeline.workspace import stage

DATASTREAM_MAPS_TABLE = "datastream_maps"

RETRY_REPORT_COLUMNS = [
    *INPUT_ORDER,
    "sensor_id",
    "endpoint",
    "datastream_id",
    "rounds",
    "status_code",
    "outcome",
]

# Entity ids are scoped to the bridge that requested them and the server that issued them.
_ID_SCOPE_COLUMNS = ["bridge_id", "server"]


class DeliveryResult(NamedTuple):
    """Rows appended to the ``answers`` and ``delivery_log`` tables by a single run."""

    answers: DataFrame
    outcomes: DataFrame


def deliver_per_bridge(
    envelopes: DataFrame,
    connector_settings: DataFrame,
    out: JobOutput,
    settings: Settings,
    transport: Transport,
) -> DeliveryResult:
    """Process each valid request using its bridge's settings as of the request's arrival time.

    A request is ``live`` if it has a server and a datastream map: its mapped readings are posted
    once, and its response includes a result for every reading. Other requests get a ``preview``
    response with no results and a document in ``push_dry_runs``. The central registry is not used.
    """
    poster = ObservationPoster(
        out.log(delivery.ATTEMPTS_TABLE), settings, transport, routed=True
    )
    requests_df = _route_requests(envelopes, connector_settings, out, settings)
    return _process_requests_in_rounds(requests_df, connector_settings, out, poster)


def retry_per_bridge(
    envelopes: DataFrame,
    connector_settings: DataFrame,
    out: JobOutput,
    settings: Settings,
    transport: Transport,
    max_rounds: int = 5,
    first_pause_s: float = 0.0,
) -> DataFrame:
    """Finish any pending ``deliver_per_bridge`` work, then retry transient failures.

    Retries use the first attempt's server and datastream, regardless of later deployments. Each
    reading whose first attempt failed ends up either ``delivered`` or in ``dead_letters`` as
    ``permanent`` or ``exhausted``. A new row is appended to ``answers`` for its request.
    """
    poster = ObservationPoster(
        out.log(delivery.ATTEMPTS_TABLE), settings, transport, routed=True
    )
    requests_df = _route_requests(envelopes, connector_settings, out, settings)
    _process_requests_in_rounds(requests_df, connector_settings, out, poster)

    retry_targets_df = get_failed_first_attempts(poster.log.read())
    failed_df = retry_request_readings(
        requests_df, retry_targets_df, poster, max_rounds, first_pause_s
    )

    retried_requests_df = stage(
        requests_df.join(failed_df.select("batch_id").distinct(), "batch_id", "semi")
    )
    _process_requests_in_rounds(retried_requests_df, connector_settings, out, poster)
    return delivery.finalise_retries(failed_df, out).select(RETRY_REPORT_COLUMNS)


def get_failed_first_attempts(attempts: DataFrame) -> DataFrame:
    """Return the destination and ``last_status`` of each reading's first attempt, if it failed."""
    return attempts.filter((col("retry_no") == 0) & ~is_success()).selectExpr(
        *INPUT_ORDER,
        "server",
        "endpoint",
        "datastream_id",
        "status_code AS last_status",
    )


def retry_request_readings(
    requests_df: DataFrame,
    retry_targets_df: DataFrame,
    poster: ObservationPoster,
    max_rounds: int,
    first_pause_s: float,
) -> DataFrame:
    """Retry readings at the destinations from ``get_failed_first_attempts`` and return them."""
    failed_df = stage(
        accepted_readings(requests_df).join(retry_targets_df, INPUT_ORDER)
    )
    for readings in poster.watch.turns(failed_df):
        delivery.retry_transient_failures(readings, poster, max_rounds, first_pause_s)
    return failed_df


def push_per_bridge(
    readings: DataFrame,
    connector_settings: DataFrame,
    out: JobOutput,
    settings: Settings,
    transport: Transport,
) -> DataFrame:
    """Post archived readings using each bridge's latest settings and return their outcomes.

    The outcome is ``invalid`` for a non-finite value, ``preview`` if the bridge has no server or
    no map, ``unmapped``, or ``sent`` regardless of the response. Reruns post only readings that
    have never been posted, so they backfill just the sensors commissioned since the last run.
    """
    poster = ObservationPoster(
        out.log(delivery.ATTEMPTS_TABLE), settings, transport, routed=True
    )
    latest_settings_df = routing.settings_versions(current_settings(connector_settings))
    live_bridges_df = stage(
        latest_settings_df.filter("server IS NOT NULL AND size(datastreams) > 0")
    )
    entries_df = live_bridges_df.select(
        "bridge_id", explode("datastreams").alias("sensor_id", "datastream_id")
    )
    mapping_df = stage(entries_df.filter(is_valid_id("datastream_id")))
    resolve_ids = partial(
        lookup,
        dimension=mapping_df,
        on=["bridge_id", "sensor_id"],
        spread_by=INPUT_ORDER,
    )
    routed_df = lookup(
        readings,
        live_bridges_df.select("bridge_id", "server"),
        ["bridge_id"],
        INPUT_ORDER,
    )
    outcome_dfs = [
        delivery.deliver(round_df, resolve_ids, out, poster, REQUEST_MEASUREMENT_KEY)
        for round_df in poster.watch.turns(routed_df)
    ]
    return reduce(DataFrame.unionByName, outcome_dfs)


def register_bridge_sensors(
    readings: DataFrame,
    connector_settings: DataFrame,
    out: JobOutput,
    settings: Settings,
    transport: Transport,
) -> DataFrame:
    """Register sensors missing from each bridge's latest map and return one row per bridge.

    Each bridge's entities are created on its server, parents first, and all responses are logged
    to ``entity_responses``. Reruns post only entities with no id for that bridge and server. A
    bridge without a server gets a document in ``registration_previews`` instead. The completed
    maps are written to ``datastream_maps`` in the format used by bridge settings.
    """
    sensors_df = stage(entities.first_descriptions(readings, scope=["bridge_id"]))
    bridges_df = stage(
        commissioning.get_bridge_settings(sensors_df, connector_settings, settings)
    )
    new_sensors_df = stage(commissioning.find_new_sensors(sensors_df, bridges_df))
    previews_df = commissioning.registration_previews(
        new_sensors_df, bridges_df, settings
    )
    out.documents("registration_previews").replace(previews_df)

    poster = EntityPoster(out.log(RESPONSES), settings, transport, routed=True)
    registrar = Registrar(poster, settings, _ID_SCOPE_COLUMNS)

    def filter_unattempted(candidates_df: DataFrame) -> DataFrame:
        return poster.log.missing_from_run(
            registrar.unknown(candidates_df), CREATION_KEY, poster.run
        )

    for round_df in poster.watch.turns(new_sensors_df.filter("server IS NOT NULL")):
        parents_df = entities.distinct_parents(
            round_df, scope=[*_ID_SCOPE_COLUMNS, "connector"]
        )
        pending_df = filter_unattempted(entities.as_datastreams(round_df))
        registrar.post_parents(filter_unattempted(parents_df))
        parent_ids_df = stage(registrar.parent_ids())
        registrar.post_datastreams(
            entity_ids.with_known_parent_ids(
                pending_df, parent_ids_df, _ID_SCOPE_COLUMNS
            )
        )

        sensors_with_ids_df = new_sensors_df.join(
            registrar.datastream_ids(), [*_ID_SCOPE_COLUMNS, "sensor_id"], "left"
        )
        report_df = out.publish(
            "bridges",
            commissioning.commissioning_report(sensors_with_ids_df, bridges_df),
        )
        out.documents(DATASTREAM_MAPS_TABLE).replace(
            commissioning.deployable_maps(report_df)
        )
    return report_df.drop("connector")


def _route_requests(
    envelopes: DataFrame,
    connector_settings: DataFrame,
    out: JobOutput,
    settings: Settings,
) -> DataFrame:
    """Return valid requests with their settings, writing dry-run documents for non-live ones."""
    batches_df = reject_invalid_batches(validate_envelopes(envelopes, out))
    history_df = routing.settings_history(routing.settings_versions(connector_settings))
    configured_df = stage(
        routing.with_effective_settings(batches_df, history_df, settings)
    )
    write_dry_runs(configured_df, out, settings, routing.PUSH)
    mode = when(routing.blocking_reason().isNull(), LIVE).otherwise(PREVIEW)
    endpoint = joined(col("server"), settings.observations_path)
    return configured_df.withColumns({"mode": mode, "endpoint": endpoint})


def _process_requests_in_rounds(
    requests_df: DataFrame,
    connector_settings: DataFrame,
    out: JobOutput,
    poster: ObservationPoster,
) -> DeliveryResult:
    results = [
        _process_requests(round_df, connector_settings, out, poster)
        for round_df in poster.watch.turns(requests_df)
    ]
    return DeliveryResult(
        *(reduce(DataFrame.unionByName, dfs) for dfs in zip(*results))
    )


def _process_requests(
    requests_df: DataFrame,
    connector_settings: DataFrame,
    out: JobOutput,
    poster: ObservationPoster,
) -> DeliveryResult:
    """Post pending readings and record responses for requests whose server is not deferred."""
    live_df = requests_df.filter(col("mode") == LIVE)
    used_settings_df = connector_settings.join(
        live_df.select("config_id").distinct(), "config_id", "semi"
    )
    mapping_df = stage(
        used_settings_df.select("config_id", explode_map_entries()).filter(
            is_valid_id("datastream_id")
        )
    )
    resolve_ids = partial(
        lookup,
        dimension=mapping_df,
        on=["config_id", "sensor_id"],
        spread_by=INPUT_ORDER,
    )
    readings = accepted_readings(live_df, also=["config_id", "server"])
    outcomes_df = delivery.deliver(
        readings, resolve_ids, out, poster, REQUEST_MEASUREMENT_KEY
    )

    processed_df = poster.watch.served(requests_df).select(
        "batch_id", "config_id", "mode", "endpoint"
    )
    responses_df = out.changes("answers", ["batch_id"]).append(
        build_request_responses(processed_df, outcomes_df)
    )
    return DeliveryResult(responses_df, outcomes_df)
