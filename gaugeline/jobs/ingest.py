"""Process raw bridge requests as a preview, a dry run, a delivery or a registration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, size, when

from gaugeline.jobs import delivery, registration
from gaugeline.jobs.screening import validate_envelopes
from gaugeline.operators import documents, entities, routing
from gaugeline.operators.delivery_reports import build_request_responses
from gaugeline.operators.documents import LIVE, PREVIEW
from gaugeline.operators.entity_ids import registration_report
from gaugeline.operators.validation import accepted_readings, reject_invalid_batches
from gaugeline.settings import OBSERVATION, Settings
from gaugeline.sinks.output import JobOutput
from gaugeline.sinks.server import REQUEST_SENSOR_KEY
from gaugeline.sinks.tables import ChangeLog
from gaugeline.sinks.transport import Transport
from gaugeline.sources import schemas
from gaugeline.workspace import stage

REJECTED = "rejected"


def get_dry_runs_table(out: JobOutput, action: str = routing.PUSH) -> ChangeLog:
    """Return the JSON table of requests whose action was blocked, shared by all jobs and runs."""
    return out.changes(f"{action}_dry_runs", ["batch_id"], file_format="json")


def write_dry_runs(
    batches: DataFrame, out: JobOutput, settings: Settings, action: str
) -> DataFrame:
    """Append and return a dry-run document for each batch whose settings block the action."""
    return get_dry_runs_table(out, action).append(
        routing.dry_run(batches, settings, action)
    )


def ingest_preview(
    envelopes: DataFrame, out: JobOutput, settings: Settings
) -> DataFrame:
    """Write one JSON document per valid request to ``previews``. Nothing is sent."""
    validated = validate_envelopes(envelopes, out)
    previews = documents.preview_documents(reject_invalid_batches(validated), settings)
    return out.documents("previews").replace(previews)


def registration_preview(
    envelopes: DataFrame, out: JobOutput, settings: Settings
) -> DataFrame:
    """Write the entities of each valid request to ``registration_previews``. Nothing is sent."""
    validated = validate_envelopes(envelopes, out)
    plans = documents.registration_plan(reject_invalid_batches(validated), settings)
    return out.documents("registration_previews").replace(plans)


def dry_run(
    envelopes: DataFrame,
    connector_settings: DataFrame,
    out: JobOutput,
    settings: Settings,
) -> DataFrame:
    """Write a response to ``push_dry_runs`` for each valid request that its bridge cannot push."""
    batches = reject_invalid_batches(validate_envelopes(envelopes, out))
    history = routing.settings_history(routing.settings_versions(connector_settings))
    configured = routing.with_effective_settings(batches, history, settings)
    return write_dry_runs(configured, out, settings, routing.PUSH)


def route_and_dry_run(
    envelopes: DataFrame,
    connector_settings: DataFrame,
    out: JobOutput,
    settings: Settings,
) -> DataFrame:
    """Route each valid request by its bridge's settings. Nothing is sent.

    Blocked requests get a document in ``push_dry_runs`` or ``register_dry_runs``.
    """
    batches = reject_invalid_batches(validate_envelopes(envelopes, out))
    history = routing.settings_history(routing.settings_versions(connector_settings))
    configured = routing.with_effective_settings(batches, history, settings)
    blocked = stage(configured.filter(routing.blocking_reason().isNotNull()))
    for action in (routing.PUSH, routing.REGISTER):
        write_dry_runs(blocked, out, settings, action)
    return routing.route_batches(batches, history, settings)


def ingest_and_deliver(
    envelopes: DataFrame,
    registry: DataFrame,
    out: JobOutput,
    settings: Settings,
    transport: Transport,
) -> DataFrame:
    """Post the readings of the valid requests and write one row per request to ``answers``.

    Within a request, each sensor's readings are posted in order.
    Without a server or with an empty registry, ``push_dry_runs`` shows what would have been sent.
    """
    has_datastreams = not registry.isEmpty()
    is_live = settings.base is not None and has_datastreams
    validated = validate_envelopes(envelopes, out)
    if not is_live:
        batches = reject_invalid_batches(validated)
        configured = routing.with_fixed_settings(batches, settings, has_datastreams)
        write_dry_runs(configured, out, settings, routing.PUSH)
    delivery_log = delivery.push_observations(
        accepted_readings(validated),
        registry,
        out,
        settings,
        transport,
        REQUEST_SENSOR_KEY,
    )
    requests = validated.select("batch_id", _request_mode(is_live))
    endpoint = when(col("mode") == LIVE, settings.endpoint(OBSERVATION)).cast("string")
    responses = build_request_responses(
        requests, delivery_log.filter(lit(is_live))
    ).withColumn("endpoint", endpoint)
    return out.changes("answers", ["batch_id"]).append(responses)


def ingest_and_register(
    envelopes: DataFrame,
    registry: DataFrame,
    out: JobOutput,
    settings: Settings,
    transport: Transport,
) -> DataFrame:
    """Register each valid request independently and write responses to ``registration_answers``.

    Without a server, ``register_dry_runs`` shows what would have been created.
    """
    is_live = settings.base is not None
    validated = validate_envelopes(envelopes, out)
    batches = reject_invalid_batches(validated)
    if is_live:
        readings = accepted_readings(validated)
        parents = entities.parents_per_batch(readings).unionByName(
            entities.default_things(batches.filter(size("readings") == 0)),
            allowMissingColumns=True,
        )
        registration.register_batches(
            readings, registry, out, settings, transport, parents
        )
        entity_responses = out.log(registration.RESPONSES).read()
    else:
        configured = routing.with_fixed_settings(
            batches, settings, has_datastreams=False
        )
        write_dry_runs(configured, out, settings, routing.REGISTER)
        entity_responses = out.spark.createDataFrame([], schemas.ENTITY_RESPONSES)
    request_responses = (
        validated.select("batch_id", _request_mode(is_live))
        .join(registration_report(entity_responses).drop("mode"), "batch_id", "left")
        .fillna(0, ["created"])
        .withColumn("results", coalesce("results", array()))
    )
    return out.changes("registration_answers", ["batch_id"]).append(request_responses)


def _request_mode(is_live: bool) -> Column:
    return (
        when(col("valid"), LIVE if is_live else PREVIEW)
        .otherwise(REJECTED)
        .alias("mode")
    )
