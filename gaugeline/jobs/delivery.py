"""Post readings to the server. Every attempt is logged in ``observation_responses``."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from gaugeline.functions.answers import truncate_body, is_success, is_transient
from gaugeline.functions.readings import INPUT_ORDER, has_finite_value, phenomenon_time
from gaugeline.jobs.registration import register_new_sensors
from gaugeline.operators.delivery_reports import (
    SENT,
    UNMAPPED,
    bulk_outcomes,
    find_undelivered_readings,
    last_attempt_value,
)
from gaugeline.operators.documents import PREVIEW
from gaugeline.operators.observations import (
    UNMAPPED_MESSAGE,
    bulk_requests,
    deliverable_readings,
    resolve_datastreams,
    unmapped_readings,
)
from gaugeline.settings import Settings
from gaugeline.sinks.output import JobOutput
from gaugeline.sinks.pacing import OUTAGE_STATUSES, OVERLOAD_STATUS, RateLimitConfig
from gaugeline.sinks.server import (
    SENSOR_KEY,
    POSTED_COLUMNS,
    UNORDERED_KEY,
    BulkPoster,
    ObservationPoster,
    RateLimitedPoster,
)
from gaugeline.sinks.tables import ChangeLog, prune_to_matching_range
from gaugeline.sinks.transport import Transport
from gaugeline.skew.ranking import last_rows
from gaugeline.skew.series import OrderedSeries
from gaugeline.workspace import stage

ATTEMPTS_TABLE = "observation_responses"
INVALID = "invalid"


def delivery_log(out: JobOutput) -> ChangeLog:
    """Return the table of each reading's current outcome. A run appends only its own readings."""
    return out.changes("delivery_log", INPUT_ORDER)


def push_observations(
    readings: DataFrame,
    registry: DataFrame,
    out: JobOutput,
    settings: Settings,
    transport: Transport,
    ordering_key: Sequence[str] = SENSOR_KEY,
) -> DataFrame:
    """Post each deliverable reading once, and return each reading's row in ``delivery_log``.

    The outcome is ``invalid`` for a non-finite value, ``preview`` without a server or with an empty
    registry, ``unmapped``, or ``sent`` regardless of the response. Readings with the same
    ``ordering_key`` are posted in input order. Rows for other readings from previous runs are kept.
    """
    is_live = settings.base is not None and not registry.isEmpty()
    poster = (
        ObservationPoster(out.log(ATTEMPTS_TABLE), settings, transport)
        if is_live
        else None
    )
    resolve = partial(resolve_datastreams, registry=registry, how="left")
    return deliver(readings, resolve, out, poster, ordering_key)


def deliver(
    readings: DataFrame,
    resolve: Callable[[DataFrame], DataFrame],
    out: JobOutput,
    poster: ObservationPoster | None,
    ordering_key: Sequence[str],
) -> DataFrame:
    """Stage, post and log the unattempted readings, using ``resolve`` to add ``datastream_id``.

    A routed reading without a server is logged as a preview. Readings whose server is marked
    unavailable are not logged yet.
    """
    attempts = out.log(ATTEMPTS_TABLE)
    is_rerun = attempts.exists()
    columns = poster.columns if poster else POSTED_COLUMNS
    outcome = (
        when(~has_finite_value(), INVALID)
        .when(isnull("server") if "server" in columns else lit(poster is None), PREVIEW)
        .when(col("datastream_id").isNull(), UNMAPPED)
        .otherwise(SENT)
    )

    def exclude_unavailable_servers(df: DataFrame) -> DataFrame:
        return poster.watch.served(df) if poster else df

    pending = stage(resolve(attempts.unseen(readings, INPUT_ORDER)).select(*columns))
    if poster:
        poster.drain(pending.filter(outcome == SENT), ordering_key)

    unsent = exclude_unavailable_servers(pending.filter(outcome != SENT)).select(
        *INPUT_ORDER,
        "sensor_id",
        phenomenon_time().alias("phenomenon_time"),
        outcome.alias("outcome"),
        lit(None).cast("string").alias("datastream_id"),
        lit(None).cast("int").alias("status_code"),
        lit(False).alias("ok"),
        lit(None).cast("string").alias("body"),
        when(outcome == UNMAPPED, UNMAPPED_MESSAGE).alias("message"),
        lit(None).cast("string").alias("endpoint"),
    )
    log_parts = [unsent]
    if attempts.exists():
        sent = exclude_unavailable_servers(attempts.read()).withColumns(
            {
                "outcome": lit(SENT),
                "ok": is_success(),
                "body": truncate_body(),
                "message": lit(None),
            }
        )
        if is_rerun:
            matched = prune_to_matching_range(sent, readings, "batch_id").join(
                readings, INPUT_ORDER, "semi"
            )
            sent = last_rows(matched, INPUT_ORDER, ["response_id"])
        log_parts.append(
            sent.select([col(name).cast(dtype) for name, dtype in unsent.dtypes])
        )
    return delivery_log(out).append(*log_parts)


def onboard_and_backfill(
    readings: DataFrame,
    registry: DataFrame,
    out: JobOutput,
    settings: Settings,
    transport: Transport,
) -> DataFrame:
    """Register the unmapped sensors and backfill their readings. Return one row per sensor."""
    unmapped = stage(unmapped_readings(readings, registry))
    sensors = register_new_sensors(unmapped, registry, out, settings, transport)
    updated_registry = out.snapshot("registry").read()
    delivery_log = push_observations(
        unmapped, updated_registry, out, settings, transport, UNORDERED_KEY
    )
    counts = delivery_log.groupBy("sensor_id").agg(
        count_if(col("outcome") != INVALID).alias("held"),
        count_if(col("outcome") == SENT).alias("sent"),
        count_if("ok").alias("succeeded"),
    )
    return counts.join(
        sensors.filter("action = 'registered'"), "sensor_id", "left"
    ).select("sensor_id", "datastream_id", "held", "sent", "succeeded")


def resume_delivery(
    readings: DataFrame,
    registry: DataFrame,
    previous_attempts: DataFrame,
    out: JobOutput,
    settings: Settings,
    transport: Transport,
) -> DataFrame:
    """Post the deliverable readings that have no logged attempt, in order per sensor.

    ``previous_attempts`` is the log of the interrupted run. It is not modified, and new attempts
    continue its response id sequence.
    """
    attempts = out.log(ATTEMPTS_TABLE)
    attempted_keys = previous_attempts.select(INPUT_ORDER).distinct().hint("merge")
    unattempted = deliverable_readings(readings, registry).join(
        attempted_keys, INPUT_ORDER, "anti"
    )
    pending = stage(attempts.unseen(unattempted, INPUT_ORDER).select(POSTED_COLUMNS))
    ObservationPoster(attempts, settings, transport, previous_attempts).drain(
        pending, SENSOR_KEY
    )
    numbered = OrderedSeries.of(attempts.read(), ["sensor_id"], INPUT_ORDER).numbered(
        "send_no"
    )
    return numbered.rows.select(
        *INPUT_ORDER,
        "sensor_id",
        "datastream_id",
        "phenomenon_time",
        "send_no",
        "status_code",
        is_success().alias("ok"),
    )


def retry_failed_deliveries(
    readings: DataFrame,
    registry: DataFrame,
    previous_attempts: DataFrame,
    out: JobOutput,
    settings: Settings,
    transport: Transport,
    max_rounds: int = 5,
    first_pause_s: float = 0.0,
) -> DataFrame:
    """Retry the readings whose ``previous_attempts`` all failed, if the last failure was transient.

    Each round retries the remaining transient failures, with exponential backoff. The outcome is
    ``delivered``, ``permanent`` if the server rejected the reading, or ``exhausted``. The last two
    are also written to ``dead_letters``, with all the columns needed to replay them.
    """
    failures = find_undelivered_readings(previous_attempts).select(
        *INPUT_ORDER, col("attempts").alias("earlier_attempts"), "last_status"
    )
    deliverable = deliverable_readings(readings, registry).select(POSTED_COLUMNS)
    failed_readings = stage(deliverable.join(failures, INPUT_ORDER))
    poster = ObservationPoster(
        out.log(ATTEMPTS_TABLE), settings, transport, previous_attempts
    )
    retry_transient_failures(failed_readings, poster, max_rounds, first_pause_s)
    return finalise_retries(failed_readings, out).select(
        *INPUT_ORDER,
        "sensor_id",
        "earlier_attempts",
        "rounds",
        "status_code",
        "outcome",
    )


def retry_transient_failures(
    failed_readings: DataFrame,
    poster: ObservationPoster,
    max_rounds: int,
    first_pause_s: float,
) -> None:
    """Retry the readings whose ``last_status`` is transient, skipping rounds already logged."""
    for retry_no in range(1, max_rounds + 1):
        pending = retryable = poster.watch.served(
            failed_readings.filter(is_transient("last_status"))
        )
        if poster.log.exists():
            attempts = poster.log.read()
            retryable = stage(
                retryable.join(attempts.filter(~is_transient()), INPUT_ORDER, "anti")
            )
            if retryable.isEmpty():
                break
            pending = stage(
                retryable.join(
                    attempts.filter(f"retry_no >= {retry_no}"), INPUT_ORDER, "anti"
                )
            )
        if first_pause_s and retry_no > 1 and not pending.isEmpty():
            time.sleep(first_pause_s * 2 ** (retry_no - 2))
        poster.drain(pending, retry_no=retry_no)


def finalise_retries(failed_readings: DataFrame, out: JobOutput) -> DataFrame:
    """Add ``rounds``, the final ``status_code`` and ``outcome``, and write ``dead_letters``."""
    retries = (
        out.log(ATTEMPTS_TABLE)
        .read()
        .filter("retry_no > 0")
        .groupBy(*INPUT_ORDER)
        .agg(
            F.max("retry_no").alias("rounds"),
            last_attempt_value("status_code").alias("new_status"),
        )
    )
    final_status = when(col("rounds") > 0, col("new_status")).otherwise(
        col("last_status")
    )
    outcome = (
        when(is_success(), "delivered")
        .when(is_transient(), "exhausted")
        .otherwise("permanent")
    )
    results = (
        failed_readings.join(retries, INPUT_ORDER, "left")
        .fillna(0, ["rounds"])
        .withColumn("status_code", final_status)
        .withColumn("outcome", outcome)
        .drop("last_status", "new_status")
    )
    out.publish("dead_letters", results.filter(~is_success()))
    return results


def deliver_rate_limited(
    readings: DataFrame,
    registry: DataFrame,
    out: JobOutput,
    settings: Settings,
    transport: Transport,
    rate_limit: RateLimitConfig,
) -> DataFrame:
    """Post the deliverable readings within the server's rate limit. Return one row per reading.

    The outcome is ``delivered``, ``refused`` by the server, or ``pending`` if an overload or outage
    exceeded the retry limit. The next run posts the pending readings.
    """
    attempts = out.log(ATTEMPTS_TABLE)
    poster = RateLimitedPoster(attempts, settings, transport, rate_limit)
    status = col("status_code")
    is_outage = status.isNull() | status.isin(*OUTAGE_STATUSES)
    is_pending = is_outage | (status == OVERLOAD_STATUS)

    backlog = deliverable = stage(
        deliverable_readings(readings, registry).select(POSTED_COLUMNS)
    )
    if attempts.exists():
        backlog = stage(
            backlog.join(attempts.read().filter(~is_pending), INPUT_ORDER, "anti")
        )
    poster.drain_until_down(backlog)

    attempt_stats = (
        attempts.read()
        .groupBy(*INPUT_ORDER)
        .agg(
            count("*").alias("attempts"),
            count_if(status == OVERLOAD_STATUS).alias("overload_answers"),
            count_if(is_outage).alias("outage_answers"),
            last_attempt_value(status).alias("status_code"),
        )
    )
    outcome = (
        when(is_success(), "delivered").when(is_pending, "pending").otherwise("refused")
    )
    return (
        deliverable.select(*INPUT_ORDER, "sensor_id", "datastream_id")
        .join(attempt_stats.hint("merge"), INPUT_ORDER, "left")
        .fillna(0, ["attempts", "overload_answers", "outage_answers"])
        .withColumn("outcome", outcome)
    )


def deliver_in_bulk(
    readings: DataFrame,
    registry: DataFrame,
    out: JobOutput,
    settings: Settings,
    transport: Transport,
    chunk_size: int = 50,
) -> DataFrame:
    """Post the deliverable readings in chunks per datastream. Return one row per reading.

    Responses are logged in ``bulk_responses``. The next run retries the readings of chunks that
    failed with a transient error, but not those that the server rejected.
    """
    responses = out.log("bulk_responses")
    poster = BulkPoster(responses, settings, transport)
    backlog = deliverable_readings(readings, registry)
    completed = None
    if responses.exists():
        completed = bulk_outcomes(responses.read().filter(~is_transient()))
        backlog = backlog.join(completed.hint("merge"), INPUT_ORDER, "anti")
    posted = bulk_outcomes(
        poster.drain(bulk_requests(backlog, chunk_size, with_members=True))
    )
    return posted if completed is None else posted.unionByName(completed)
