"""Streaming jobs that process raw bridge requests."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    lit,
    octet_length,
    struct,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery

from gaugeline.functions.answers import is_success
from gaugeline.functions.readings import INPUT_ORDER, phenomenon_time
from gaugeline.functions.times import floor_time
from gaugeline.jobs.delivery import ATTEMPTS_TABLE
from gaugeline.jobs.ingest import write_dry_runs
from gaugeline.jobs.screening import validate_envelopes
from gaugeline.operators import routing, validation
from gaugeline.operators.observations import preview_observations, unmapped_readings
from gaugeline.operators.registry import (
    datastream_assignments,
    with_datastreams_at_arrival,
)
from gaugeline.settings import Settings
from gaugeline.sinks.output import JobOutput
from gaugeline.sinks.server import REQUEST_SENSOR_KEY, POSTED_COLUMNS, ObservationPoster
from gaugeline.sinks.tables import DAY_COLUMN, ChangeLog, with_day_partition
from gaugeline.sinks.transport import Transport
from gaugeline.sources.tables import repartition_envelopes
from gaugeline.streaming.runner import (
    DataFrameProvider,
    BatchHandler,
    MicroBatch,
    for_each_batch,
    for_each_batch_pair,
    write_stream_to_files,
)
from gaugeline.workspace import stage

SESSION_GAP = timedelta(minutes=90)

_SESSION_KEY = ["bridge_id", "started_at"]


def stream_preview(
    envelopes: DataFrame, out: JobOutput, every: str | None = None
) -> StreamingQuery:
    """Append the observations of each valid request to ``observations`` without posting them."""

    def append_observations(readings: DataFrame, batch: MicroBatch) -> None:
        flattened = preview_observations(readings).select("*", "parameters.*")
        observations = flattened.drop("parameters", DAY_COLUMN)
        out.log("observations").complete_run(observations, INPUT_ORDER, batch.run)

    return _for_each_accepted_batch(
        envelopes, out, "preview", append_observations, every
    )


def stream_land_readings(
    envelopes: DataFrame, out: JobOutput, every: str | None = None
) -> list[StreamingQuery]:
    """Append valid readings to ``readings.parquet``, the source for downstream streaming jobs.

    A second query appends everything else to ``rejected_elements.parquet``.
    """
    validated = validation.check_envelopes(envelopes)
    return [
        write_stream_to_files(
            validation.valid_readings(validated), out, "readings", every
        ),
        write_stream_to_files(
            validation.rejected_elements(validated), out, "rejected_elements", every
        ),
    ]


def stream_ingest(
    envelopes: DataFrame,
    registry: DataFrameProvider,
    entity_responses: DataFrame,
    out: JobOutput,
    settings: Settings,
    transport: Transport,
    every: str | None = None,
) -> StreamingQuery:
    """Post each reading to the datastream that its sensor was mapped to when the request arrived.

    Every accepted reading gets a row in ``delivery_log``, posted or not. Mappings are resolved as
    of ``received_at``, so a backlog processed later is delivered as it would have been live.
    If no server is configured, or no sensors are registered yet, nothing is sent and each request
    gets a document in ``push_dry_runs``.

    ``entity_responses`` is also a stream. Each of its files is read once, even across restarts,
    and the ids it contains are appended to ``assignments``.
    """
    attempt_log = out.log(ATTEMPTS_TABLE)
    assignment_log = out.log("assignments")
    poster = settings.base and ObservationPoster(attempt_log, settings, transport)

    def deliver_batch(
        requests: DataFrame, responses: DataFrame, batch: MicroBatch
    ) -> None:
        assignment_log.complete_run(
            datastream_assignments(responses), ["response_id"], batch.run
        )
        validated = validate_envelopes(repartition_envelopes(requests), out)
        mappings = [registry(), assignment_log.read()]
        has_datastreams = not all(table.isEmpty() for table in mappings)
        if not (poster and has_datastreams):
            batches = validation.reject_invalid_batches(validated)
            configured = routing.with_fixed_settings(batches, settings, has_datastreams)
            write_dry_runs(configured, out, settings, routing.PUSH)

        accepted = validation.accepted_readings(validated)
        unposted = attempt_log.missing_from_run(accepted, INPUT_ORDER, batch.run)
        outbox = stage(
            with_datastreams_at_arrival(unposted, *mappings).select(POSTED_COLUMNS)
        )
        outcomes = _post_and_build_outcomes(outbox, poster, batch.run)
        out.log(delivery_log_name(settings)).complete_run(
            outcomes, INPUT_ORDER, batch.run
        )

    stream_name = "ingest" if poster else "dry_run"
    return for_each_batch_pair(
        envelopes, entity_responses, out, stream_name, deliver_batch, every
    )


def delivery_log_name(settings: Settings) -> str:
    """Return the name of the delivery log for a live or dry-run ingest.

    A dry run (no server) has its own log and checkpoint, so going live later posts every reading.
    """
    return "delivery_log" if settings.base else "dry_run_log"


def stream_discover_sensors(
    envelopes: DataFrame,
    registry: DataFrameProvider,
    out: JobOutput,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``registration_queue``: each unmapped sensor, its first reading and pending count.

    A sensor is removed from the queue in the first micro-batch after it has been mapped.
    """
    queue = out.snapshot("registration_queue")
    detail_columns = [
        "bridge_id",
        "received_at",
        "sensor_name",
        "observed_property",
        "unit",
        "thing_name",
    ]

    def update_queue(readings: DataFrame, batch: MicroBatch) -> None:
        candidates = readings.select(
            "sensor_id", *INPUT_ORDER, *detail_columns, lit(1).alias("waiting")
        )
        if batch.number:
            candidates = candidates.unionByName(queue.read(batch.number - 1))
        unmapped_sensors = (
            unmapped_readings(candidates, registry())
            .groupBy("sensor_id")
            .agg(
                F.min(struct(*INPUT_ORDER, *detail_columns)).alias("first"),
                F.sum("waiting").alias("waiting"),
            )
        )
        queue.replace(
            unmapped_sensors.select("sensor_id", "first.*", "waiting"), batch.number
        )

    return _for_each_accepted_batch(envelopes, out, "discovery", update_queue, every)


def sessions_table(out: JobOutput) -> ChangeLog:
    """Return the ``sessions`` table, partitioned by the date of each session's last request."""
    return out.changes("sessions", _SESSION_KEY, DAY_COLUMN)


def stream_bridge_sessions(
    envelopes: DataFrame,
    out: JobOutput,
    every: str | None = None,
    gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Maintain ``sessions``: periods in which a bridge was never inactive for longer than ``gap``.

    The table includes open sessions. A late request can extend a session or merge two sessions.
    """
    sessions = sessions_table(out)

    def update_sessions(requests: DataFrame, batch: MicroBatch) -> None:
        request_periods = requests.select(
            "bridge_id",
            col("received_at").alias("started_at"),
            col("received_at").alias("ended_at"),
            lit(1).alias("requests"),
            coalesce(octet_length("body"), lit(0)).alias("body_bytes"),
        )
        # Requests in a gap-sized time bucket share a session, so pre-aggregate to reduce bridge skew.
        periods = _aggregate_periods(
            request_periods.withColumn("group", floor_time(col("started_at"), gap))
        )
        existing = periods.limit(0)
        if batch.number:
            # A session's end time only increases, so its latest row is in its latest day partition.
            min_day = periods.agg(
                to_date(F.min("started_at") - gap).cast("string")
            ).first()[0]
            days = [day for day in sessions.log.periods() if min_day and day >= min_day]
            stored = sessions.read(days, before=batch.number).select(periods.columns)
            existing = stage(stored.join(periods, "bridge_id", "semi"))
        merged = stage(_sessionize_periods(periods.union(existing), gap))
        upserts = merged.subtract(existing)
        deletes = existing.join(merged, _SESSION_KEY, "anti")
        sessions.complete_run(
            with_day_partition(upserts, "ended_at"),
            batch.number,
            removed=with_day_partition(deletes, "ended_at"),
        )

    return for_each_batch(envelopes, out, "sessions", update_sessions, every)


def _post_and_build_outcomes(
    outbox: DataFrame, poster: ObservationPoster | None, run: str
) -> DataFrame:
    """Post the deliverable readings and return an outcome row for every reading in the micro-batch."""
    is_deliverable = isnotnull("datastream_id") & lit(poster is not None)
    outcomes = outbox.filter(~is_deliverable).select(
        *INPUT_ORDER,
        "sensor_id",
        phenomenon_time().alias("phenomenon_time"),
        "datastream_id",
        lit(None).cast("int").alias("status_code"),
    )
    if poster:
        poster.drain(outbox.filter(is_deliverable), REQUEST_SENSOR_KEY, run)
        outcomes = outcomes.union(poster.log.read_run(run).select(outcomes.columns))
    return outcomes.withColumn("ok", is_success())


def _for_each_accepted_batch(
    envelopes: DataFrame,
    out: JobOutput,
    stream_name: str,
    handler: BatchHandler,
    every: str | None,
) -> StreamingQuery:
    def handle_requests(requests: DataFrame, batch: MicroBatch) -> None:
        validated = validate_envelopes(repartition_envelopes(requests), out)
        handler(validation.accepted_readings(validated), batch)

    return for_each_batch(envelopes, out, stream_name, handle_requests, every)


def _sessionize_periods(periods: DataFrame, gap: timedelta) -> DataFrame:
    bridge_window = Window.partitionBy("bridge_id").orderBy("started_at", "ended_at")
    previous_max_end = F.max("ended_at").over(
        bridge_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = periods.withColumn("is_new", col("started_at") - previous_max_end > gap)
    return _aggregate_periods(
        flagged.withColumn("group", count_if("is_new").over(bridge_window))
    )


def _aggregate_periods(periods: DataFrame) -> DataFrame:
    aggregated = periods.groupBy("bridge_id", "group").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("requests").alias("requests"),
        F.sum("body_bytes").alias("body_bytes"),
    )
    return aggregated.drop("group")
