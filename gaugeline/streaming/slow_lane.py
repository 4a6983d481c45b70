"""Post to stalled servers from a separate stream, so that they do not block the main stream.

The main stream appends the readings it could not post to ``deferred_readings``. The slow lane reads
that table with its own checkpoint and logs the responses in ``deferred_responses``.

Once a server has stalled, it causes no further timeouts in the main stream, even after a restart:
all its readings are deferred until the slow lane receives a fast response from it.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from gaugeline.functions.readings import INPUT_ORDER
from gaugeline.settings import Settings
from gaugeline.sinks.output import JobOutput
from gaugeline.sinks.server import REQUEST_MEASUREMENT_KEY, ObservationPoster
from gaugeline.sinks.transport import Transport
from gaugeline.skew.ranking import last_rows
from gaugeline.sources import schemas
from gaugeline.streaming.runner import (
    MicroBatch,
    read_log_stream,
    ensure_log,
    for_each_batch,
)
from gaugeline.workspace import stage

DEFERRED_ATTEMPTS_TABLE = "deferred_responses"

_DEFERRED_SCHEMA = f"{schemas.READINGS}, server STRING, datastream_id STRING"
_RECOVERIES_SCHEMA = "server STRING, recovered_at TIMESTAMP_NTZ"

# A blocked task occupies a core, so the slow lane uses only one connection per this many cores.
_CORES_PER_SLOW_CONNECTION = 4


class SlowLaneTables:
    """Tables shared by the two streams. Of these, the slow lane writes only ``recoveries``."""

    def __init__(self, out: JobOutput) -> None:
        self.deferred = ensure_log(out, "deferred_readings", _DEFERRED_SCHEMA)
        self.recoveries = ensure_log(out, "server_recoveries", _RECOVERIES_SCHEMA)
        self._stalls = out.log("server_stalls")

    def stalled_servers(self) -> DataFrame | None:
        """Return each ``server`` that has not recovered since ``stalled_at``, or None if none exist."""
        if not self._stalls.exists():
            return None
        events = self._stalls.read().unionByName(
            self.recoveries.read(), allowMissingColumns=True
        )
        latest_times = [
            F.max(name).alias(name) for name in ("stalled_at", "recovered_at")
        ]
        servers = events.groupBy("server").agg(*latest_times)
        stalled = stage(
            servers.filter("recovered_at IS NULL OR recovered_at < stalled_at")
        )
        return None if stalled.isEmpty() else stalled.drop("recovered_at")

    def post_or_defer(
        self, readings: DataFrame, poster: ObservationPoster, run: str
    ) -> None:
        """Post the staged readings of a micro-batch, and defer those whose server stalls.

        A replay skips readings that are already logged as posted or deferred.
        """

        def filter_pending(df: DataFrame) -> DataFrame:
            unposted = poster.log.missing_from_run(df, INPUT_ORDER, run)
            return self.deferred.missing_from_run(unposted, INPUT_ORDER, run)

        with poster.watch.impatient(self.stalled_servers()):
            poster.drain(filter_pending(readings), REQUEST_MEASUREMENT_KEY, run)
            if poster.watch.stalled is not None:
                to_defer = filter_pending(poster.watch.set_aside(readings))
                self.deferred.append(to_defer.select(self.deferred.schema().names), run)
                stalls_by_server = (
                    poster.log.read_run(run).filter("pace = 0").groupBy("server")
                )
                self._stalls.append(
                    stalls_by_server.agg(F.max("sent_at").alias("stalled_at")), run
                )


def stream_slow_lane(
    out: JobOutput, settings: Settings, transport: Transport, every: str | None = None
) -> StreamingQuery:
    """Post each deferred reading once, however long its server takes to respond or time out.

    If a server's last response in a micro-batch took less than ``settings.slow_answer_s``, it is
    marked as recovered and the main stream resumes posting to it.
    """
    tables = SlowLaneTables(out)
    cores = out.spark.sparkContext.defaultParallelism
    connections = min(
        max(cores // _CORES_PER_SLOW_CONNECTION, 1), settings.connections or cores
    )
    slow_lane_settings = replace(settings, connections=connections)
    poster = ObservationPoster(
        out.log(DEFERRED_ATTEMPTS_TABLE), slow_lane_settings, transport, routed=True
    )

    def post_deferred(readings: DataFrame, batch: MicroBatch) -> None:
        unposted = stage(poster.log.missing_from_run(readings, INPUT_ORDER, batch.run))
        poster.drain(unposted, REQUEST_MEASUREMENT_KEY, batch.run)
        latest_attempts = last_rows(
            poster.log.read_run(batch.run), ["server"], ["sent_at"]
        )
        fast_attempts = latest_attempts.filter(
            col("latency_ms") / 1000 < settings.slow_answer_s
        )
        recovered = fast_attempts.select("server", col("sent_at").alias("recovered_at"))
        tables.recoveries.append(recovered, batch.run)

    return for_each_batch(
        read_log_stream(tables.deferred), out, "slow_lane", post_deferred, every
    )
