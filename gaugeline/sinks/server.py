"""Post observations and entities from the executors, and log every response.

A DataFrame that sends requests would resend them on every action, so none is exposed to callers.
Requests are sent once, as their responses are written to an ``AppendLog``, which callers then read.

Each backlog is posted in batches, and each batch is split into lanes (one partition and connection
each). A lane's responses are committed as soon as it finishes, so a restart repeats only the
unfinished lanes of one batch.

Delivery is at least once. A retried task resends its requests with the same ``Idempotency-Key``
headers, so that a server or gateway can deduplicate them.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    max_by,
    md5,
    spark_partition_id,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

import gaugeline
from gaugeline.files import FolderStorage
from gaugeline.functions import payloads
from gaugeline.functions.answers import with_entity_ids
from gaugeline.functions.readings import INPUT_ORDER, phenomenon_time
from gaugeline.functions.text import joined
from gaugeline.functions.times import add_micros
from gaugeline.session import shuffle_partitions
from gaugeline.settings import BULK, DATASTREAM, OBSERVATION, PARENT_KINDS, Settings
from gaugeline.sinks import outbox
from gaugeline.sinks.outbox import DeliveryBatch
from gaugeline.sinks.pacing import RateLimitConfig
from gaugeline.sinks.sender import RESPONSE_SCHEMA, REQUEST_COLUMNS, RequestSender
from gaugeline.sinks.tables import AppendLog, new_run_id
from gaugeline.sinks.transport import Transport
from gaugeline.sinks.watch import StallMonitor
from gaugeline.skew.numbering import row_index_in_partition
from gaugeline.workspace import stage

# Pickle the sender by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(gaugeline)

# Columns required to post a reading.
POSTED_COLUMNS = [
    *INPUT_ORDER,
    *payloads.SENSOR_FIELDS,
    "datastream_id",
    "value",
    "event_time",
    "utc_offset",
    "quality",
]

# Ordering keys: readings with the same key are posted in input order, over one connection.
SENSOR_KEY = ["sensor_id"]
REQUEST_SENSOR_KEY = ["batch_id", "sensor_id"]
REQUEST_MEASUREMENT_KEY = [*REQUEST_SENSOR_KEY, "event_time"]
UNORDERED_KEY = list(INPUT_ORDER)

# Uniquely identifies an entity creation request.
CREATION_KEY = [*INPUT_ORDER, "kind"]

# Takes a batch and sender options, and returns the response rows to log.
_PostFn = Callable[..., DataFrame]

_logger = logging.getLogger(__name__)


class _BasePoster:
    """Base class for posters. Response ids continue from the highest in ``log`` and ``earlier``.

    A ``routed`` poster sends each row to the base URL in its ``server`` column, using the token
    configured for that server, and skips servers that ``watch`` has marked as stalled. Otherwise
    all rows go to the configured ``base_url``.
    """

    def __init__(
        self,
        log: AppendLog,
        settings: Settings,
        transport: Transport,
        earlier: DataFrame | None = None,
        routed: bool = False,
    ) -> None:
        if settings.base is None and not routed:
            raise ValueError("Posting needs a base_url")
        if log.spark.conf.get("spark.speculation", "false").lower() == "true":
            _logger.warning(
                "spark.speculation is on: speculative tasks will repeat posts"
            )
        _bind_log_to_server(log, settings.base or "")
        self.log = log
        self.run = new_run_id()
        self.watch = StallMonitor(settings.patience)
        self._connections = settings.connections or shuffle_partitions(log.spark)
        self._settings = settings
        self._transport = transport
        self._route = ["server"] if routed else []
        self._next_id = 1
        self._unnumbered = [log.read()] if log.exists() else []
        if earlier is not None:
            self._unnumbered.append(earlier)

    def _endpoint(self, path: Column | str) -> Column:
        return joined(col("server") if self._route else self._settings.base, path)

    def _answers(
        self,
        batch: DeliveryBatch,
        request: dict[str, Column],
        logged: Sequence[str],
        **options,
    ) -> DataFrame:
        """Build a lazy DataFrame of responses. Writing it posts each ``body`` to its ``url``."""
        sender = RequestSender(
            self._settings,
            self._transport,
            self._connections,
            bool(self._route),
            **options,
        )
        idempotency_key = md5(concat_ws(":", *INPUT_ORDER, "body"))
        requests = (
            batch.dealt()
            .withColumns(request)
            .select(*logged, "url", "body", idempotency_key)
        )
        response_schema = from_arrow_schema(RESPONSE_SCHEMA, prefer_timestamp_ntz=True)
        schema = StructType([*requests.schema[: len(logged)], *response_schema])
        responses = requests.toDF(*logged, *REQUEST_COLUMNS).mapInArrow(
            sender.post_partition, schema
        )

        lane = spark_partition_id()
        ids_per_lane = batch.longest * sender.most_attempts
        response_id = (
            self._next_id + lane.cast("long") * ids_per_lane + row_index_in_partition()
        )
        self._next_id += self._connections * ids_per_lane
        return responses.select(
            response_id.alias("response_id"), "*", lane.alias("lane")
        )

    def _log_waves(
        self,
        backlog: DataFrame,
        batches: Iterable[DeliveryBatch],
        post: _PostFn,
        run: str,
    ) -> None:
        for batch in batches:
            self._log_wave(batch, post, run)
        self._begin_log(backlog, post)

    def _log_wave(
        self, batch: DeliveryBatch, post: _PostFn, run: str, **options
    ) -> Column:
        """Post and log a batch, and return a predicate that selects its rows within the run."""
        while self._unnumbered:
            max_id = self._unnumbered.pop().agg(F.max("response_id")).first()[0]
            self._next_id = max(self._next_id, (max_id or 0) + 1)
        in_batch = col("response_id") >= self._next_id
        self.log.append(post(batch, **options), run)
        return in_batch

    def _begin_log(self, backlog: DataFrame, post: _PostFn) -> None:
        """Create the log if it is missing, so it is readable even when nothing was posted."""
        if not self.log.exists():
            self.log.declare(
                post(DeliveryBatch(backlog, lambda rows: rows, longest=0)).schema
            )

    def _log_by_server(
        self, backlog: DataFrame, ordering_key: Sequence[str], post: _PostFn, run: str
    ) -> None:
        """Post to all servers in parallel.

        Each server gets its own lanes, so a stalled server cannot delay the others within a batch.
        It is then skipped, so it cannot delay later batches either.
        """
        batch_args = (ordering_key, self._connections, self._settings.wave_rows)
        for batch in outbox.batch_by_server(self.watch.served(backlog), *batch_args):
            filtered_batch = replace(batch, rows=self.watch.served(batch.rows))
            in_batch = self._log_wave(
                filtered_batch, post, run, patience=self.watch.patience
            )
            self.watch.note(self.log.read_run(run).where(in_batch))
        self._begin_log(backlog, post)


class ObservationPoster(_BasePoster):
    """Posts readings that have a ``datastream_id``, one JSON observation each.

    The log has the columns of ``observation_responses``, so all delivery reports can read it, plus
    the datastream and ``endpoint`` of each request.
    """

    @property
    def columns(self) -> list[str]:
        """The input columns required to post a reading."""
        return [*POSTED_COLUMNS, *self._route]

    def drain(
        self,
        staged: DataFrame,
        ordering_key: Sequence[Column | str] = UNORDERED_KEY,
        run: str | None = None,
        retry_no: int = 0,
    ) -> None:
        """Post a backlog. ``staged`` is read several times, so it should be a plain scan."""
        backlog = staged.select(self.columns)
        post = partial(self._post, retry_no=retry_no)
        if self._route:
            self._log_by_server(backlog, ordering_key, post, run or self.run)
        else:
            self._log_waves(
                backlog, self._waves(backlog, ordering_key), post, run or self.run
            )

    def _waves(
        self, backlog: DataFrame, ordering_key: Sequence[str]
    ) -> Iterable[DeliveryBatch]:
        return outbox.batch_by_lane(
            backlog, ordering_key, self._connections, self._settings.wave_rows
        )

    def _post(self, batch: DeliveryBatch, **options) -> DataFrame:
        endpoint = self._endpoint(self._settings.path(OBSERVATION))
        request = {
            "phenomenon_time": phenomenon_time(),
            "url": endpoint,
            "body": payloads.to_json_body(payloads.build_live_observation()),
        }
        logged = [
            *INPUT_ORDER,
            "sensor_id",
            "datastream_id",
            "phenomenon_time",
            *self._route,
        ]
        return self._answers(batch, request, logged, **options).withColumn(
            "endpoint", endpoint
        )


class RateLimitedPoster(ObservationPoster):
    """Posts readings within a rate limit, and retries on server overload or outage."""

    def __init__(
        self,
        log: AppendLog,
        settings: Settings,
        transport: Transport,
        pacing: RateLimitConfig,
    ) -> None:
        super().__init__(log, settings, transport)
        # The rate limit is split across lanes, so a lane waiting for a core would waste its quota.
        self._connections = min(
            self._connections, log.spark.sparkContext.defaultParallelism
        )
        self._pacing = pacing

    def drain_until_down(self, staged: DataFrame) -> None:
        """Post a backlog, stopping if the server stays down. The rate carries across batches."""
        backlog = staged.select(self.columns)
        rate_factor = 1.0
        self._begin_log(backlog, self._post)
        metrics = [count_if(col("retry_no") == 0), max_by("pace", "sent_at")]
        for batch in self._waves(backlog, UNORDERED_KEY):
            options = {"pacing": self._pacing, "first_pace": rate_factor}
            in_batch = self._log_wave(batch, self._post, self.run, **options)
            num_attempted, rate_factor = (
                self.log.read_run(self.run).where(in_batch).agg(*metrics).first()
            )
            if num_attempted < batch.rows.count():
                _logger.warning(
                    "The server stays down; the rest of the backlog is left pending"
                )
                return


class BulkPoster(_BasePoster):
    """Posts multiple observations of one datastream per request."""

    def drain(self, chunks: DataFrame) -> DataFrame:
        """Post the ``entries`` of each row, and return the responses with the rows' ``members``."""
        staged = stage(
            chunks.withColumns({key: col("members")[0][key] for key in INPUT_ORDER})
        )
        request = {
            "url": self._endpoint(self._settings.path(BULK)),
            "body": payloads.to_json_body(payloads.build_bulk_observations()),
        }
        post = partial(
            self._answers, request=request, logged=["datastream_id", "members"]
        )
        batches = outbox.batch_by_lane(
            staged, UNORDERED_KEY, self._connections, self._settings.wave_rows
        )
        self._log_waves(staged, batches, post, self.run)
        return self.log.read_run(self.run)


class EntityPoster(_BasePoster):
    """Creates entities. The log has the columns of ``entity_responses`` and each response's id."""

    def drain(
        self, entities: DataFrame, body: Column, extra_columns: Sequence[str] = ()
    ) -> None:
        """Post one request per row of ``batch_id``, ``pos``, ``kind`` and ``local_key``.

        With a single server, batches and their tasks cover contiguous ranges of the input, so
        response ids increase in input order and the latest response belongs to the last reading.
        """
        kinds = [*PARENT_KINDS, DATASTREAM]
        paths = [when(col("kind") == kind, self._settings.path(kind)) for kind in kinds]
        request = {"url": self._endpoint(coalesce(*paths)), "body": body}
        logged = list(
            dict.fromkeys([*CREATION_KEY, "local_key", *extra_columns, *self._route])
        )
        responded_at = add_micros(col("sent_at"), col("latency_ms").cast("long") * 1000)

        def post(batch: DeliveryBatch, **options) -> DataFrame:
            responses = with_entity_ids(
                self._answers(batch, request, logged, **options)
            )
            return responses.withColumn("responded_at", responded_at).drop(
                "sent_at", "retry_no"
            )

        staged = stage(entities)
        if self._route:
            self._log_by_server(staged, CREATION_KEY, post, self.run)
        else:
            batch_args = (CREATION_KEY, self._connections, self._settings.wave_rows)
            self._log_waves(
                staged, outbox.batch_by_range(staged, *batch_args), post, self.run
            )


def _bind_log_to_server(log: AppendLog, base_url: str) -> None:
    """Refuse a log of another server, whose posts, like a rehearsal's, would pass for delivered."""
    servers = FolderStorage(log.spark, f"{log.path}/_server")
    digest = hashlib.sha256(base_url.encode()).hexdigest()
    if not servers.names():
        servers.create(digest)
    elif not servers.exists(digest):
        raise ValueError(
            f"{log.path} belongs to another server; choose a new output folder"
        )
