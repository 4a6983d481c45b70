"""Executor task that sends one partition of requests and converts the responses to log rows."""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from http.client import InvalidURL
from itertools import repeat

import pyarrow as pa

from gaugeline.settings import Settings
from gaugeline.sinks.pacing import AdaptiveRateLimiter, RateLimitConfig
from gaugeline.sinks.transport import Transport

IDEMPOTENCY_HEADER = "Idempotency-Key"
RETRY_HEADER = "Retry-Attempt"

# Large enough to buffer one lane's requests at the default delivery batch size.
_READ_AHEAD_BYTES = 192 << 20

REQUEST_COLUMNS = ["_url", "_body", "_request_key"]
RESPONSE_SCHEMA = pa.schema(
    {
        "sent_at": pa.timestamp("us"),
        "latency_ms": pa.int32(),
        "retry_no": pa.int32(),
        "status_code": pa.int32(),
        "location_header": pa.string(),
        "response_text": pa.string(),
        "transport_error": pa.string(),
        "pace": pa.float64(),
    }
)

# The ``RESPONSE_SCHEMA`` values followed by the server's Retry-After delay. One is allocated per
# attempt, and a plain list is much cheaper than a named tuple.
_Attempt = list
_LATENCY_MS, _STATUS, _PACE = map(
    RESPONSE_SCHEMA.names.index, ["latency_ms", "status_code", "pace"]
)
_RETRY_AFTER_INDEX = len(RESPONSE_SCHEMA)

# Takes a request's ``REQUEST_COLUMNS`` values and makes zero or more attempts to send it.
_SendPolicy = Callable[[tuple[str, str, str]], Iterable[_Attempt]]


class RequestSender:
    """Sends requests in input order and continues after failures.

    Each attempt produces one row: the request's passthrough columns followed by
    ``RESPONSE_SCHEMA``. By default, each request is attempted exactly once. With ``pacing``,
    ``pace`` is the connection's rate after the response, as a fraction of its full rate.
    ``patience`` enables a circuit breaker: after that many consecutive slow responses from a
    server, ``pace`` is logged as zero and the server's remaining requests are skipped.

    Set ``routed`` when URLs come from the data. Each URL then uses its own token, if any, and a
    malformed URL fails its request instead of the task.
    """

    def __init__(
        self,
        settings: Settings,
        transport: Transport,
        connections: int,
        routed: bool = False,
        retry_no: int = 0,
        pacing: RateLimitConfig | None = None,
        first_pace: float = 1.0,
        patience: int | None = None,
    ) -> None:
        self._transport = transport
        self._timeout_s = settings.timeout_s
        self._slow_answer_s = settings.slow_answer_s
        self._tokens = settings.tokens_by_endpoint() if routed else {}
        self._default_token = "" if routed else settings.auth_token
        self._failures = (OSError, ValueError, InvalidURL) if routed else (OSError,)
        self._connections = connections
        self._retry_no = retry_no
        self._pacing = pacing
        self._first_pace = first_pace
        self._patience = patience

    @property
    def most_attempts(self) -> int:
        """The maximum number of attempts, and therefore output rows, per request."""
        return self._pacing.attempts if self._pacing else 1

    def post_partition(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Send one partition via ``mapInArrow``. Batches must include ``REQUEST_COLUMNS``."""
        policy = self._policy()
        try:
            for batch in _prefetch_batches(batches):
                yield self._post_batch(batch, policy)
        finally:
            if hasattr(self._transport, "close"):
                self._transport.close()

    def _policy(self) -> _SendPolicy | None:
        if self._pacing:
            limiter = AdaptiveRateLimiter(
                self._pacing, self._connections, pace=self._first_pace
            )
            return partial(self._paced_attempts, limiter)
        return (
            partial(self._patient_attempts, slow=Counter()) if self._patience else None
        )

    def _post_batch(
        self, batch: pa.RecordBatch, policy: _SendPolicy | None
    ) -> pa.RecordBatch:
        columns = [
            batch.column(name).to_numpy(zero_copy_only=False)
            for name in REQUEST_COLUMNS
        ]
        log_batch = batch.drop_columns(REQUEST_COLUMNS)
        if policy is None:
            attempts = list(map(self._attempt, *columns, repeat(self._retry_no)))
        else:
            row_indices, attempts = [], []
            for row_index, request in enumerate(zip(*columns)):
                for attempt in policy(request):
                    row_indices.append(row_index)
                    attempts.append(attempt)
            log_batch = log_batch.take(pa.array(row_indices, pa.int32()))
        for index, field in enumerate(RESPONSE_SCHEMA):
            values = pa.array([attempt[index] for attempt in attempts], field.type)
            log_batch = log_batch.append_column(field, values)
        return log_batch

    def _paced_attempts(
        self, limiter: AdaptiveRateLimiter, request: tuple[str, str, str]
    ) -> list[_Attempt]:
        url, body, key = request
        attempts = []
        should_send = not limiter.server_is_down
        while should_send:
            limiter.wait()
            attempt = self._attempt(url, body, key, self._retry_no + len(attempts))
            should_send = limiter.should_repeat(
                attempt[_STATUS], attempt[_RETRY_AFTER_INDEX]
            )
            attempt[_PACE] = limiter.pace
            attempts.append(attempt)
        return attempts

    def _patient_attempts(
        self, request: tuple[str, str, str], slow: Counter
    ) -> Iterator[_Attempt]:
        server = request[0].rpartition("/")[0]
        if slow[server] < self._patience:
            attempt = self._attempt(*request, self._retry_no)
            is_slow = attempt[_LATENCY_MS] / 1000 >= self._slow_answer_s
            slow[server] = slow[server] + 1 if is_slow else 0
            if slow[server] == self._patience:
                attempt[_PACE] = 0.0
            yield attempt

    def _attempt(self, url: str, body: str, key: str, retry_no: int) -> _Attempt:
        headers = {"Content-Type": "application/json", IDEMPOTENCY_HEADER: key}
        if token := self._tokens.get(url, self._default_token):
            headers["Authorization"] = f"Bearer {token}"
        if retry_no:
            headers[RETRY_HEADER] = str(retry_no)
        status = location = text = retry_after_s = error = None
        sent_at = time.time_ns() // 1000
        start_time = time.monotonic()
        try:
            status, location, text, retry_after_s = self._transport(
                url, body, headers, self._timeout_s
            )
        except self._failures as exc:
            error = str(exc) or type(exc).__name__
        latency_ms = int((time.monotonic() - start_time) * 1000)
        if token:
            location, text, error = (
                _redact_token(token, value) for value in (location, text, error)
            )
        return [
            sent_at,
            latency_ms,
            retry_no,
            status,
            location,
            text,
            error,
            None,
            retry_after_s,
        ]


def _prefetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Eagerly buffer input batches up to ``_READ_AHEAD_BYTES`` before yielding them.

    Sending is slower than reading, so the socket from Spark would otherwise stay full for the
    whole task. If it overflows, the task can stall and block all later delivery batches.
    """
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _READ_AHEAD_BYTES:
            yield from buffer
            buffer, buffered_bytes = [], 0
    yield from buffer


def _redact_token(token: str, text: str | None) -> str | None:
    """Redact the token from ``text``, since error pages sometimes echo request headers."""
    return text and text.replace(token, "[token]")
