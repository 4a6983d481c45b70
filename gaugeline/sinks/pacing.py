"""Client-side rate limiting, with backoff when the server is overloaded or unavailable."""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

OVERLOAD_STATUS = 429
# These indicate a server-wide outage, whereas a 500 may be specific to one request.
OUTAGE_STATUSES = (502, 503, 504)

_MAX_SLOWDOWN_FACTOR = 64
_SUCCESSES_TO_FULL_RATE = 50
# Shorter delays are accumulated because OS sleep resolution is too coarse for them.
_MIN_SLEEP_S = 0.002


@dataclass(frozen=True)
class RateLimitConfig:
    """Rate limit, retry and circuit breaker settings for a delivery.

    ``posts_per_second`` is the combined limit across all connections. During an outage, a
    connection backs off exponentially, starting at ``first_pause_s`` and doubling up to
    ``longest_pause_s``. Each request is tried at most ``attempts`` times. After ``give_ups``
    consecutive requests exhaust their retries, the connection marks the server as down and stops.
    """

    posts_per_second: float
    first_pause_s: float = 1.0
    longest_pause_s: float = 60.0
    attempts: int = 8
    give_ups: int = 3

    def __post_init__(self) -> None:
        if min(self.posts_per_second, self.attempts, self.give_ups) <= 0:
            raise ValueError("The rate, attempts and give_ups must be positive")


class AdaptiveRateLimiter:
    """Rate limiter for one connection, which gets an equal share of the total rate.

    HTTP 429 responses halve the rate and successes gradually restore it. ``pace`` is the current
    rate as a fraction of the connection's full rate.
    """

    def __init__(
        self,
        pacing: RateLimitConfig,
        connections: int,
        clock: Callable[[], float] = time.monotonic,
        sleep: Callable[[float], None] = time.sleep,
        pace: float = 1.0,
    ) -> None:
        self.pace = pace
        self.server_is_down = False
        self._pacing = pacing
        self._clock = clock
        self._sleep = sleep
        self._full_rate = pacing.posts_per_second / connections
        self._pause_s = pacing.first_pause_s
        self._next_post = clock()
        self._tries = 0
        self._give_ups = 0

    def wait(self) -> None:
        """Block until the next request may be sent."""
        now, send_at = self._clock(), self._next_post
        if send_at < now:
            send_at = now
        elif send_at - now >= _MIN_SLEEP_S:
            self._sleep(send_at - now)
        self._next_post = send_at + 1 / (self.pace * self._full_rate)

    def should_repeat(
        self, status_code: int | None, retry_after_s: float | None
    ) -> bool:
        """Update the rate and backoff from a response and return whether to retry the request."""
        if status_code == OVERLOAD_STATUS:
            self.pace = max(self.pace / 2, 1 / _MAX_SLOWDOWN_FACTOR)
            self._hold(retry_after_s or 1 / (self.pace * self._full_rate))
        elif status_code is None or status_code in OUTAGE_STATUSES:
            self._hold(retry_after_s or self._pause_s)
            self._pause_s = min(2 * self._pause_s, self._pacing.longest_pause_s)
        else:
            if self.pace != 1.0:
                self.pace = min(self.pace + 1 / _SUCCESSES_TO_FULL_RATE, 1.0)
            self._pause_s = self._pacing.first_pause_s
            self._tries = self._give_ups = 0
            self.server_is_down = False
            return False
        self._tries += 1
        if self._tries < self._pacing.attempts:
            return True
        self._tries = 0
        self._give_ups += 1
        self.server_is_down = self._give_ups >= self._pacing.give_ups
        return False

    def _hold(self, seconds: float) -> None:
        self._next_post = max(self._next_post, self._clock() + seconds)
