"""Tests for the HTTP transport (over an in-memory socket) and per-connection rate limiting."""

import io
import socket

import pyarrow as pa
import pytest

from gaugeline.settings import Settings
from gaugeline.sinks import rehearsal, transport
from gaugeline.sinks.pacing import AdaptiveRateLimiter, RateLimitConfig
from gaugeline.sinks.sender import RequestSender
from gaugeline.sinks.transport import HttpResponse, HttpTransport

URL = "http://store.test/v1/Things"
CREATED_RESPONSE = (
    b"HTTP/1.1 201 Created\r\nLocation: /Things(7)\r\nContent-Length: 2\r\n\r\n\xc3\xa9"
)


class FakeSocket:
    """Fake socket shared by all connections. Records sent bytes and returns canned responses."""

    def __init__(self):
        self.replies = []
        self.sent = b""
        self.timeouts = []
        self.is_dropped = False

    def connect(self, address, timeout, *_):
        self.timeouts.append(timeout)
        self.address = address
        return self

    def sendall(self, data):
        self.sent += data

    def makefile(self, *_):
        return io.BytesIO(self.replies.pop(0))

    def setsockopt(self, *_):
        pass

    def close(self):
        pass


class FakeClock:
    """Fake clock that advances only when ``sleep`` is called."""

    def __init__(self):
        self.now = 0.0

    def read(self):
        return self.now

    def sleep(self, seconds):
        self.now += seconds


@pytest.fixture
def wire(monkeypatch):
    fake_socket = FakeSocket()
    monkeypatch.setattr(socket, "create_connection", fake_socket.connect)
    monkeypatch.setattr(transport, "_was_dropped", lambda _: fake_socket.is_dropped)
    return fake_socket


def test_posts_reuse_connection(wire):
    wire.replies = [CREATED_RESPONSE, CREATED_RESPONSE]
    post = HttpTransport()
    for _ in range(2):
        assert post(URL, '{"name":"Süd"}', {"X-Test": "1"}, 15) == HttpResponse(
            201, "/Things(7)", "é"
        )
    assert wire.timeouts == [15]
    assert wire.sent.startswith(b"POST /v1/Things HTTP/1.1\r\nHost: store.test\r\n")
    assert wire.sent.endswith(
        'Content-Length: 15\r\nX-Test: 1\r\n\r\n{"name":"Süd"}'.encode()
    )


@pytest.mark.parametrize("status", [302, 303])
def test_cross_host_redirect_is_not_treated_as_delivered(wire, status):
    template = "HTTP/1.1 {} Found\r\nLocation: {}\r\nContent-Length: 0\r\n\r\n"
    wire.replies = [
        template.format(status, url).encode()
        for url in ("/Things(7)", "http://login.test")
    ]
    assert HttpTransport()(URL, "{}", {}, 15) == HttpResponse(status, "/Things(7)")
    with pytest.raises(ConnectionError, match="not followed"):
        HttpTransport()(URL, "{}", {}, 15)


def test_posts_respect_proxy_environment_variables(wire, monkeypatch):
    # These proxy credentials are dummy values.
    monkeypatch.setenv("http_proxy", "http://me:p%40ss@proxy.test:3128")
    monkeypatch.setenv("no_proxy", "near.test")
    wire.replies = [CREATED_RESPONSE, CREATED_RESPONSE]
    HttpTransport()(URL, "{}", {}, 15)
    assert wire.address == ("proxy.test", 3128)
    assert wire.sent.startswith(f"POST {URL} HTTP/1.1\r\nHost: store.test\r\n".encode())
    assert b"Proxy-Authorization: Basic bWU6cEBzcw==" in wire.sent
    HttpTransport()("http://near.test/v1/Things", "{}", {}, 15)
    assert wire.address == ("near.test", 80)


def test_https_post_tunnels_without_leaking_headers_to_proxy(wire, monkeypatch):
    monkeypatch.setenv("https_proxy", "proxy.test:3128")
    monkeypatch.setenv("no_proxy", "")
    wire.replies = [b"HTTP/1.1 403 Forbidden\r\n\r\n"]
    with pytest.raises(ConnectionError, match="Tunnel"):
        HttpTransport()("https://store.test/v1/Things", "{}", {"X-Test": "1"}, 15)
    assert (
        wire.sent.startswith(b"CONNECT store.test:443 ") and b"X-Test" not in wire.sent
    )


def test_reconnects_after_server_closes_connection(wire):
    wire.replies, wire.is_dropped = [CREATED_RESPONSE, CREATED_RESPONSE], True
    post = HttpTransport()
    assert [post(URL, "{}", {}, 15).status_code for _ in range(2)] == [201, 201]
    assert len(wire.timeouts) == 2


def test_invalid_response_raises_connection_error_and_next_post_succeeds(wire):
    wire.replies = [b"", CREATED_RESPONSE]
    post = HttpTransport()
    with pytest.raises(ConnectionError):
        post(URL, "{}", {}, 15)
    assert post(URL, "{}", {}, 15).status_code == 201


def make_redirect_response(location):
    return f"HTTP/1.1 307 Moved\r\nLocation: {location}\r\nContent-Length: 0\r\n\r\n".encode()


def test_follows_same_host_redirect(wire):
    wire.replies = [make_redirect_response("/v2/Things"), CREATED_RESPONSE]
    assert HttpTransport()(URL, "{}", {}, 15).status_code == 201
    assert b"POST /v2/Things" in wire.sent


@pytest.mark.parametrize("location, posts", [("http://other.test/", 1), (URL, 6)])
def test_cross_host_redirect_or_redirect_loop_raises(wire, location, posts):
    wire.replies = [make_redirect_response(location)] * 10
    with pytest.raises(ConnectionError, match="not followed"):
        HttpTransport()(URL, "{}", {}, 15)
    assert wire.sent.count(b"POST ") == wire.sent.count(b"Host: store.test") == posts


def test_parses_retry_after_and_tolerates_invalid_encoding(wire):
    wire.replies = [
        b"HTTP/1.1 429 Slow\r\nRetry-After: 3\r\nContent-Type: text/plain; charset=none\r\n\r\n\xff"
    ]
    assert HttpTransport()(URL, "{}", {}, 15) == HttpResponse(429, None, "�", 3.0)


def test_only_dry_run_url_selects_fake_server():
    assert isinstance(
        rehearsal.select_transport(Settings(base_url="http://store.test")),
        HttpTransport,
    )
    assert isinstance(
        rehearsal.select_transport(rehearsal.DRY_RUN_SETTINGS), rehearsal.FaultyServer
    )


def test_misconfigured_url_raises_instead_of_being_logged_as_outage():
    requests = pa.record_batch(
        {"_url": ["store.test/Things"], "_body": ["{}"], "_request_key": ["1"]}
    )
    with pytest.raises(ValueError, match="http://"):
        list(
            RequestSender(Settings(), HttpTransport(), 1).post_partition(
                iter([requests])
            )
        )


def simulate_rate_limited_posts(config, num_connections, num_requests, respond):
    """Return (time, status) per POST on a connection. ``respond`` gets the time and prior posts."""
    clock, posts = FakeClock(), []
    limiter = AdaptiveRateLimiter(config, num_connections, clock.read, clock.sleep)
    for _ in range(num_requests):
        while not limiter.server_is_down:
            limiter.wait()
            status, retry_after_s = respond(clock.now, posts)
            posts.append((clock.now, status))
            if not limiter.should_repeat(status, retry_after_s):
                break
    return posts


def test_rate_limit_is_split_evenly_across_connections():
    posts = simulate_rate_limited_posts(
        RateLimitConfig(40), 4, 101, lambda now, posts: (201, None)
    )
    assert [time for time, _ in posts] == pytest.approx([i / 10 for i in range(101)])


def test_rate_adapts_to_server_limit_below_configured_rate():
    def throttle_at_20_per_second(now, posts):
        accepted = sum(
            status == 201 and time > now - 1 for time, status in posts[-100:]
        )
        return (201 if accepted < 20 else 429), None

    posts = simulate_rate_limited_posts(
        RateLimitConfig(100), 1, 2_000, throttle_at_20_per_second
    )
    assert sum(status == 201 for _, status in posts) == 2_000
    assert len(posts) < 2_500
    assert posts[-1][0] < 150


def test_retries_with_exponential_backoff_during_outage():
    posts = simulate_rate_limited_posts(
        RateLimitConfig(1000, longest_pause_s=8),
        1,
        1,
        lambda now, _: (None if now < 30 else 201, None),
    )
    assert posts == [
        (0, None),
        (1, None),
        (3, None),
        (7, None),
        (15, None),
        (23, None),
        (31, 201),
    ]


def test_respects_retry_after():
    posts = simulate_rate_limited_posts(
        RateLimitConfig(1000),
        1,
        1,
        lambda now, posts: (201, None) if posts else (503, 120.0),
    )
    assert posts == [(0, 503), (120, 201)]


def test_circuit_breaker_trips_on_outage_but_not_on_request_errors():
    config = RateLimitConfig(1000, attempts=2, give_ups=3)
    assert (
        len(simulate_rate_limited_posts(config, 1, 100, lambda now, posts: (502, None)))
        == 6
    )
    assert (
        len(simulate_rate_limited_posts(config, 1, 100, lambda now, posts: (500, None)))
        == 100
    )
