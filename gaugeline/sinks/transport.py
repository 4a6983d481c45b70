"""HTTP transport for requests to the observation server."""

from __future__ import annotations

import base64
import http.client
import selectors
from collections.abc import Callable, Mapping
from typing import NamedTuple
from urllib.parse import SplitResult, unquote, urljoin, urlsplit
from urllib.request import getproxies, proxy_bypass


class HttpResponse(NamedTuple):
    """A server response. ``retry_after_s`` is its ``Retry-After`` delay in seconds, if any."""

    status_code: int
    location: str | None = None
    text: str = ""
    retry_after_s: float | None = None


# Called as post(url, body, headers, timeout). Raises OSError if no response is received. Each task
# gets its own pickled copy and calls its close(), if it has one, when it is done.
Transport = Callable[[str, str, Mapping[str, str], float], HttpResponse]

_MOVED_STATUSES = (301, 307, 308)
_SEE_OTHER_STATUSES = (302, 303)
_MAX_REDIRECTS = 5


class _HostConnection(NamedTuple):
    """A connection, with the path prefix and headers its requests need when using a proxy."""

    connection: http.client.HTTPConnection
    path_prefix: str = ""
    headers: Mapping[str, str] = {}


class HttpTransport:
    """Sends POST requests over one keep-alive connection per host.

    A 301, 307 or 308 means nothing was stored. It is followed if it stays on the same host and
    keeps the scheme or upgrades to HTTPS. Otherwise the request fails, to avoid leaking the bearer
    token. A 302 or 303 may point to the created resource and is returned as the response, but it
    also fails if it points to another host, such as a login page. The executor's ``http_proxy``,
    ``https_proxy`` and ``no_proxy`` environment variables apply.
    """

    def __init__(self) -> None:
        self._routes: dict[tuple[str, str], _HostConnection] = {}

    def __call__(
        self, url: str, body: str, headers: Mapping[str, str], timeout: float
    ) -> HttpResponse:
        for _ in range(_MAX_REDIRECTS + 1):
            response = self._post(url, body, headers, timeout)
            if response.status_code not in _MOVED_STATUSES + _SEE_OTHER_STATUSES:
                return response
            source = urlsplit(url)
            target = urlsplit(urljoin(url, response.location))
            if target.netloc != source.netloc or target.scheme not in (
                source.scheme,
                "https",
            ):
                break
            if response.status_code in _SEE_OTHER_STATUSES:
                return response
            url = target.geturl()
        raise ConnectionError(
            f"Redirect {response.status_code} to {response.location} not followed"
        )

    def close(self) -> None:
        """Close all connections; the next request opens a new one."""
        while self._routes:
            self._routes.popitem()[1].connection.close()

    def _post(
        self, url: str, body: str, headers: Mapping[str, str], timeout: float
    ) -> HttpResponse:
        target = urlsplit(url)
        connection, prefix, proxy_headers = self._route(
            target.scheme, target.netloc, timeout
        )
        path = f"{target.path}?{target.query}" if target.query else target.path
        try:
            connection.request(
                "POST", prefix + path, body.encode(), {**headers, **proxy_headers}
            )
            response = connection.getresponse()
            content = response.read()
        except (OSError, http.client.HTTPException) as error:
            connection.close()
            raise ConnectionError(f"{type(error).__name__}: {error}") from error
        retry_after = response.getheader("Retry-After", "").strip()
        return HttpResponse(
            response.status,
            response.getheader("Location"),
            _decode(content, response.headers.get_content_charset("utf-8")),
            float(retry_after) if retry_after.isdecimal() else None,
        )

    def _route(self, scheme: str, host: str, timeout: float) -> _HostConnection:
        if (scheme, host) not in self._routes:
            self._routes[scheme, host] = _create_connection(scheme, host, timeout)
        route = self._routes[scheme, host]
        if route.connection.sock is not None and _was_dropped(route.connection.sock):
            route.connection.close()
        return route


def _create_connection(scheme: str, host: str, timeout: float) -> _HostConnection:
    connection_classes = {
        "http": http.client.HTTPConnection,
        "https": http.client.HTTPSConnection,
    }
    if scheme not in connection_classes:
        raise ValueError("The base URL must start with http:// or https://")
    proxy_url = getproxies().get(scheme)
    if not proxy_url or proxy_bypass(host):
        return _HostConnection(connection_classes[scheme](host, timeout=timeout))
    proxy = urlsplit(proxy_url if "://" in proxy_url else f"http://{proxy_url}")
    if proxy.scheme != "http":
        raise ValueError("The address of a proxy must start with http://")
    connection = connection_classes[scheme](
        proxy.hostname, proxy.port or http.client.HTTP_PORT, timeout=timeout
    )
    if scheme == "http":
        return _HostConnection(
            connection, f"http://{host}", _build_proxy_headers(proxy)
        )
    connection.set_tunnel(host, headers=_build_proxy_headers(proxy))
    return _HostConnection(connection)


def _build_proxy_headers(proxy: SplitResult) -> dict[str, str]:
    if proxy.username is None:
        return {}
    credentials = unquote(f"{proxy.username}:{proxy.password or ''}")
    return {
        "Proxy-Authorization": f"Basic {base64.b64encode(credentials.encode()).decode()}"
    }


def _was_dropped(sock) -> bool:
    """Return whether the server closed the connection. Only then is an idle socket readable."""
    with selectors.DefaultSelector() as selector:
        selector.register(sock, selectors.EVENT_READ)
        return bool(selector.select(0))


def _decode(content: bytes, charset: str) -> str:
    try:
        return content.decode(charset, errors="replace")
    except LookupError:
        return content.decode(errors="replace")
