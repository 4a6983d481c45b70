"""Fake transports for dry-running a job on real data without a server.

Each response depends only on a hash of the request. A dry run therefore hits the same failures
regardless of how requests are partitioned across tasks, so its logs can be verified exactly.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping

from gaugeline.settings import DATASTREAM, OBSERVED_PROPERTY, SENSOR, THING, Settings
from gaugeline.sinks.pacing import RateLimitConfig
from gaugeline.sinks.sender import RETRY_HEADER
from gaugeline.sinks.transport import HttpResponse, HttpTransport, Transport

# The .example domain is reserved, so this URL cannot match a real server.
DRY_RUN_SETTINGS = Settings(base_url="https://store.example/v1")

# The fake server responds immediately and recovers from outages after a few retries.
DRY_RUN_RATE_LIMIT = RateLimitConfig(posts_per_second=2_000_000, first_pause_s=0.001)

_CREATED_RESPONSE = HttpResponse(201)
_SERVER_ERROR_RESPONSE = HttpResponse(500, text="error")
_UNAVAILABLE_RESPONSE = HttpResponse(503, text="unavailable")
_OVERLOADED_RESPONSE = HttpResponse(429, text="slow down")


def is_dry_run(settings: Settings) -> bool:
    """Return whether the settings point to the dry-run server."""
    return settings.base == DRY_RUN_SETTINGS.base


def select_transport(
    settings: Settings, fake_transport: Transport | None = None
) -> Transport:
    """Return a fake transport for dry-run settings, otherwise an HTTP transport."""
    return (
        (fake_transport or FaultyServer(settings))
        if is_dry_run(settings)
        else HttpTransport()
    )


class FaultyServer:
    """Fake server that fails 1 in 16 creates of any kind.

    It also drops the connection for another 1 in 16 single-observation requests.
    """

    def __init__(self, settings: Settings = DRY_RUN_SETTINGS) -> None:
        self._settings = settings

    def __call__(
        self, url: str, body: str, headers: Mapping[str, str], timeout: float
    ) -> HttpResponse:
        if url.endswith(self._settings.observations_path):
            bucket = _observation_digest(body)[0]
            if bucket == "1":
                raise ConnectionError("connection dropped")
            return _SERVER_ERROR_RESPONSE if bucket == "0" else _CREATED_RESPONSE
        if url.endswith(self._settings.bulk_path):
            return self._create_all(*json.loads(body))
        entity_id = _md5_hex(":".join(self._identify(json.loads(body))))
        if entity_id[0] == "0":
            return _SERVER_ERROR_RESPONSE
        # Servers differ in where they return the ID of a new entity.
        if entity_id[0] in "123":
            return HttpResponse(201, location=f"{url}('{entity_id}')")
        id_field = "id" if entity_id[0] in "45" else "@iot.id"
        return HttpResponse(201, text=f'{{"{id_field}":"{entity_id}"}}')

    def _create_all(self, data_array: dict) -> HttpResponse:
        datastream_id = data_array[DATASTREAM]["@iot.id"]
        digests = [
            _md5_hex(datastream_id + time)[:8] for time, *_ in data_array["dataArray"]
        ]
        links = [
            "error" if digest[0] == "0" else f"Observations('{digest}')"
            for digest in digests
        ]
        return HttpResponse(201, text=json.dumps(links))

    def _identify(self, entity: dict) -> tuple[str, str]:
        if "unitOfMeasurement" in entity:
            return DATASTREAM, entity["properties"]["sensor_id"]
        if "metadata" in entity:
            return SENSOR, entity["metadata"].removeprefix(
                self._settings.sensor_link_prefix
            )
        if "definition" in entity:
            prefix = self._settings.property_link_prefix
            return OBSERVED_PROPERTY, entity["definition"].removeprefix(prefix)
        return THING, entity["name"]


def recovering_server(
    url: str, body: str, headers: Mapping[str, str], timeout: float
) -> HttpResponse:
    """Return 503 for half of the observations, selecting a different half on each retry."""
    digest = _observation_digest(body, headers.get(RETRY_HEADER, ""))
    return _UNAVAILABLE_RESPONSE if digest[0] in "01234567" else _CREATED_RESPONSE


def busy_server(
    url: str, body: str, headers: Mapping[str, str], timeout: float
) -> HttpResponse:
    """Return 429 once for 1 in 256 observations, and 503 three times for 1 in 4096."""
    digest = _observation_digest(body)
    retries = int(headers.get(RETRY_HEADER, 0))
    if digest.startswith("fff") and retries < 3:
        return _UNAVAILABLE_RESPONSE
    return (
        _OVERLOADED_RESPONSE
        if digest.startswith("00") and retries < 1
        else _CREATED_RESPONSE
    )


def _observation_digest(body: str, suffix: str = "") -> str:
    observation = json.loads(body)
    return _md5_hex(
        observation["parameters"]["sensor_id"] + observation["phenomenonTime"] + suffix
    )


def _md5_hex(text: str) -> str:
    return hashlib.md5(text.encode(), usedforsecurity=False).hexdigest()
