"""Connection settings and entity metadata for the observation server."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

THING = "Thing"
SENSOR = "Sensor"
OBSERVED_PROPERTY = "ObservedProperty"
DATASTREAM = "Datastream"
OBSERVATION = "Observation"
BULK = "Bulk"
PARENT_KINDS = (THING, SENSOR, OBSERVED_PROPERTY)


@dataclass(frozen=True)
class Settings:
    """Connector settings. Without a ``base_url``, requests only go to bridge-specific servers.

    ``connections`` is the number of tasks that send a step's requests, each over one connection.
    It defaults to the session's shuffle partition count. ``wave_rows`` is the approximate batch
    size per connection. For a large backlog, responses are committed to the log after each batch.

    ``auth_token`` applies only to ``base_url``. When bridges configure their own servers,
    ``server_tokens`` maps those base URLs to tokens, and a server that takes at least half of
    ``timeout_s`` on ``patience`` consecutive requests is deferred until the others are done.
    """

    base_url: str = ""
    auth_token: str = field(default="", repr=False)
    timeout_s: float = 15.0
    connections: int | None = None
    wave_rows: int = 250_000
    patience: int = 3

    things_path: str = "/Things"
    sensors_path: str = "/Sensors"
    observed_properties_path: str = "/ObservedProperties"
    datastreams_path: str = "/Datastreams"
    observations_path: str = "/Observations"
    bulk_path: str = "/CreateObservations"

    connector_name: str = "field link"
    project: str = "water network"
    thing_description: str = "Monitored asset"
    sensor_description_suffix: str = " sensor for the connector"
    sensor_link_prefix: str = "https://example.org/sensors/"
    property_link_prefix: str = "https://example.org/observed-properties/"

    server_tokens: Mapping[str, str] = field(
        default_factory=dict, repr=False, hash=False
    )

    def __post_init__(self) -> None:
        # An HTTP client would reject an invalid token and leak it in the error message.
        if not (self.auth_token.isascii() and self.auth_token.isprintable()):
            raise ValueError("auth_token must be printable ASCII")
        if not all(
            token.isascii() and token.isprintable()
            for token in self.server_tokens.values()
        ):
            raise ValueError("server_tokens must be printable ASCII")
        if self.connections is not None and self.connections < 1:
            raise ValueError("connections must be at least 1")
        if min(self.wave_rows, self.patience) < 1:
            raise ValueError("wave_rows and patience must be at least 1")

    @property
    def base(self) -> str | None:
        """The base URL without trailing slashes, or None if no server is configured."""
        return self.base_url.rstrip("/") or None

    @property
    def slow_answer_s(self) -> float:
        """The latency threshold in seconds at which a response counts toward ``patience``."""
        return self.timeout_s / 2

    def path(self, kind: str) -> str:
        """Return the path for creating entities of this kind, relative to the base URL."""
        return {
            THING: self.things_path,
            SENSOR: self.sensors_path,
            OBSERVED_PROPERTY: self.observed_properties_path,
            DATASTREAM: self.datastreams_path,
            OBSERVATION: self.observations_path,
            BULK: self.bulk_path,
        }[kind]

    def endpoint(self, kind: str) -> str | None:
        """Return the URL for creating entities of this kind, or None if no server is configured."""
        return self.base and self.base + self.path(kind)

    def tokens_by_endpoint(self) -> dict[str, str]:
        """Map each entity creation URL to its server's auth token."""
        tokens = [*self.server_tokens.items(), (self.base_url, self.auth_token)]
        return {
            base.rstrip("/") + self.path(kind): token
            for base, token in tokens
            for kind in (*PARENT_KINDS, DATASTREAM, OBSERVATION)
            if token
        }
