"""Input table schemas. Timestamps are timezone-naive; all except ``event_time`` are in UTC."""

# Raw bridge requests; one row per batch_id.
ENVELOPES = "batch_id BIGINT, bridge_id BIGINT, received_at TIMESTAMP_NTZ, body STRING"

# Typed readings; one row per (batch_id, pos). event_time is the wall-clock time as sent.
READINGS = (
    "batch_id BIGINT, pos INT, bridge_id BIGINT, received_at TIMESTAMP_NTZ, sensor_id STRING, "
    "sensor_name STRING, observed_property STRING, unit STRING, value DOUBLE, "
    "event_time TIMESTAMP_NTZ, utc_offset STRING, quality STRING, thing_name STRING"
)

# The server's datastream for each sensor; one row per sensor_id.
REGISTRY = "sensor_id STRING, datastream_id STRING"

# Version history of each bridge's settings; one row per config_id.
CONNECTOR_SETTINGS = (
    "config_id BIGINT, bridge_id BIGINT, deployed_at TIMESTAMP_NTZ, connector_name STRING, "
    "base_url STRING, datastream_map STRING"
)

# Responses to entity creation requests. May contain duplicate rows.
ENTITY_RESPONSES = (
    "response_id BIGINT, batch_id BIGINT, pos INT, kind STRING, local_key STRING, "
    "responded_at TIMESTAMP_NTZ, status_code INT, location_header STRING, response_text STRING, "
    "transport_error STRING"
)

# Attempts to post readings. May contain duplicate rows.
OBSERVATION_RESPONSES = (
    "response_id BIGINT, batch_id BIGINT, pos INT, sensor_id STRING, sent_at TIMESTAMP_NTZ, "
    "latency_ms INT, status_code INT, response_text STRING, transport_error STRING"
)

# Where each sensor is mounted and how often it should report; one row per sensor_id.
INSTALLATIONS = (
    "sensor_id STRING, station_id BIGINT, sensor_role STRING, interval_s INT"
)

# Unit conversions and inclusive limits; one row per (observed_property, unit).
UNIT_RULES = (
    "rule_id BIGINT, observed_property STRING, unit STRING, base_unit STRING, factor DOUBLE, "
    "shift DOUBLE, min_value DOUBLE, max_value DOUBLE"
)

# A technician's comparison of a sensor with a portable instrument, both in the base unit.
FIELD_CHECKS = (
    "check_id BIGINT, sensor_id STRING, checked_at TIMESTAMP_NTZ, shown_value DOUBLE, "
    "reference_value DOUBLE"
)

SCHEMAS_BY_TABLE = {
    "envelopes": ENVELOPES,
    "readings": READINGS,
    "registry": REGISTRY,
    "connector_settings": CONNECTOR_SETTINGS,
    "entity_responses": ENTITY_RESPONSES,
    "observation_responses": OBSERVATION_RESPONSES,
    "installations": INSTALLATIONS,
    "unit_rules": UNIT_RULES,
    "field_checks": FIELD_CHECKS,
}


def columns(table: str) -> list[str]:
    """Return the column names of a table."""
    return [column.split()[0] for column in SCHEMAS_BY_TABLE[table].split(",")]
