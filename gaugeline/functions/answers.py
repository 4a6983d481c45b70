"""Classify and parse logged HTTP responses from the observation server."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    from_json,
    isnull,
    lit,
    nullif,
    regexp_extract,
    substring,
    when,
)

from gaugeline.functions.evaluation import evaluate_once
from gaugeline.functions.json_values import looks_like_json_object
from gaugeline.functions.payloads import ID_FIELD

# Reports truncate response bodies to this many characters; logs keep the full body.
EXCERPT_LENGTH = 500


def is_success(status_col: str = "status_code") -> Column:
    """Check whether a response was received and its status is not 4xx or 5xx."""
    return coalesce(~col(status_col).between(400, 599), lit(False))


def is_server_error(status_col: str = "status_code") -> Column:
    """Check whether the server returned a 5xx status or did not respond."""
    return col(status_col).isNull() | col(status_col).between(500, 599)


def is_transient(status_col: str = "status_code") -> Column:
    """Check whether a failure is retryable: a 5xx status, no response or rate limiting (429)."""
    return is_server_error(status_col) | (col(status_col) == 429)


def truncate_body(body_col: str = "response_text") -> Column:
    """Truncate a response body to the length shown in reports."""
    return substring(body_col, 1, EXCERPT_LENGTH)


def is_valid_id(id_col: str) -> Column:
    """Check that a server id is neither null nor empty. ``0`` is a valid id."""
    return col(id_col).isNotNull() & (col(id_col) != "")


def parse_location_id(location: Column) -> Column:
    """Extract the id in a Location header's trailing parentheses, unquoted, or null if absent."""
    raw_id = regexp_extract(location, r"\(([^)]+)\)\z", 1)
    return btrim(nullif(raw_id, lit("")), lit("'"))


def with_entity_ids(responses_df: DataFrame) -> DataFrame:
    """Add ``entity_id`` and ``id_source`` regardless of status code, unless both already exist.

    The order of precedence is the body's ``@iot.id``, its ``id``, then the Location header. An
    empty id counts as present and does not fall back to the next source.
    """
    if {"entity_id", "id_source"} <= set(responses_df.columns):
        return responses_df
    body = when(isnull("_body.malformed"), col("_body"))
    ids_by_source = {
        "iot_id": body[ID_FIELD],
        "id": body["id"],
        "location": parse_location_id(col("location_header")),
    }
    source_names = [
        when(entity_id.isNotNull(), name) for name, entity_id in ids_by_source.items()
    ]
    return (
        responses_df.withColumn(
            "_body", evaluate_once(_parse_id_fields(col("response_text")))
        )
        .withColumn("entity_id", coalesce(*ids_by_source.values()))
        .withColumn("id_source", coalesce(*source_names, lit("none")))
        .drop("_body")
    )


def _parse_id_fields(text: Column) -> Column:
    """Parse a JSON object's id fields as strings, so large integers do not lose precision."""
    schema = f"`{ID_FIELD}` STRING, id STRING, malformed STRING"
    options = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "malformed"}
    return when(looks_like_json_object(text), from_json(text, schema, options))
