"""Validate raw bridge requests against the reading schema.

Each request is parsed and validated within a single row. Rejecting a whole batch for one invalid
reading therefore needs no shuffle, and the same code works for batch and streaming DataFrames.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    flatten,
    forall,
    inline,
    is_variant_null,
    lit,
    posexplode,
    size,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    zip_with,
)

from gaugeline.functions.evaluation import evaluate_once
from gaugeline.functions.json_values import (
    is_object,
    is_string,
    json_type,
    to_number,
    to_text,
    to_time,
)
from gaugeline.functions.payloads import SENSOR_FIELDS, build_struct
from gaugeline.functions.readings import is_finite, quality_or_default, thing_name

# The fields of a reading and the JSON types that each accepts.
FIELD_TYPES = {
    "sensor_id": ["string"],
    "sensor_name": ["string"],
    "observed_property": ["string"],
    "unit": ["string"],
    "value": ["number", "boolean", "string"],
    "timestamp": ["number", "string"],
    "quality": ["string"],
    "thing_name": ["string"],
}
OPTIONAL_FIELDS = ["quality", "thing_name"]

# Sentinel position for errors that apply to the whole request.
ENVELOPE_LEVEL_POS = -1

_READING_COLUMNS = [
    *SENSOR_FIELDS,
    "value",
    "event_time",
    "utc_offset",
    *OPTIONAL_FIELDS,
]
_SOURCE_COLUMNS = ["batch_id", "pos", "bridge_id", "received_at"]


def read_readings(envelopes: DataFrame) -> DataFrame:
    """Explode well-formed requests into one unvalidated ``reading`` variant per element."""
    elements = posexplode(_parse_elements("variant")).alias("pos", "reading")
    return envelopes.select("*", elements).select(*_SOURCE_COLUMNS, "reading")


def check_envelopes(envelopes: DataFrame) -> DataFrame:
    """Add the parsed ``readings`` and a ``valid`` flag to each request.

    ``readings`` is null unless the body is a JSON object with an array of that name. Each element
    holds a reading's typed fields and its errors in ``faults``. Only invalid requests keep their
    ``body``. The functions below consume the result; stage it if more than one of them is used.
    """
    is_valid = coalesce(forall("readings", is_sound), lit(False))
    return (
        envelopes.withColumn("readings", evaluate_once(_validated_elements()))
        .withColumn("valid", is_valid)
        .withColumn("body", when(~col("valid"), col("body")))
    )


def is_sound(element: Column) -> Column:
    """Return whether an element of a checked request has no validation errors."""
    return size(element["faults"]) == 0


def validate_readings(checked_df: DataFrame) -> DataFrame:
    """Return the ``valid`` flag and ``faults`` for each element of the well-formed requests."""
    elements = checked_df.select("*", posexplode("readings").alias("pos", "reading"))
    return elements.select(
        *_SOURCE_COLUMNS,
        is_sound(col("reading")).alias("valid"),
        col("valid").alias("batch_valid"),
        "reading.faults",
    )


def reject_invalid_batches(checked_df: DataFrame) -> DataFrame:
    """Keep valid requests, including empty ones. One invalid reading rejects its whole batch."""
    return checked_df.filter("valid").drop("body")


def apply_defaults(readings: DataFrame) -> DataFrame:
    """Fill null ``quality`` and ``thing_name`` with defaults. Empty strings are preserved."""
    return readings.withColumns(
        {"quality": quality_or_default(), "thing_name": thing_name()}
    )


def valid_readings(checked_df: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Return each valid reading as a typed row; ``batch_valid`` flags fully valid batches.

    ``also`` lists additional request columns to pass through.
    """
    elements = checked_df.select("*", posexplode("readings").alias("pos", "reading"))
    fields = [col("reading")[name].alias(name) for name in _READING_COLUMNS]
    valid_df = elements.filter(is_sound(col("reading")))
    typed_df = valid_df.select(
        *_SOURCE_COLUMNS, *fields, col("valid").alias("batch_valid"), *also
    )
    return apply_defaults(typed_df)


def accepted_readings(checked_df: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Return the readings from valid requests, in the schema of the ``readings`` table."""
    return valid_readings(reject_invalid_batches(checked_df), also).drop("batch_valid")


def reading_rejects(checked_df: DataFrame) -> DataFrame:
    """Return one row per validation error: ``batch_id``, ``pos``, ``field`` and ``reason``."""
    return checked_df.filter("NOT valid").select("batch_id", inline(_all_errors()))


def rejected_envelopes(checked_df: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Return invalid requests in full with their ``faults``, so they can be fixed and replayed."""
    return checked_df.filter("NOT valid").select(
        "batch_id",
        "bridge_id",
        "received_at",
        "body",
        _all_errors().alias("faults"),
        *also,
    )


def rejected_elements(checked_df: DataFrame) -> DataFrame:
    """Return each invalid element and malformed body with its ``json`` and ``faults``."""
    rejected_df = checked_df.filter("NOT valid")
    malformed_bodies = rejected_df.filter("readings IS NULL").withColumns(
        {
            "pos": lit(ENVELOPE_LEVEL_POS),
            "json": col("body"),
            "faults": array(_envelope_error()),
        }
    )
    raw_with_errors = zip_with(
        _parse_elements("variant"),
        "readings",
        lambda raw, typed: build_struct(raw=raw, faults=typed["faults"]),
    )
    invalid_elements = (
        rejected_df.select("*", posexplode(raw_with_errors).alias("pos", "element"))
        .filter(~is_sound(col("element")))
        .withColumns({"json": to_json("element.raw"), "faults": col("element.faults")})
    )
    columns = [*_SOURCE_COLUMNS, "json", "faults"]
    return malformed_bodies.select(columns).unionByName(
        invalid_elements.select(columns)
    )


def _parse_elements(element_type: str) -> Column:
    return try_variant_get(
        try_parse_json("body"), "$.readings", f"array<{element_type}>"
    )


@cache
def _validated_elements() -> Column:
    """Build the large validation expression, cached to avoid rebuilding it every micro-batch."""
    raw_fields = ",".join(f"{name}:variant" for name in FIELD_TYPES)
    return transform(
        transform(_parse_elements(f"struct<{raw_fields}>"), _cast_element),
        _validate_element,
    )


def _cast_element(raw: Column) -> Column:
    """Cast an element's value and timestamp, using null where a cast fails."""
    return build_struct(
        raw=raw, value=to_number(raw["value"]), time=to_time(raw["timestamp"])
    )


def _validate_element(element: Column) -> Column:
    """Return the typed fields and validation errors of a cast element."""
    raw, time = element["raw"], element["time"]
    checks = {name: is_string(raw[name]) for name in SENSOR_FIELDS}
    checks |= {
        "value": is_finite(element["value"]),
        "timestamp": time["wall_clock"].isNotNull(),
    }
    checks |= {
        name: raw[name].isNull() | is_string(raw[name]) for name in OPTIONAL_FIELDS
    }
    field_errors = [
        when(checks[name], None).otherwise(_field_error(name, raw[name]))
        for name in checks
    ]
    errors = (
        when(reduce(operator.and_, checks.values()), array())
        .when(raw.isNull(), array(build_struct(field="reading", reason="not_object")))
        .otherwise(array_compact(array(*field_errors)))
    )
    return build_struct(
        **{name: to_text(raw[name]) for name in [*SENSOR_FIELDS, *OPTIONAL_FIELDS]},
        value=element["value"],
        event_time=time["wall_clock"],
        utc_offset=time["utc_offset"],
        faults=errors,
    )


def _field_error(name: str, value: Column) -> Column:
    """Build the error struct for an invalid field."""
    value_type = json_type(value)
    reason = (
        when(value.isNull(), "missing")
        .when(value_type == "null", "null")
        .when(value_type.isin(FIELD_TYPES[name]), "bad_value")
        .otherwise("wrong_type")
    )
    return build_struct(field=name, reason=reason)


def _envelope_error() -> Column:
    """Build the error struct for a malformed request body."""
    parsed_body = try_parse_json("body")
    readings_field = try_variant_get(parsed_body, "$.readings", "variant")
    return (
        when(parsed_body.isNull(), build_struct(field="body", reason="not_json"))
        .when(~is_object(parsed_body), build_struct(field="body", reason="not_object"))
        .when(readings_field.isNull(), build_struct(field="readings", reason="missing"))
        .when(
            is_variant_null(readings_field),
            build_struct(field="readings", reason="null"),
        )
        .otherwise(build_struct(field="readings", reason="wrong_type"))
    )


def _all_errors() -> Column:
    def with_position(error: Column, pos: Column) -> Column:
        return build_struct(pos=pos, field=error["field"], reason=error["reason"])

    element_errors = transform(
        "readings",
        lambda element, pos: transform(
            element["faults"], lambda error: with_position(error, pos)
        ),
    )
    envelope_error = with_position(_envelope_error(), lit(ENVELOPE_LEVEL_POS))
    return coalesce(flatten(element_errors), array(envelope_error))
