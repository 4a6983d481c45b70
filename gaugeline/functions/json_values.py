"""Strict parsers for JSON values stored as variants.

Spark's casts are too lenient for request validation: they accept ``12d`` and ``0x1p4`` as numbers
and ``2026-04`` as a timestamp. Strings are therefore validated against a regex before casting.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    floor,
    from_json,
    length,
    lit,
    map_filter,
    regexp_extract,
    replace,
    schema_of_variant,
    str_to_map,
    struct,
    substr,
    substring,
    try_element_at,
    try_parse_json,
    try_variant_get,
    upper,
    when,
)

from gaugeline.functions.evaluation import let
from gaugeline.functions.times import MICROS_PER_SECOND, from_epoch_micros, to_micros

# Maps the first two letters of a value's inferred Spark SQL type to its JSON type.
_JSON_TYPES = {
    "ST": "string",
    "BI": "number",
    "DE": "number",
    "DO": "number",
    "BO": "boolean",
    "VO": "null",
    "AR": "array",
    "OB": "object",
}

# Numeric strings may have surrounding whitespace and use underscores as digit separators.
_DIGITS_PATTERN = r"\d++(?:_\d++)*+"
_DECIMAL_PATTERN = rf"\A\s*+[+-]?(?:{_DIGITS_PATTERN}(?:\.(?:{_DIGITS_PATTERN})?)?|\.{_DIGITS_PATTERN})(?:[eE][+-]?{_DIGITS_PATTERN})?\s*+\z"

# Group 1 captures the local date and time; the remainder is the UTC offset.
_ISO_TIME_PATTERN = (
    r"\A((?!0000)\d{4}-\d\d-\d\d(?:\z|[Tt ]\d\d:\d\d(?::\d\d(?:[.,]\d+)?)?))"
    r"(?:[Zz]|[+-](?:[01]\d|2[0-3]):?[0-5]\d)?\z"
)
_UTC_OFFSETS = ["Z", "z", "+00:00", "-00:00", "+0000", "-0000"]
_UNIX_TIME_PATTERN = r"\A[+-]?\d++(?:\.\d++)?\z"

# Unix timestamps with a larger absolute value are interpreted as milliseconds, not seconds.
_MAX_UNIX_SECONDS = 20_000_000_000
_MIN_EPOCH_MICROS = to_micros(datetime.min - datetime(1970, 1, 1))
_MAX_EPOCH_MICROS = to_micros(datetime.max - datetime(1970, 1, 1))


def json_type(value: Column) -> Column:
    """Return ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``; null if absent."""
    type_map = str_to_map(
        lit(",".join(f"{prefix}:{name}" for prefix, name in _JSON_TYPES.items()))
    )
    return try_element_at(type_map, substring(schema_of_variant(value), 1, 2))


def is_string(value: Column) -> Column:
    """Check whether a variant is a JSON string."""
    return schema_of_variant(value) == "STRING"


def is_object(value: Column) -> Column:
    """Check whether a variant is a JSON object, without inspecting its fields."""
    return value.try_cast("struct<member:variant>").isNotNull()


def looks_like_json_object(text: Column) -> Column:
    """Check whether a string could be a JSON object. This pre-filter avoids slow failed parses."""
    return text.rlike(r"\A\s*\{")


def object_members(text: Column) -> Column:
    """Parse a JSON object's non-null fields into a string map. Return null for any other input.

    The variant parser validates the object. ``from_json`` extracts the values because it
    preserves arbitrarily large integers without losing precision.
    """
    is_valid = looks_like_json_object(text) & try_parse_json(text).isNotNull()
    fields = when(is_valid, from_json(text, "map<string,string>"))
    return map_filter(fields, lambda _, value: value.isNotNull())


def to_text(value: Column) -> Column:
    """Convert a variant to a string. JSON strings are returned as is, and nulls stay null."""
    return try_variant_get(value, "$", "string")


def to_number(value: Column) -> Column:
    """Convert a JSON number, boolean or decimal string to a double. Return null otherwise."""
    text = to_text(value)
    parsed = when(
        text.rlike(_DECIMAL_PATTERN), replace(text, lit("_")).try_cast("double")
    )
    return when(is_string(value), parsed).otherwise(
        try_variant_get(value, "$", "double")
    )


def to_time(value: Column) -> Column:
    """Parse an ISO 8601 string or Unix timestamp into a ``wall_clock``, ``utc_offset`` struct.

    ``wall_clock`` is truncated to microseconds and is null for invalid timestamps. ``utc_offset``
    is ``Z``, ``+HH:MM`` or ``-HH:MM``, and is null if the input has no offset.
    """

    def parse_string(text: Column) -> Column:
        iso_time = let(
            regexp_extract(text, _ISO_TIME_PATTERN, 1),
            lambda local_text: _parse_iso_time(text, local_text),
        )
        return when(text.rlike(_UNIX_TIME_PATTERN), _parse_unix_time(text)).otherwise(
            iso_time
        )

    string_case = when(is_string(value), let(to_text(value), parse_string))
    return string_case.when(json_type(value) == "number", _parse_unix_time(value))


def _parse_iso_time(text: Column, local_text: Column) -> Column:
    wall_clock = replace(upper(local_text), lit(","), lit(".")).try_cast(
        "timestamp_ntz"
    )
    offset = substr(text, length(local_text) + 1)
    normalised_offset = concat_ws(":", offset.substr(1, 3), offset.substr(-2, 2))
    return _build_time_struct(
        wall_clock,
        when(offset.isin(_UTC_OFFSETS), "Z").when(offset != "", normalised_offset),
    )


def _parse_unix_time(value: Column) -> Column:
    number = value.try_cast("decimal(30,15)")
    is_millis = F.abs(number) > _MAX_UNIX_SECONDS
    scaled = when(is_millis, number * 1000).otherwise(number * MICROS_PER_SECOND)
    micros = floor(scaled).try_cast("long")
    is_in_range = micros.between(_MIN_EPOCH_MICROS, _MAX_EPOCH_MICROS)
    return _build_time_struct(when(is_in_range, from_epoch_micros(micros)), lit("Z"))


def _build_time_struct(wall_clock: Column, utc_offset: Column) -> Column:
    return struct(wall_clock.alias("wall_clock"), utc_offset.alias("utc_offset"))
