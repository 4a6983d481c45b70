"""Arithmetic on timezone-naive (``TIMESTAMP_NTZ``) timestamps.

``date_trunc``, ``date_format``, ``unix_micros`` and ``timestampdiff`` first convert a naive
timestamp to the session time zone, which shifts values that fall in a daylight-saving gap.
The expressions in this module avoid that conversion.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    expr,
    lit,
    pmod,
    replace,
    rpad,
    timestamp_add,
    when,
)

MICROS_PER_SECOND = 1_000_000
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _one_microsecond() -> Column:
    return expr("INTERVAL '0.000001' SECOND")


def micros_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in whole microseconds."""
    return call_function("div", end - start, _one_microsecond())


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, with microsecond precision."""
    return micros_between(start, end) / MICROS_PER_SECOND


def add_micros(timestamp: Column, micros: Column) -> Column:
    """Add ``micros`` microseconds to a timestamp."""
    return timestamp + micros * _one_microsecond()


def epoch_micros(timestamp: Column) -> Column:
    """Return microseconds since the Unix epoch, interpreting the timestamp as UTC."""
    return micros_between(_epoch(), timestamp)


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a UTC timestamp."""
    return add_micros(_epoch(), micros)


def floor_time(timestamp: Column, bucket_size: timedelta) -> Column:
    """Round a timestamp down to the start of its time bucket."""
    return add_micros(
        timestamp, -pmod(epoch_micros(timestamp), lit(to_micros(bucket_size)))
    )


def start_of_day(day: Column) -> Column:
    """Return midnight at the start of the day for a date or timestamp."""
    return day.cast("date").cast("timestamp_ntz")


def to_utc_time(wall_clock: Column, utc_offset: Column) -> Column:
    """Convert local time to UTC. Any offset other than ``+HH:MM`` or ``-HH:MM`` counts as UTC."""
    offset_minutes = utc_offset.substr(2, 2).cast("int") * 60 + utc_offset.substr(
        5, 2
    ).cast("int")
    shift_minutes = when(utc_offset.startswith("-"), offset_minutes).otherwise(
        -offset_minutes
    )
    return when(
        utc_offset.rlike(r"\A[+-]\d\d:\d\d\z"),
        timestamp_add("MINUTE", shift_minutes, wall_clock),
    ).otherwise(wall_clock)


def format_iso_time(wall_clock: Column, utc_offset: Column) -> Column:
    """Format local time as ISO 8601 with zero or six fractional digits and its original offset."""
    text = replace(wall_clock.cast("string"), lit(" "), lit("T"))
    padded = when(text.contains("."), rpad(text, 26, "0")).otherwise(text)
    return concat(padded, coalesce(utc_offset, lit("")))
