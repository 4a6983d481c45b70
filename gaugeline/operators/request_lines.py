"""Assign stable ids to the lines of request files and classify them by validation result.

The high bits of an id encode the hour in the file name, so later hours sort later in input order
regardless of import time. Files from the same hour get consecutive ranges in the low bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    format_string,
    isnull,
    lit,
    lpad,
    regexp_extract,
    shiftleft,
    shiftright,
    transform,
    when,
)

from gaugeline.functions.payloads import build_struct
from gaugeline.functions.readings import phenomenon_time
from gaugeline.functions.times import HOUR, epoch_micros, to_micros
from gaugeline.skew.lookup import lookup
from gaugeline.skew.numbering import with_read_order_index
from gaugeline.skew.series import MergeableAggregate, OrderedSeries
from gaugeline.workspace import stage

FILES_SCHEMA = "file_name STRING, lines BIGINT, first_id BIGINT"
VERDICTS_SCHEMA = (
    "file_name STRING, line_no BIGINT, request_id BIGINT, verdict STRING, "
    "readings ARRAY<STRUCT<sensor_id: STRING, value: DOUBLE, timestamp: STRING>>"
)

# Allows about a trillion lines per hour and covers nine centuries of hours from 1970.
_LINE_BITS = 40
_MAX_HOUR = 2 ** (63 - _LINE_BITS) - 1
_FILE_NAME_TIME_PATTERN = r"(\d{4}-\d\d-\d\d)(?:[-_T]([01]\d|2[0-3]))?"


def add_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a 1-based ``line_no`` per file. Lines must still be in read order within each split."""
    numbered = with_read_order_index(
        lines, ["file_name"], col("split_start"), "line_no"
    )
    return numbered.withColumn("line_no", col("line_no") + 1).drop("split_start")


def allocate_request_ids(
    numbered_lines: DataFrame, imported_files: DataFrame
) -> DataFrame:
    """Return the line count (``lines``) and ``first_id`` of each file not yet imported.

    Within an hour, new files are ordered after all earlier imports and then by name. Files without
    a date in their name are assigned to hour 0, which sorts first.
    """
    parsed_hour = floor(epoch_micros(_parse_file_name_time()) / to_micros(HOUR))
    hour = when(parsed_hour.between(0, _MAX_HOUR), parsed_hour).otherwise(0)
    files = numbered_lines.groupBy("file_name").agg(count("*").alias("lines"))
    new_files = stage(
        files.join(imported_files, "file_name", "anti").withColumn("hour", hour)
    )
    running_totals = OrderedSeries.of(new_files, ["hour"], ["file_name"]).with_running(
        so_far=MergeableAggregate.sum(col("lines"))
    )

    imported_by_hour = imported_files.groupBy(
        shiftright("first_id", _LINE_BITS).alias("hour")
    )
    next_ids = imported_by_hour.agg(
        F.max(col("first_id") + col("lines")).alias("free_id")
    )
    base_id = coalesce("free_id", shiftleft("hour", _LINE_BITS))
    first_id = (base_id + col("so_far") - col("lines")).alias("first_id")
    return lookup(running_totals.rows, next_ids, ["hour"], ["file_name"]).select(
        "file_name", "lines", first_id
    )


def lines_to_envelopes(
    numbered_lines: DataFrame, files: DataFrame, bridge_id: int
) -> DataFrame:
    """Convert the lines of the given files to envelopes, keeping ``file_name`` and ``line_no``.

    ``received_at`` is the time in the file name, falling back to the file's modification time.
    """
    return lookup(numbered_lines, files, ["file_name"], ["line_no"], "inner").select(
        (col("first_id") + col("line_no") - 1).alias("batch_id"),
        lit(bridge_id).cast("long").alias("bridge_id"),
        coalesce(_parse_file_name_time(), "modified_at").alias("received_at"),
        *("body", "file_name", "line_no"),
    )


def classify_lines(validated: DataFrame) -> DataFrame:
    """Label each line ``accepted``, ``malformed`` or ``rejected`` and list accepted readings."""

    def summarize_reading(reading: Column) -> Column:
        timestamp = phenomenon_time(reading.getField)
        return build_struct(
            sensor_id=reading["sensor_id"], value=reading["value"], timestamp=timestamp
        )

    is_valid = col("valid")
    status = when(is_valid, "accepted").when(isnull("readings"), "malformed")
    return validated.select(
        "file_name",
        "line_no",
        col("batch_id").alias("request_id"),
        status.otherwise("rejected").alias("verdict"),
        when(is_valid, transform("readings", summarize_reading))
        .otherwise(array())
        .alias("readings"),
    )


def _parse_file_name_time() -> Column:
    day, hour = (
        regexp_extract("file_name", _FILE_NAME_TIME_PATTERN, group) for group in (1, 2)
    )
    return format_string("%s %s:00", day, lpad(hour, 2, "0")).try_cast("timestamp_ntz")
