"""Read bridge requests that a gateway spooled to disk, one per file or one per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    regexp_extract,
    replace,
    try_validate_utf8,
    unix_micros,
    url_decode,
)
from pyspark.sql.streaming import DataStreamReader

from gaugeline.functions.times import from_epoch_micros

_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
_FILE_NAME_PATTERN = r"/(\d+)-(\d+)\.json\z"


def read_request_files(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Read files named ``<bridge_id>-<batch_id>.json`` as envelopes.

    ``received_at`` is the file's modification time. Invalid UTF-8 yields a null body, which
    validation quarantines. A JSON file with any other name fails the read, because a request
    without an id cannot be deduplicated against those already delivered.
    """
    files = (
        reader.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .load(folder, pathGlobFilter="*.json")
    )
    return files.select(
        _extract_file_name_part(2).alias("batch_id"),
        _extract_file_name_part(1).alias("bridge_id"),
        from_epoch_micros(unix_micros("modificationTime")).alias("received_at"),
        try_validate_utf8(col("content").cast("string")).alias("body"),
    )


def read_request_lines(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Read each line of ``*.jsonl`` and ``*.jsonl.gz`` files as a ``body``, null if invalid UTF-8.

    Line feed is the only line separator. Large uncompressed files are read in multiple splits,
    identified by ``split_start``. Line order is preserved within each split.
    """
    lines = reader.text(f"{folder}/*.{{jsonl,jsonl.gz}}", lineSep="\n")
    # The file name is encoded as a URI path, so "+" is literal and must not decode to a space.
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return lines.select(
        file_name.alias("file_name"),
        from_epoch_micros(unix_micros("_metadata.file_modification_time")).alias(
            "modified_at"
        ),
        col("_metadata.file_block_start").alias("split_start"),
        try_validate_utf8("value").alias("body"),
    )


def _extract_file_name_part(group_index: int) -> Column:
    error_message = concat(lit("Expected <bridge_id>-<batch_id>.json, found "), "path")
    parsed_id = regexp_extract("path", _FILE_NAME_PATTERN, group_index).try_cast("long")
    return coalesce(parsed_id, raise_error(error_message))
