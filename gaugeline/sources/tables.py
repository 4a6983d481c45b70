"""Locate and read input tables by name from one or more folders."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from gaugeline.files import FolderStorage
from gaugeline.sinks.tables import AppendLog, SnapshotTable
from gaugeline.sources import schemas
from gaugeline.sources.datastream_map import read_datastream_map
from gaugeline.sources.request_files import read_request_files

FILES_PER_TRIGGER_SETTING = "spark.gaugeline.filesPerTrigger"

_FILE_FORMATS = {
    "parquet": {},
    "orc": {},
    "json": {"mode": "FAILFAST"},
    "csv": {
        "mode": "FAILFAST",
        "header": True,
        "enforceSchema": False,
        "multiLine": True,
        "escape": '"',
    },
}
_LOG_FORMAT = "log"
_JOB_OUTPUT_FORMATS = {_LOG_FORMAT: AppendLog, "snapshot": SnapshotTable}
_SPOOL_FORMAT = "spool"
_MAP_FORMAT = "map"
_SPECIAL_FORMATS = {"envelopes": [_SPOOL_FORMAT], "registry": [_MAP_FORMAT]}

# These tables hold current state, so a later folder overrides earlier ones. Others are unioned.
_OVERWRITTEN_TABLES = {"registry", "installations", "unit_rules"}


def repartition_envelopes(df: DataFrame) -> DataFrame:
    """Repartition to parse bodies on every core, unless there are already enough partitions.

    Request bodies compress so well that a few file splits can hold a large amount of JSON.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= num_cores
        else df.repartition(num_cores, "batch_id")
    )


def create_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader, rate-limited by ``spark.gaugeline.filesPerTrigger`` if it is set."""
    max_files = spark.conf.get(FILES_PER_TRIGGER_SETTING, None)
    return (
        spark.readStream.option("maxFilesPerTrigger", max_files)
        if max_files
        else spark.readStream
    )


@dataclass(frozen=True)
class Tables:
    """Reader for the input tables in ``folder``, which may be a comma-separated list of folders.

    A table is a file or directory ``<table>.parquet``, ``.orc``, ``.json`` or ``.csv``, or a
    ``<table>`` directory written by a job. ``envelopes.spool`` is a directory with one file per
    request, and ``registry.map`` is a JSON object mapping sensor ids to datastream ids.
    """

    spark: SparkSession
    folder: str

    def read(self, table: str) -> DataFrame:
        """Read the current contents of a table."""
        locations = self._places(table)
        active_locations = locations[-1:] if table in _OVERWRITTEN_TABLES else locations
        return reduce(
            DataFrame.unionByName,
            [self._read(table, *location) for location in active_locations],
        )

    def stream(self, table: str, eager: bool = False) -> DataFrame:
        """Stream a table's files, oldest first, with the rate limit of ``create_stream_reader``.

        An ``eager`` stream reads all new files, so it never lags behind a stream that depends on it.
        """
        streams = [
            self._stream(table, *location, eager) for location in self._places(table)
        ]
        return reduce(DataFrame.unionByName, streams)

    @property
    def envelopes(self) -> DataFrame:
        return repartition_envelopes(self.read("envelopes"))

    @property
    def readings(self) -> DataFrame:
        return self.read("readings")

    @property
    def registry(self) -> DataFrame:
        return self.read("registry")

    @property
    def connector_settings(self) -> DataFrame:
        return self.read("connector_settings")

    @property
    def entity_responses(self) -> DataFrame:
        return self.read("entity_responses")

    @property
    def observation_responses(self) -> DataFrame:
        return self.read("observation_responses")

    @property
    def installations(self) -> DataFrame:
        return self.read("installations")

    @property
    def unit_rules(self) -> DataFrame:
        return self.read("unit_rules")

    @property
    def field_checks(self) -> DataFrame:
        return self.read("field_checks")

    def _places(self, table: str) -> list[tuple[str, str]]:
        """Return a ``(folder, format)`` pair for each location of the table."""
        formats = [*_SPECIAL_FORMATS.get(table, []), *_FILE_FORMATS]
        locations = []
        for folder in str(self.folder).split(","):
            storage = FolderStorage(self.spark, folder)
            if not storage.exists("."):
                raise FileNotFoundError(f"There is no folder {folder}")
            names = storage.names()
            locations += [
                (folder, fmt)
                for fmt in formats
                if _get_storage_name(table, fmt) in names
            ]
            if table in names and (fmt := self._output_form(f"{folder}/{table}")):
                locations.append((folder, fmt))
        if not locations:
            raise FileNotFoundError(f"There is no table {table} in {self.folder}")
        return locations

    def _output_form(self, path: str) -> str | None:
        formats = (
            fmt
            for fmt, table_cls in _JOB_OUTPUT_FORMATS.items()
            if table_cls(self.spark, path).exists()
        )
        return next(formats, None)

    def _read(self, table: str, folder: str, fmt: str) -> DataFrame:
        path = f"{folder}/{_get_storage_name(table, fmt)}"
        if fmt in _JOB_OUTPUT_FORMATS:
            return (
                _JOB_OUTPUT_FORMATS[fmt](self.spark, path)
                .read()
                .select(schemas.columns(table))
            )
        if fmt == _SPOOL_FORMAT:
            return read_request_files(self.spark.read, path)
        if fmt == _MAP_FORMAT:
            return read_datastream_map(self.spark, path)
        return self.spark.read.load(
            path, fmt, schemas.SCHEMAS_BY_TABLE[table], **_FILE_FORMATS[fmt]
        )

    def _stream(self, table: str, folder: str, fmt: str, eager: bool) -> DataFrame:
        name = _get_storage_name(table, fmt)
        reader = self.spark.readStream if eager else create_stream_reader(self.spark)
        if fmt == _SPOOL_FORMAT:
            return read_request_files(reader, f"{folder}/{name}")
        if fmt == _LOG_FORMAT:
            schema = schemas.SCHEMAS_BY_TABLE[table]
            return reader.load(
                f"{folder}/{name}", "parquet", schema, recursiveFileLookup=True
            )
        if fmt not in _FILE_FORMATS:
            raise ValueError(f"{folder}/{name} cannot be read as a stream")
        if FolderStorage(self.spark, folder).is_file(name):
            # The file source treats a plain path as a directory, so use a glob to match one file.
            name = f"{{{name}}}"
        return reader.load(
            f"{folder}/{name}",
            fmt,
            schemas.SCHEMAS_BY_TABLE[table],
            **_FILE_FORMATS[fmt],
        )


def _get_storage_name(table: str, fmt: str) -> str:
    return table if fmt in _JOB_OUTPUT_FORMATS else f"{table}.{fmt}"
