"""Output tables: plain partitioned directories, written by Spark and readable by any engine.

Every write goes to a ``run=<name>`` partition, so nothing is ever overwritten or deleted. Updates
append a new version of a row, and reads return the latest. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    col,
    collect_set,
    floor,
    lit,
    split,
    to_date,
)
from pyspark.sql.types import StructType

from gaugeline.files import FolderStorage
from gaugeline.functions.times import HOUR, epoch_micros, to_micros
from gaugeline.skew.ranking import last_rows

DAY_COLUMN = "utc_day"
HOUR_COLUMN = "utc_hour"
RUN_COLUMN = "run"
REMOVED_COLUMN = "is_removed"

_SCHEMA_FILE = "_schema.json"

# By default the JSON writer drops null fields and truncates timestamps to milliseconds.
_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    },
}

# Commit each task's output as soon as the task finishes, even if other tasks fail.
_TASK_COMMIT_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


def with_day_partition(rows: DataFrame, time_col: Column | str) -> DataFrame:
    """Add the ``utc_day`` partition column: the date of the timestamp."""
    return rows.withColumn(DAY_COLUMN, to_date(time_col))


def with_hour_partition(rows: DataFrame, time_col: str) -> DataFrame:
    """Add the ``utc_hour`` partition column: the timestamp in whole hours since the Unix epoch."""
    return rows.withColumn(
        HOUR_COLUMN, floor(epoch_micros(col(time_col)) / to_micros(HOUR))
    )


def prune_to_matching_days(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """Filter ``stored`` to the days present in ``rows``, pruning all other partitions."""
    days = rows.agg(collect_set(DAY_COLUMN)).scalar()
    return stored.filter(array_contains(days, col(DAY_COLUMN)))


def prune_to_matching_range(
    stored: DataFrame, rows: DataFrame, column: str
) -> DataFrame:
    """Filter ``stored`` to the min/max range of ``column`` in ``rows``.

    New rows mostly have new ids and timestamps, so this lets the scan skip older files.
    """
    # Collect the bounds as strings, because Python datetimes have a narrower range than Spark's.
    bounds = rows.agg(
        F.min(column).cast("string"), F.max(column).cast("string")
    ).first()
    lower, upper = (lit(bound).cast(rows.schema[column].dataType) for bound in bounds)
    return stored.filter(col(column).between(lower, upper))


def new_run_id() -> str:
    """Generate a run id from the current UTC time."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S_%f}"


class FileTable:
    """A file-based table with a sidecar schema file, as JSON and empty tables store no schema."""

    def __init__(
        self, spark: SparkSession, path: str, file_format: str = "parquet"
    ) -> None:
        self.spark = spark
        self.path = path
        self._format = file_format
        self._files = FolderStorage(spark, path)

    def exists(self) -> bool:
        """Return whether the table can be read."""
        return self._files.exists(_SCHEMA_FILE)

    def declare(self, schema: StructType) -> None:
        """Create an empty table if none exists. Its columns cannot change later."""
        if not self.exists():
            self._files.create(_SCHEMA_FILE, schema.json())
        elif set(schema.names) != set(self.schema().names):
            raise ValueError(
                f"{self.path} belongs to another job; choose a new output folder"
            )

    def next_run(self) -> int:
        """Return the next run number. Only valid for tables with numbered runs."""
        return max(self._runs(), default=-1) + 1

    def schema(self) -> StructType:
        """Return the table's schema."""
        if not self.exists():
            raise FileNotFoundError(f"No table has been written to {self.path}")
        return StructType.fromJson(json.loads(self._files.read_text(_SCHEMA_FILE)))

    def _load(
        self, schema: StructType, folders: Collection[str] | None = None
    ) -> DataFrame:
        paths = (
            [self.path]
            if folders is None
            else [f"{self.path}/{name}" for name in folders]
        )
        options = {"basePath": self.path, **_FORMAT_OPTIONS[self._format]}
        return self.spark.read.load(paths, self._format, schema, **options)

    def _save(self, rows: DataFrame, partition_cols: Sequence[str] = ()) -> None:
        options = {**_FORMAT_OPTIONS[self._format], **_TASK_COMMIT_OPTIONS}
        rows.write.partitionBy(list(partition_cols)).save(
            self.path, self._format, "append", **options
        )

    def _save_whole(
        self, rows: DataFrame, run: int, partition_cols: Sequence[str] = ()
    ) -> None:
        """Write a run to a hidden staging directory, then commit it with a rename."""
        staging_dir = f"_unfinished-{uuid.uuid4().hex}"
        staging_table = FileTable(
            self.spark, f"{self.path}/{staging_dir}", self._format
        )
        staging_table.declare(rows.schema)
        staging_table._save(rows, partition_cols)
        self._files.rename(staging_dir, f"{RUN_COLUMN}={run}")

    def _values(self, column: str) -> list[str]:
        """List the values of the top-level partition column."""
        split_names = (name.partition("=") for name in self._files.names())
        return [value for name, _, value in split_names if name == column]

    def _runs(self) -> list[int]:
        return sorted(map(int, self._values(RUN_COLUMN)))


class AppendLog(FileTable):
    """An append-only table. ``by`` names an optional partition column, such as the day.

    A failed write keeps the output of its completed tasks. On a rerun, jobs deduplicate by key to
    append only the missing rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        by: str | None = None,
        file_format: str = "parquet",
    ) -> None:
        super().__init__(spark, path, file_format)
        self._by = by

    def append(self, rows: DataFrame, run: str | int | None = None) -> None:
        """Append the rows to the given run, or to a new run by default."""
        self.declare(rows.schema)
        rows_with_run = rows.withColumn(
            RUN_COLUMN, lit(new_run_id() if run is None else run)
        )
        self._save(rows_with_run, [self._by, RUN_COLUMN] if self._by else [RUN_COLUMN])

    def append_new(self, rows: DataFrame, key: Sequence[str]) -> None:
        """Append the rows whose key is not in the table yet, making reruns idempotent."""
        self.append(self.unseen(rows, key))

    def complete_run(self, rows: DataFrame, key: Sequence[str], run: str | int) -> None:
        """Append the rows missing from the run, making micro-batch replays idempotent."""
        self.append(self.missing_from_run(rows, key, run), run)

    def unseen(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows with new keys. The first key column should increase over time."""
        if not self.exists():
            return rows
        return rows.join(
            prune_to_matching_range(self.read(), rows, key[0]), list(key), "anti"
        )

    def missing_from_run(
        self, rows: DataFrame, key: Sequence[str], run: str | int
    ) -> DataFrame:
        """Return the rows whose key is not in the given run."""
        if not self._run_folders(run):
            return rows
        return rows.join(self.read_run(run), list(key), "anti").select(rows.columns)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read all rows, or only those with the given values of the ``by`` partition column."""
        return self.read_with_runs(partitions).drop(RUN_COLUMN)

    def read_with_runs(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Like ``read``, but include the ``run`` that wrote each row."""
        if partitions is None:
            return self._scan(None)
        existing = set(partitions).intersection(self.periods())
        return self._scan([f"{self._by}={partition}" for partition in sorted(existing)])

    def read_run(self, run: str | int) -> DataFrame:
        """Read the rows written by one run."""
        return self._scan(self._run_folders(run)).drop(RUN_COLUMN)

    def periods(self, of: DataFrame | None = None) -> list[str]:
        """List the existing ``by`` partition values, optionally only those present in ``of``."""
        if self._by is None:
            raise ValueError(f"Name the column by which {self.path} is filed")
        existing = self._values(self._by)
        if of is None or not existing:
            return existing
        requested = collect_set(self._by).cast("array<string>")
        return of.agg(
            array_intersect(requested, split(lit(",".join(existing)), ","))
        ).first()[0]

    def _run_folders(self, run: str | int) -> list[str]:
        run_dir = f"{RUN_COLUMN}={run}"
        return self._files.matches(f"{self._by}=*/{run_dir}" if self._by else run_dir)

    def _scan(self, folders: Collection[str] | None) -> DataFrame:
        return self._load(self.schema().add(RUN_COLUMN, "string"), folders)


class ChangeLog:
    """A log of numbered runs, where reads return the latest record for each ``key``."""

    def __init__(self, log: AppendLog, key: Sequence[str]) -> None:
        self.log = log
        self._key = list(key)

    def append(self, rows: DataFrame, *extra_dfs: DataFrame) -> DataFrame:
        """Append the rows, which must be unique by key, as the next run and return a scan of it.

        Pass ``extra_dfs`` separately: given a union, Spark would sort all of it by run.
        """
        run = self.log.next_run()
        for df in (rows, *extra_dfs):
            self.log.append(df, run)
        return self.log.read_run(run)

    def complete_run(
        self, rows: DataFrame, run: int, removed: DataFrame | None = None
    ) -> None:
        """Write a micro-batch's upserts, plus tombstones for the keys in ``removed``."""
        self.log.complete_run(_with_tombstones(rows, removed), self._key, run)

    def read(
        self, partitions: Collection[str] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the current state, or the state just prior to run ``before``."""
        run = col(RUN_COLUMN)
        rows = self.log.read_with_runs(partitions).withColumn(
            RUN_COLUMN, run.cast("long")
        )
        return _get_latest_records(
            rows if before is None else rows.filter(run < before), self._key
        )


class MergeOnReadTable(FileTable):
    """A large initial load plus later changes, partitioned by day. Every write is atomic."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]) -> None:
        super().__init__(spark, path)
        self._key = [*key, DAY_COLUMN]

    def is_loaded(self) -> bool:
        """Return whether the initial load is complete."""
        return bool(self._runs())

    def append(self, rows: DataFrame, removed: DataFrame | None = None) -> None:
        """Upsert ``rows``, which must be unique by key, and delete the keys in ``removed``."""
        changes = _with_tombstones(rows, rows.limit(0) if removed is None else removed)
        self.declare(changes.schema)
        self._save_whole(changes, self.next_run(), [DAY_COLUMN])

    def read(
        self, prefilter: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> DataFrame:
        """Read the current state. The initial load only needs an anti join on the changed keys.

        ``prefilter`` may drop rows by key and day before the load and the changes are merged.
        """
        schema = self.schema().add(RUN_COLUMN, "long")
        folders = [f"{RUN_COLUMN}={run}" for run in self._runs()]
        base = prefilter(self._load(schema, folders[:1])).drop(
            RUN_COLUMN, REMOVED_COLUMN
        )
        if len(folders) < 2:
            return base
        changes = prefilter(self._load(schema, folders[1:]))
        unchanged = base.join(changes, self._key, "anti")
        return unchanged.unionByName(_get_latest_records(changes, self._key)).select(
            base.columns
        )


class SnapshotTable(FileTable):
    """A table where every write is a full snapshot that supersedes the previous one."""

    def exists(self) -> bool:
        """Return whether any write has completed."""
        return bool(self._runs())

    def replace(self, rows: DataFrame, run: int | None = None) -> DataFrame:
        """Write the rows as a new snapshot and return a scan of it.

        Streaming jobs pass the micro-batch id as ``run``, so a replay writes nothing.
        """
        run = self.next_run() if run is None else run
        if not self._version(run).exists():
            self._save_whole(rows, run)
        return self.read(run)

    def read(self, run: int | None = None) -> DataFrame:
        """Read the snapshot of the given run, or the latest by default."""
        snapshot = self._version(self.next_run() - 1 if run is None else run)
        return snapshot._load(snapshot.schema())

    def _version(self, run: int) -> FileTable:
        return FileTable(self.spark, f"{self.path}/{RUN_COLUMN}={run}", self._format)


def _with_tombstones(rows: DataFrame, removed: DataFrame | None) -> DataFrame:
    if removed is None:
        return rows
    tombstones = removed.withColumn(REMOVED_COLUMN, lit(True))
    return rows.withColumn(REMOVED_COLUMN, lit(False)).unionByName(
        tombstones, allowMissingColumns=True
    )


def _get_latest_records(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    latest = last_rows(rows, key, [RUN_COLUMN]).drop(RUN_COLUMN)
    if REMOVED_COLUMN not in rows.columns:
        return latest
    return latest.filter(~col(REMOVED_COLUMN)).drop(REMOVED_COLUMN)
