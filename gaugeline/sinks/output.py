"""Access to the tables in a job's output folder."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gaugeline.sinks.tables import ChangeLog, AppendLog, SnapshotTable, MergeOnReadTable
from gaugeline.workspace import new_scratch_path


@dataclass(frozen=True)
class JobOutput:
    """A job's output tables. Rerunning the job with the same folder resumes where it stopped."""

    spark: SparkSession
    folder: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None) -> JobOutput:
        """Return the output at ``folder``, defaulting to a new scratch path on shared storage."""
        return cls(spark, folder or new_scratch_path(spark, "output"))

    def log(
        self, name: str, by: str | None = None, file_format: str = "parquet"
    ) -> AppendLog:
        """Return an append-only table, optionally partitioned by day or hour."""
        return AppendLog(self.spark, f"{self.folder}/{name}", by, file_format)

    def changes(
        self,
        name: str,
        key: Sequence[str],
        by: str | None = None,
        file_format: str = "parquet",
    ) -> ChangeLog:
        """Return a change log that resolves to the latest row for each key."""
        return ChangeLog(self.log(name, by, file_format), key)

    def store(self, name: str, key: Sequence[str]) -> MergeOnReadTable:
        """Return a day-partitioned table for large datasets, with atomic merges by key."""
        return MergeOnReadTable(self.spark, f"{self.folder}/{name}", key)

    def snapshot(self, name: str) -> SnapshotTable:
        """Return a table that is fully overwritten on each write."""
        return SnapshotTable(self.spark, f"{self.folder}/{name}")

    def documents(self, name: str) -> SnapshotTable:
        """Return a snapshot table stored as JSON Lines, one document per line."""
        return SnapshotTable(self.spark, f"{self.folder}/{name}", file_format="json")

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a snapshot and return a DataFrame that reads it back."""
        return self.snapshot(name).replace(df)
