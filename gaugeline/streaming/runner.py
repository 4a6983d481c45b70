"""Helpers for starting streaming queries that write micro-batches to output tables.

``every`` is the processing-time trigger interval. Without it, a query uses the ``availableNow``
trigger: it processes all available data and then stops.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from gaugeline.sinks.output import JobOutput
from gaugeline.sinks.tables import AppendLog
from gaugeline.workspace import stage, staging_scope


class MicroBatch(NamedTuple):
    """A micro-batch of a named stream. Numbers start at 0 and stay the same on replay."""

    stream: str
    number: int

    @property
    def run(self) -> str:
        """The run id for this micro-batch's writes to logs, which may be shared with other jobs."""
        return f"{self.stream}_{self.number}"


BatchHandler = Callable[[DataFrame, MicroBatch], None]

# Re-reads a table on each call, so that every micro-batch sees its current contents.
DataFrameProvider = Callable[[], DataFrame]


def for_each_batch(
    stream: DataFrame,
    out: JobOutput,
    stream_name: str,
    handler: BatchHandler,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler`` on each micro-batch.

    The checkpoint path and run ids include ``stream_name``, so streams can share an output folder.
    """

    def handle_batch(batch_df: DataFrame, batch_number: int) -> None:
        with staging_scope():
            handler(batch_df, MicroBatch(stream_name, batch_number))

    writer = stream.writeStream.foreachBatch(handle_batch).outputMode(output_mode)
    return _start_query(writer, f"{out.folder}/_checkpoint_{stream_name}", every)


def for_each_update(
    aggregates: DataFrame,
    out: JobOutput,
    stream_name: str,
    handler: BatchHandler,
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``handler`` on the aggregate rows updated by each micro-batch."""

    # Evaluating a micro-batch also commits its state, so stage it to evaluate it once and in full.
    def handle_staged(batch_df: DataFrame, batch: MicroBatch) -> None:
        handler(stage(batch_df), batch)

    return for_each_batch(aggregates, out, stream_name, handle_staged, every, "update")


def for_each_batch_pair(
    first: DataFrame,
    second: DataFrame,
    out: JobOutput,
    stream_name: str,
    handler: Callable[[DataFrame, DataFrame, MicroBatch], None],
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``handler`` on the new rows of two streams whenever either has data.

    The streams are unioned, so a single checkpoint holds the offsets of both.
    """

    def handle_pair(batch_df: DataFrame, batch: MicroBatch) -> None:
        first_df = batch_df.filter("_is_first")
        second_df = batch_df.filter("_is_first IS NULL")
        handler(first_df.select(first.columns), second_df.select(second.columns), batch)

    combined = first.withColumn("_is_first", lit(True)).unionByName(
        second, allowMissingColumns=True
    )
    return for_each_batch(combined, out, stream_name, handle_pair, every)


def write_stream_to_files(
    stream: DataFrame, out: JobOutput, table: str, every: str | None
) -> StreamingQuery:
    """Append the rows to ``<table>.parquet`` with Spark's file sink, for other streams to read."""
    writer = stream.writeStream.format("parquet").option(
        "path", f"{out.folder}/{table}.parquet"
    )
    return _start_query(writer, f"{out.folder}/_checkpoint_{table}", every)


def ensure_log(out: JobOutput, name: str, schema_ddl: str) -> AppendLog:
    """Return the named log, creating it if needed so a stream can read it before the first write."""
    log = out.log(name)
    log.declare(StructType.fromDDL(schema_ddl))
    return log


def read_log_stream(log: AppendLog) -> DataFrame:
    """Read the rows appended to a log as a streaming DataFrame."""
    return log.spark.readStream.schema(log.schema()).parquet(
        log.path, recursiveFileLookup=True
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in running:
            query.stop()


def _start_query(
    writer: DataStreamWriter, checkpoint_path: str, every: str | None
) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )
