"""Streaming deduplication without a watermark."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gaugeline.sinks.tables import (
    AppendLog,
    prune_to_matching_range,
    with_hour_partition,
)
from gaugeline.skew.task_sizes import reduce_by_key, compute_task_count
from gaugeline.workspace import stage


def append_first_seen(
    log: AppendLog,
    df: DataFrame,
    key_columns: Sequence[str],
    time_column: str,
    run: str,
) -> None:
    """Append the distinct rows whose key is not yet logged, partitioned by hour of ``time_column``.

    Streaming ``dropDuplicates`` would hold every key ever seen in the state store and send all
    duplicates of a row to one task. Here, heavily duplicated rows are deduplicated before the
    shuffle, and the log serves as the state. Large micro-batches are range-partitioned by time, so
    that each task writes to only a few hourly partitions.
    """
    columns = [time_column, *(name for name in df.columns if name != time_column)]
    num_tasks = compute_task_count(df)
    deduplicated = reduce_by_key(
        df, columns, lambda subset: subset.distinct(), num_tasks, by_range=True
    )
    new_rows = with_hour_partition(deduplicated, time_column)
    if log.exists():
        new_rows = stage(new_rows)
        candidates = prune_to_matching_range(
            log.read(log.periods(of=new_rows)), new_rows, time_column
        )
        # A small micro-batch is broadcast, which avoids shuffling the matching log partitions.
        duplicates = candidates.join(new_rows, list(key_columns), "semi")
        new_rows = new_rows.join(duplicates, list(key_columns), "anti").select(
            new_rows.columns
        )
    log.append(new_rows, run)
