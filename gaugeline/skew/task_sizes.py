"""Scale the shuffle partition count with the input to keep task sizes bounded."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    monotonically_increasing_id,
    xxhash64,
)

from gaugeline.skew.heavy_keys import find_heavy_keys

TASK_ROWS_SETTING = "spark.gaugeline.taskRows"
DEFAULT_TASK_ROWS = 500_000

# A key uses less memory than a row, and keeping the keys in memory avoids shuffling every row.
_KEYS_PER_TASK_ROW = 4


def compute_task_count(*dfs: DataFrame) -> int:
    """Return the number of tasks needed for all inputs at ``spark.gaugeline.taskRows`` rows each.

    Triggers a count of each DataFrame. If more than one task is needed, the result is rounded up
    to a multiple of the core count to balance the load.
    """
    spark = dfs[0].sparkSession
    required_tasks = sum(df.count() for df in dfs) / _get_rows_per_task(spark)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        num_cores * math.ceil(required_tasks / num_cores) if required_tasks > 1 else 1
    )


def keys_fit_task(df: DataFrame, keys: Sequence[str]) -> bool:
    """Check whether all distinct keys fit in one task, using an approximate count."""
    key_count = df.agg(approx_count_distinct(xxhash64(*keys))).first()[0]
    return key_count <= _KEYS_PER_TASK_ROW * _get_rows_per_task(df.sparkSession)


def reduce_by_key(
    df: DataFrame,
    keys: Sequence[str],
    reduce_func: Callable[[DataFrame], DataFrame],
    num_tasks: int,
    by_range: bool = False,
) -> DataFrame:
    """Apply ``reduce_func`` to rows with mostly unique keys, using ``num_tasks`` partitions.

    If ``num_tasks`` is 1, partitioning is left to Spark.

    Spark's map-side aggregation would hold a whole file split in memory for little benefit here.
    Only heavy keys are pre-aggregated, so that none overloads a task. ``reduce_func`` must
    therefore preserve the schema and accept its own output in place of the original rows.
    """
    if num_tasks == 1:
        return reduce_func(df)
    indexed_df = df.select(*keys, monotonically_increasing_id().alias("_row"))
    if heavy_keys := find_heavy_keys(indexed_df, keys, ["_row"]):
        is_heavy = heavy_keys.may_be_heavy()
        df = df.filter(~is_heavy).unionByName(reduce_func(df.filter(is_heavy)))
    repartition = df.repartitionByRange if by_range else df.repartition
    return reduce_func(repartition(num_tasks, *keys))


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
