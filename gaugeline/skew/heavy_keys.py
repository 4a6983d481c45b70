"""Detect heavy keys, which have too many rows for one task, and compute their split points."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    collect_set,
    lit,
    size,
    sort_array,
    struct,
    xxhash64,
)

from gaugeline.session import shuffle_partitions
from gaugeline.workspace import cached, stage

SPLIT_ROWS_SETTING = "spark.gaugeline.pieceRows"
DEFAULT_SPLIT_ROWS = 16_384
SPLIT_POINTS_COLUMN = "_cuts"

_SPLITS_PER_PARTITION = 8
_SAMPLES_PER_SPLIT = 16
_MIN_SPLITS = 4
_POINTS_PER_EXPECTED_SPLIT = 2


def get_min_split_rows(spark: SparkSession) -> int:
    """Return the row count below which splitting a key further costs more than it saves."""
    return int(spark.conf.get(SPLIT_ROWS_SETTING, str(DEFAULT_SPLIT_ROWS)))


@dataclass(frozen=True)
class HeavyKeys:
    """The ascending split points that divide each heavy key's rows evenly.

    The table is bounded by the number of shuffle partitions, not by the data, so it is broadcast.
    No key has more than ``most_cuts`` split points. ``has_heavy_position`` is true if the rows tied
    at one sort position fill a whole split, in which case no split point can separate them.
    """

    table: DataFrame
    keys: list[str]
    key_hashes: list[int]
    most_cuts: int
    has_heavy_position: bool

    def attach(self, rows: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add a column computed from the key's split points, or null if the key is not heavy."""
        values = self.table.select(*self.keys, value.alias(output_col))
        if not self.keys:
            return rows.withColumn(output_col, values.scalar())
        return rows.join(broadcast(values), self.keys, "left")

    def may_be_heavy(self) -> Column:
        """Return a predicate that keeps all heavy keys and can be pushed down to the scan."""
        return _key_hash(self.keys).isin(self.key_hashes)


def find_heavy_keys(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    row_id: Sequence[str] | None = None,
) -> HeavyKeys | None:
    """Find the keys that would fill at least half of an average shuffle partition.

    This runs one job over the given columns. It samples by a hash of ``row_id``, the columns that
    identify a row, which default to ``keys`` plus ``order``. The sample only affects partitioning,
    never query results.
    """
    spark = rows.sparkSession
    min_split_rows = get_min_split_rows(spark)
    max_splits = _SPLITS_PER_PARTITION * shuffle_partitions(spark)
    stride = min(_SAMPLES_PER_SPLIT, min_split_rows)
    sample_interval = min_split_rows // stride

    row_hash = col("draw")
    hashed = rows.select(
        *keys,
        struct(*order).alias("position"),
        xxhash64(*(row_id or [*keys, *order])).alias("draw"),
    )
    with cached(hashed.filter(row_hash % sample_interval == 0)) as sample:
        total, max_count = (
            sample.groupBy(*keys).count().agg(F.sum("count"), F.max("count")).first()
        )
        downsample_factor = (total or 0) // (max_splits * stride) + 1
        expected_splits = (max_count or 0) // (downsample_factor * stride)
        if expected_splits < _MIN_SPLITS:
            return None
        max_split_points = _POINTS_PER_EXPECTED_SPLIT * expected_splits
        split_points = F.filter(
            "marks.position", lambda _, index: (index + 1) % stride == 0
        )
        # Downsampling leaves about ``stride`` rows per split, for at most ``max_splits`` splits.
        table = stage(
            sample.filter(row_hash % (sample_interval * downsample_factor) == 0)
            .groupBy(*keys)
            .agg(sort_array(collect_set(struct("position", "draw"))).alias("marks"))
            .select(
                *keys,
                F.slice(split_points, 1, max_split_points).alias(SPLIT_POINTS_COLUMN),
            )
            .filter(size(SPLIT_POINTS_COLUMN) >= _MIN_SPLITS - 1)
            .orderBy(size(SPLIT_POINTS_COLUMN).desc())
            .limit(max_splits)
        )
    has_ties = size(array_distinct(SPLIT_POINTS_COLUMN)) < size(SPLIT_POINTS_COLUMN)
    ties_by_hash = dict(table.select(_key_hash(keys), has_ties).collect())
    return HeavyKeys(
        table,
        list(keys),
        list(ties_by_hash),
        max_split_points,
        any(ties_by_hash.values()),
    )


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*keys) if keys else lit(0)
