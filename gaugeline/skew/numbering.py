"""Assign row indexes to ordered data without shuffling a whole key to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from gaugeline.skew.lookup import lookup
from gaugeline.workspace import stage

# monotonically_increasing_id() stores the row number in these low bits and the partition id above.
_ROW_BITS = 33


def row_index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1)


def with_read_order_index(
    df: DataFrame, keys: Sequence[str], chunk_id: Column, output_col: str
) -> DataFrame:
    """Add a zero-based index per key, ordered by ascending ``chunk_id`` and then by read order.

    Rows with the same key and chunk must be contiguous within one partition, like the lines of a
    file split. The rows are staged, and only the chunk sizes are shuffled.
    """
    chunk_keys = [*keys, "_piece"]
    staged_df = stage(
        df.withColumns({"_piece": chunk_id, output_col: monotonically_increasing_id()})
    )
    chunk_sizes = staged_df.groupBy(*chunk_keys).agg(
        F.min(output_col).alias("first"), count("*").alias("size")
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy(*keys).orderBy("_piece")
    ) - col("size")
    offsets = stage(
        chunk_sizes.select(
            *chunk_keys, (preceding_count - col("first")).alias("_shift")
        )
    )
    joined_df = lookup(staged_df, offsets, chunk_keys, [output_col], "inner")
    return joined_df.select(
        *df.columns, (col(output_col) + col("_shift")).alias(output_col)
    )


def with_sorted_index(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based index per key using a global sort.

    The sort reads the input twice. Keys must not be null.
    """
    return with_read_order_index(
        df.orderBy(*keys, *order), keys, spark_partition_id(), output_col
    )
