"""Select the top N rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc


def top_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle (``WindowGroupLimit``), so a heavy key sends
    at most ``limit`` rows per input partition to its task. This applies to limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, 1000 by default.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def get_first_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key when sorted ascending by ``order``."""
    return top_rows(rows, keys, order, 1, "_rank").drop("_rank")


def last_rows(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key when sorted ascending by ``order``."""
    return top_rows(rows, keys, [desc(name) for name in order], 1, "_rank").drop(
        "_rank"
    )
