"""Exact quantiles for arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from gaugeline.skew.series import MergeableAggregate, OrderedSeries


def exact_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    *aggregates: Column,
) -> DataFrame:
    """Compute exact quantiles from a histogram, returning one row per key.

    Each quantile is the smallest value whose cumulative fraction of rows reaches the probability.
    ``histogram`` has one row per key and distinct value, with its ``count``. Additional
    ``aggregates`` over it are computed in the same pass. Spark's built-in ``percentile`` would
    hold all values of a group in the memory of one task.
    """
    total_count = MergeableAggregate.sum(col("count"))
    series = OrderedSeries.of(histogram, keys, [value_col])
    cumulative_df = series.with_folds(
        {"_rank": total_count}, {"_size": total_count}
    ).rows
    quantiles = [
        F.min(when(col("_rank") >= col("_size") * probability, col(value_col))).alias(
            name
        )
        for name, probability in probabilities.items()
    ]
    return cumulative_df.groupBy(*keys).agg(*quantiles, *aggregates)
