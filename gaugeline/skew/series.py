"""Skew-tolerant window operations that do not need all rows of a key in one task.

``Window.partitionBy("sensor_id")`` sorts all rows of the busiest sensor in a single task. An
``OrderedSeries`` splits such a key into consecutive segments, processes them in parallel and then
corrects the results at segment boundaries using a few rows per segment. The results match those
of a plain window, which is used directly when there are no heavy keys.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    struct,
    when,
)

from gaugeline.functions.evaluation import evaluate_once
from gaugeline.skew.heavy_keys import SPLIT_POINTS_COLUMN, HeavyKeys, find_heavy_keys
from gaugeline.skew.ranking import last_rows
from gaugeline.workspace import stage

# Zero-based segment index within a heavy key; null for all other keys.
_SEGMENT_COLUMN = "_segment"


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate whose partial results can be combined. Null values are ignored."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]

    @classmethod
    def sum(cls, value: Column) -> MergeableAggregate:
        return cls(value, F.sum, lambda a, b: coalesce(a + b, a, b))

    @classmethod
    def count(cls, condition: Column | None = None) -> MergeableAggregate:
        return cls.sum(lit(1) if condition is None else condition.cast("int"))

    @classmethod
    def min(cls, value: Column) -> MergeableAggregate:
        return cls(value, F.min, least)

    @classmethod
    def max(cls, value: Column) -> MergeableAggregate:
        return cls(value, F.max, greatest)


@dataclass(frozen=True)
class OrderedSeries:
    """Rows grouped by ``keys`` and sorted ascending by ``order``, which should have no ties."""

    _rows: DataFrame
    keys: list[str]
    order: list[str]
    _heavy: HeavyKeys | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_id: Sequence[str] | None = None,
    ) -> OrderedSeries:
        """Create a series, detecting heavy keys by sampling and splitting them into segments.

        Sampling runs one narrow job. If stored columns uniquely identify a row, pass them as
        ``row_id`` to push the sampling down to the scan, before any join.
        """
        return cls._cut(df, keys, order, find_heavy_keys(df, keys, order, row_id))

    @classmethod
    def of_latest(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        version_cols: Sequence[str],
    ) -> OrderedSeries:
        """Like ``of``, but deduplicate on ``keys`` and ``order``, keeping the highest version.

        Deduplication reuses the shuffle that the series already needs. Only a heavy group of
        duplicates requires an extra shuffle, and it is reduced on the map side first.
        """
        heavy_keys = find_heavy_keys(df, keys, order, row_id=version_cols)
        if heavy_keys and heavy_keys.has_heavy_position:
            return cls._cut(
                last_rows(df, [*keys, *order], version_cols), keys, order, heavy_keys
            )
        series = cls._cut(df, keys, order, heavy_keys)
        window = replace(series, order=[*order, *version_cols])._segment_window()
        matches_next = [lead(name).over(window).eqNullSafe(col(name)) for name in order]
        flagged_df = series._rows.withColumn(
            "_is_replaced", reduce(operator.and_, matches_next)
        )
        return replace(
            series, _rows=flagged_df.filter("NOT _is_replaced").drop("_is_replaced")
        )

    @classmethod
    def _cut(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        heavy_keys: HeavyKeys | None,
    ) -> OrderedSeries:
        if heavy_keys:
            with_split_points = heavy_keys.attach(
                df, SPLIT_POINTS_COLUMN, col(SPLIT_POINTS_COLUMN)
            )
            df = with_bisect_right(
                with_split_points,
                SPLIT_POINTS_COLUMN,
                struct(*order),
                heavy_keys.most_cuts,
                _SEGMENT_COLUMN,
            )
        return cls(df, list(keys), list(order), heavy_keys)

    @property
    def is_split(self) -> bool:
        """Whether the series has any heavy keys."""
        return self._heavy is not None

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all added columns, excluding the internal segment index."""
        return self._rows.drop(_SEGMENT_COLUMN)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> OrderedSeries:
        """Apply ``func`` to filter rows or add columns. It must preserve all input columns."""
        return replace(self, _rows=func(self._rows))

    def divided_by(self, *keys: str) -> OrderedSeries:
        """Add grouping keys without requiring another shuffle."""
        return replace(self, keys=[*self.keys, *keys])

    def settled(self) -> OrderedSeries:
        """Stage the series if it is split, because boundary correction reads it a second time."""
        return self.transform(stage) if self.is_split else self

    def with_neighbours(
        self,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
        max_offset: int = 1,
    ) -> OrderedSeries:
        """Add window columns that look at most ``max_offset`` rows back or ahead.

        Rows within ``max_offset`` of a segment boundary are computed in a second window, which
        contains only the rows within twice that distance of a boundary.
        """
        segment_exprs = dict(build_columns(self._segment_window()))
        if not self.is_split:
            return replace(self, _rows=self._rows.withColumns(segment_exprs))
        windowed_df = self._rows.withColumns(
            {**segment_exprs, "_edge": self._near_end(max_offset)}
        )
        boundary_df = (
            self._heavy_rows()
            .withColumns(
                {
                    "_edge": self._near_end(max_offset),
                    "_seam": self._near_end(2 * max_offset),
                }
            )
            .filter("_seam")
            .withColumns(
                dict(build_columns(Window.partitionBy(*self.keys).orderBy(*self.order)))
            )
            .drop("_seam")
        )
        df = windowed_df.filter("NOT _edge").unionByName(boundary_df.filter("_edge"))
        return replace(self, _rows=df.drop("_edge"))

    def with_folds(
        self,
        running: Mapping[str, MergeableAggregate],
        whole: Mapping[str, MergeableAggregate],
    ) -> OrderedSeries:
        """Add per-key aggregates: ``running`` through the current row, ``whole`` over all rows.

        Each segment is aggregated independently, then merged with the partial aggregates of the
        key's other segments.
        """
        aggregates = {**running, **whole}

        def with_frame(window: WindowSpec, name: str, running_end: int) -> WindowSpec:
            end = running_end if name in running else Window.unboundedFollowing
            return window.rowsBetween(Window.unboundedPreceding, end)

        df = self._rows.withColumns(
            {
                name: agg.aggregate(agg.value).over(
                    with_frame(self._segment_window(), name, 0)
                )
                for name, agg in aggregates.items()
            }
        )
        if not self.is_split:
            return replace(self, _rows=df)

        cross_segment_window = Window.partitionBy(*self.keys).orderBy(_SEGMENT_COLUMN)
        cross_segment_aggs = [
            agg.aggregate(name)
            .over(with_frame(cross_segment_window, name, -1))
            .alias(name)
            for name, agg in aggregates.items()
        ]
        totals = (
            self._heavy_rows()
            .groupBy(*self.keys, _SEGMENT_COLUMN)
            .agg(
                *[
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in aggregates.items()
                ]
            )
            .select(
                *self.keys,
                _SEGMENT_COLUMN,
                struct(*cross_segment_aggs).alias("_carried"),
            )
        )
        carry = col("_carried")
        combined = {
            name: running[name].combine(carry[name], col(name)) for name in running
        }
        combined |= {name: coalesce(carry[name], name) for name in whole}
        df = df.join(totals, [*self.keys, _SEGMENT_COLUMN], "left").withColumns(
            combined
        )
        return replace(self, _rows=df.drop("_carried"))

    def with_running(self, **aggregates: MergeableAggregate) -> OrderedSeries:
        """Add running aggregates per key, up to and including the current row."""
        return self.with_folds(aggregates, {})

    def numbered(self, output_col: str) -> OrderedSeries:
        """Add a row number per key, starting at 1."""
        return self.with_running(**{output_col: MergeableAggregate.count()})

    def runs(
        self,
        run_cols: Sequence[str],
        aggregates: Mapping[str, MergeableAggregate],
        max_gap: timedelta | None = None,
        keep: Column | None = None,
    ) -> OrderedSeries:
        """Collapse consecutive rows with equal ``run_cols`` into runs (gaps and islands).

        Each run is one row with the keys, ``run_cols``, the order columns of its first row and the
        ``aggregates``. ``run_end`` is the leading order column of its last row and ``next_start``
        that of the following row, if any. A gap longer than ``max_gap`` also ends a run. Only runs
        matching ``keep`` are returned; filtering here avoids shuffling the others.
        """
        keep = lit(True) if keep is None else keep
        single_row_runs = self._rows.withColumns(
            {
                **{name: agg.value for name, agg in aggregates.items()},
                "run_end": col(self.order[0]),
                "next_start": lit(None),
            }
        )
        if not self.is_split:
            runs = self._join_runs(
                single_row_runs, self.keys, run_cols, aggregates, max_gap
            )
            return replace(self, _rows=runs.filter(keep))

        partial_runs = self._join_runs(
            single_row_runs.withColumn("_edge", self._near_end(1)),
            [*self.keys, _SEGMENT_COLUMN],
            run_cols,
            {**aggregates, "_edge": MergeableAggregate.max(col("_edge"))},
            max_gap,
        )
        # A key's boundary runs share one merge group; interior runs stay grouped by segment.
        merge_group = when(col("_edge"), -1).otherwise(col(_SEGMENT_COLUMN))
        runs = self._join_runs(
            partial_runs.filter(col("_edge") | keep).withColumn("_lane", merge_group),
            [*self.keys, "_lane"],
            run_cols,
            {
                **aggregates,
                _SEGMENT_COLUMN: MergeableAggregate.min(col(_SEGMENT_COLUMN)),
            },
            max_gap,
            across_segments=True,
        )
        return replace(self, _rows=runs.filter(keep).drop("_lane"))

    def _join_runs(
        self,
        partial_runs: DataFrame,
        partition_cols: Sequence[str],
        run_cols: Sequence[str],
        aggregates: Mapping[str, MergeableAggregate],
        max_gap: timedelta | None,
        across_segments: bool = False,
    ) -> DataFrame:
        """Merge adjacent partial runs that belong to the same run within each window partition."""
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        start = col(self.order[0])
        continues_run = lag(lit(True)).over(window)
        for name in run_cols:
            continues_run &= lag(name).over(window).eqNullSafe(col(name))
        if max_gap is not None:
            continues_run &= start - lag("run_end").over(window) <= max_gap
        if across_segments:
            continues_run &= lag(_SEGMENT_COLUMN).over(window) != col(_SEGMENT_COLUMN)
        flagged_df = partial_runs.withColumns(
            {
                "_starts": ~coalesce(continues_run, lit(False)),
                "next_start": coalesce("next_start", lead(start).over(window)),
            }
        )
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        has_next = F.count("next_start") == F.count("*")
        return (
            flagged_df.withColumn("_run", count_if("_starts").over(running_window))
            .groupBy(*partition_cols, "_run", *run_cols)
            .agg(
                *[
                    F.max(when(col("_starts"), col(name))).alias(name)
                    for name in self.order
                ],
                *[agg.aggregate(name).alias(name) for name, agg in aggregates.items()],
                F.max("run_end").alias("run_end"),
                when(has_next, F.max("next_start")).alias("next_start"),
            )
            .drop("_run")
        )

    def _segment_window(self) -> WindowSpec:
        partition_cols = [*self.keys, _SEGMENT_COLUMN] if self.is_split else self.keys
        return Window.partitionBy(*partition_cols).orderBy(*self.order)

    def _heavy_rows(self) -> DataFrame:
        return self._rows.filter(
            self._heavy.may_be_heavy() & col(_SEGMENT_COLUMN).isNotNull()
        )

    def _near_end(self, distance: int) -> Column:
        """Flag heavy-key rows among the first or last ``distance`` rows of their segment."""
        window = self._segment_window()
        return col(_SEGMENT_COLUMN).isNotNull() & (
            lag(_SEGMENT_COLUMN, distance).over(window).isNull()
            | lead(_SEGMENT_COLUMN, distance).over(window).isNull()
        )


def with_bisect_right(
    df: DataFrame, array_col: str, value: Column, max_length: int, output_col: str
) -> DataFrame:
    """Replace the sorted ``array_col`` with ``output_col``, the count of elements <= ``value``.

    Uses a binary search with one projection per step. Arrays must have at most ``max_length``
    elements. A null array yields null.
    """
    df = df.withColumn(output_col, when(col(array_col).isNotNull(), 0))
    index = col(output_col)
    for power in reversed(range(max_length.bit_length())):
        candidate_index = index + 2**power
        can_advance = get(array_col, candidate_index - 1) <= value
        df = df.withColumn(
            output_col, when(can_advance, candidate_index).otherwise(index)
        )
    return df.drop(array_col).withColumn(output_col, evaluate_once(index))
