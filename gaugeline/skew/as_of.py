"""As-of joins that avoid sorting the facts or joining a fact to every version of its key.

A key's versions are packed into pages of bounded size. Each fact is joined to one page, with a
broadcast join if there are few pages, and binary-searches that page within the row. Keys with
several pages get parent pages that index the page starts, as in a B-tree. Each extra level costs
one more join against a much smaller table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    get,
    greatest,
    lit,
    size,
    sort_array,
    struct,
)

from gaugeline.skew.lookup import lookup
from gaugeline.skew.series import OrderedSeries, with_bisect_right
from gaugeline.workspace import stage

PAGE_SIZE = 63

# Sentinel start time, in microseconds, for a version that no fact can precede.
MIN_TIMESTAMP = -(2**63)


@dataclass(frozen=True)
class VersionIndex:
    """The versions of each key, staged as pages. ``_levels`` is ordered from root to leaves."""

    _levels: list[DataFrame]
    _keys: list[str]
    _page_size: int

    @classmethod
    def of(
        cls,
        versions: DataFrame,
        keys: Sequence[str],
        valid_from: Column,
        page_size: int = PAGE_SIZE,
    ) -> VersionIndex:
        """Index the versions by ``valid_from``, which must be unique within a key."""
        keys = list(keys)
        version = struct(*[name for name in versions.columns if name not in keys])
        entries = versions.select(
            *keys, valid_from.alias("_starts"), version.alias("_versions")
        )
        numbered = OrderedSeries.of(entries, keys, ["_starts"]).numbered("_page").rows
        level = stage(
            _group_into_pages(
                numbered.withColumn("_page", col("_page") - 1), keys, page_size
            )
        )
        levels = [level]
        last_page = level.agg(F.max("_page")).first()[0]
        while last_page:
            starts = level.select(*keys, "_page", get("_starts", 0).alias("_starts"))
            level = _group_into_pages(starts, keys, page_size)
            last_page = last_page // page_size
            levels.insert(0, stage(level.filter(size("_starts") > 1)))
        return cls(levels, keys, page_size)

    def attach(
        self, facts: DataFrame, as_of: Column, output_col: str, spread_by: Sequence[str]
    ) -> DataFrame:
        """Add the key's latest version at or before ``as_of`` as a struct, or null if none."""
        bisect_index = col("_passed")
        rows = facts.withColumns(
            {"_at": as_of, "_page": lit(0).cast("long"), "_passed": lit(0)}
        )
        for level in self._levels:
            page = col("_page") * self._page_size + greatest(bisect_index - 1, lit(0))
            rows = lookup(
                rows.withColumn("_page", page), level, [*self._keys, "_page"], spread_by
            )
            rows = with_bisect_right(
                rows, "_starts", col("_at"), self._page_size, "_passed"
            )
        return rows.select(
            *facts.columns, get("_versions", bisect_index - 1).alias(output_col)
        )


def _group_into_pages(entries: DataFrame, keys: list[str], page_size: int) -> DataFrame:
    """Group every ``page_size`` entries, numbered from 0 by ``_page``, into one row of arrays."""
    fields = [name for name in entries.columns if name not in (*keys, "_page")]
    sorted_entries = sort_array(collect_list(struct("_page", *fields)))
    pages = entries.groupBy(*keys, floor(col("_page") / page_size).alias("_page"))
    return pages.agg(*[sorted_entries[name].alias(name) for name in fields])
