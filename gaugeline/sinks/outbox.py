"""Split a staged backlog into batches, and each batch into lanes (one partition per connection).

The number of batches grows with the backlog, and an empty backlog yields none. Each batch is
shuffled lazily, when it is processed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from gaugeline.functions.readings import INPUT_ORDER
from gaugeline.skew.series import OrderedSeries, with_bisect_right
from gaugeline.workspace import cached, stage

# Check for hot keys when a lane's row count exceeds the average by this factor.
_MAX_SKEW_RATIO = 1.25

# Sampling this many rows per batch gives a batch size error of about 3%.
_SAMPLES_PER_BATCH = 1024

# Stage each batch in at least this many parts, which Spark coalesces or splits by size.
_PARTS_PER_BATCH = 16


@dataclass(frozen=True)
class DeliveryBatch:
    """Rows sent together. ``deal`` repartitions them into lanes of at most ``longest`` rows."""

    rows: DataFrame
    deal: Callable[[DataFrame], DataFrame]
    longest: int

    def dealt(self) -> DataFrame:
        """Return the rows with one partition per lane, sorted in send order."""
        return self.deal(self.rows)


def batch_by_lane(
    backlog: DataFrame, key_cols: Sequence[str], connections: int, wave_rows: int
) -> Iterator[DeliveryBatch]:
    """Partition the backlog into lanes by ``key_cols`` and batch about ``wave_rows`` rows per lane.

    All lanes advance at the same rate, so small lanes finish early instead of being spread over
    as many batches as the largest one.
    """
    key = xxhash64(*key_cols)
    lane = _lane(key, connections, heavy=[])
    lane_sizes = _count_rows_per_lane(backlog, lane)
    avg_lane_size = sum(lane_sizes) / connections
    if max(lane_sizes, default=0) > _MAX_SKEW_RATIO * avg_lane_size:
        # Fewer than ``connections`` keys can exceed the average, so the collect is bounded.
        hot_key_counts = (
            backlog.groupBy(key).count().filter(col("count") > avg_lane_size)
        )
        if hot_keys := sorted(hot_key for hot_key, _ in hot_key_counts.collect()):
            lane = _lane(key, connections, hot_keys)
            lane_sizes = _count_rows_per_lane(backlog, lane)
    return _split_lanes_into_batches(
        backlog.withColumn("lane", lane), lane_sizes, connections, wave_rows
    )


def batch_by_server(
    backlog: DataFrame, key_cols: Sequence[str], connections: int, wave_rows: int
) -> Iterator[DeliveryBatch]:
    """Batch like ``batch_by_lane``, with dedicated lanes per ``server`` from ``allocate_lanes``.

    A server without dedicated lanes is hashed to one of the remaining lanes.
    """
    server = xxhash64("server")
    with cached(backlog.groupBy(server.alias("server")).count()) as server_counts:
        total_rows = server_counts.agg(F.sum("count")).first()[0] or 0
        top_servers = dict(
            server_counts.orderBy(desc("count"), "server").take(connections)
        )
    lane_counts = allocate_lanes(list(top_servers.values()), total_rows, connections)
    *offsets, num_dedicated = accumulate(lane_counts, initial=0)

    rank = (
        array_position(
            _long_array_literal(list(top_servers)[: len(lane_counts)]), server
        ).cast("int")
        - 1
    )
    dedicated_lane = get(_long_array_literal(offsets), rank) + pmod(
        xxhash64(*key_cols), get(_long_array_literal(lane_counts), rank)
    )
    shared_lane = num_dedicated + pmod(server, lit(max(connections - num_dedicated, 1)))
    lane = coalesce(dedicated_lane, shared_lane).cast("int")
    lane_sizes = _count_rows_per_lane(backlog, lane) if total_rows else []
    return _split_lanes_into_batches(
        backlog.withColumn("lane", lane), lane_sizes, connections, wave_rows
    )


def allocate_lanes(
    top_sizes: Sequence[int], total_rows: int, connections: int
) -> list[int]:
    """Return the lane count for each of the largest backlogs, given sizes in descending order.

    If ``top_sizes`` sums to ``total_rows``, each backlog gets one lane plus a proportional share
    of the spare lanes. Otherwise, only backlogs large enough to fill a lane get any, and at least
    one lane is reserved for the rest.
    """
    if sum(top_sizes) < total_rows:
        return [
            num_lanes
            for size in top_sizes
            if (num_lanes := size * connections // total_rows)
        ]
    spare_lanes = connections - len(top_sizes)
    end_offsets = [
        math.ceil(size * spare_lanes / total_rows) for size in accumulate(top_sizes)
    ]
    return [1 + end - start for start, end in zip([0, *end_offsets], end_offsets)]


def batch_by_range(
    backlog: DataFrame, order: Sequence[str], connections: int, wave_rows: int
) -> Iterator[DeliveryBatch]:
    """Split the backlog into consecutive batches by ``order`` and range-partition each batch."""

    def repartition_and_sort(rows: DataFrame) -> DataFrame:
        return rows.repartitionByRange(connections, *order).sortWithinPartitions(*order)

    return _cut(
        backlog,
        [],
        order,
        wave_rows * connections,
        backlog.count(),
        repartition_and_sort,
    )


def _split_lanes_into_batches(
    df: DataFrame, lane_sizes: Sequence[int], connections: int, wave_rows: int
) -> Iterator[DeliveryBatch]:
    def repartition_and_sort(rows: DataFrame) -> DataFrame:
        return rows.repartitionById(connections, "lane").sortWithinPartitions(
            *INPUT_ORDER
        )

    return _cut(
        df,
        ["lane"],
        INPUT_ORDER,
        wave_rows,
        max(lane_sizes, default=0),
        repartition_and_sort,
    )


def _lane(key: Column, connections: int, heavy: list[int]) -> Column:
    """Assign each hot key in ``heavy`` a dedicated lane and hash other keys across the rest."""
    dedicated_lane = array_position(_long_array_literal(heavy), key) - 1
    shared_lane = len(heavy) + pmod(key, lit(connections - len(heavy)))
    return when(dedicated_lane >= 0, dedicated_lane).otherwise(shared_lane).cast("int")


def _long_array_literal(numbers: list[int]) -> Column:
    return lit(numbers).cast("array<long>")


def _count_rows_per_lane(backlog: DataFrame, lane: Column) -> list[int]:
    return [row_count for _, row_count in backlog.groupBy(lane).count().collect()]


def _cut(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    size: int,
    longest: int,
    partitioner: Callable[[DataFrame], DataFrame],
) -> Iterator[DeliveryBatch]:
    """Yield batches of about ``size`` rows per key. ``longest`` is the largest key's row count."""
    if longest > size:
        salt = pmod(F.hash(order[0]), lit(_PARTS_PER_BATCH))
        salted = _with_wave_number(rows, keys, order, size).withColumn("_part", salt)
        staged = stage(
            salted.hint("rebalance", "wave", "_part").drop("_part"), partition_by="wave"
        )
        max_counts = staged.groupBy("wave", *keys).count().groupBy("wave").max("count")
        for batch_number, max_count in sorted(max_counts.collect()):
            yield DeliveryBatch(
                staged.filter(col("wave") == batch_number), partitioner, max_count
            )
    elif longest:
        yield DeliveryBatch(rows, partitioner, longest)


def _with_wave_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], size: int
) -> DataFrame:
    """Add the batch number column ``wave``, which increases with ``order`` within each key.

    Only a sample is sorted to find the batch boundaries, and each row is assigned by binary
    search. For small batches the sample is the whole backlog, so batch sizes are exact.
    """
    stride = max(size // _SAMPLES_PER_BATCH, 1)
    sample = stage(rows.filter(F.hash(*order) % stride == 0).select(*keys, *order))
    numbered = OrderedSeries.of(sample, keys, order).numbered("_number").rows
    index = col("_number") - 1
    sort_key = struct(*order)
    boundary_rows = numbered.filter(
        (index > 0) & (index % (size // stride) == 0)
    ).groupBy(*keys)
    bounds = stage(
        boundary_rows.agg(sort_array(collect_list(sort_key)).alias("_starts"))
    )
    max_bounds = bounds.agg(F.max(F.size("_starts"))).first()[0] or 0
    with_bounds = rows.join(broadcast(bounds), list(keys) or None, "left")
    return with_bisect_right(
        with_bounds, "_starts", sort_key, max_bounds, "wave"
    ).fillna(0, ["wave"])
