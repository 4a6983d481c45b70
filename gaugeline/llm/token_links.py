"""Count co-occurring token ids of two tokenizers in a corpus and score each document's links.

Both functions take the output of ``align_tokens``. Materialise it first, as each of them reads it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
)

from gaugeline.llm.batches import (
    to_byte_buffer,
    iter_chunks,
    to_list_array,
    concat_ranges,
    sum_segments,
    make_text_udf,
)
from gaugeline.llm.columns import (
    select_with_passthrough,
    restore_passthrough,
    drop_passthrough,
)
from gaugeline.llm.token_alignment import GROUP_END_FLAG
from gaugeline.skew.lookup import lookup
from gaugeline.workspace import stage

_TOKEN_COLUMNS = ["tokens_a", "tokens_b"]

# A pair is packed into one integer: the B id in this many low bits, and the A id above them.
_ID_BITS = 21
_PAIR_BITS = 2 * _ID_BITS

_PAIRS_PER_FLUSH = 1 << 21
# In a group with more links than this, ids are deduplicated before the cross product is taken.
_LARGE_GROUP_THRESHOLD = 1024


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Count the ``documents`` that contain each linked pair of ``a_id`` and ``b_id``.

    ``is_best`` flags the most frequent pair of each A id, including ties. Every row counts as a
    document, including duplicates. Counts are pre-aggregated before the shuffle, so a pair that
    occurs in every document produces only a few rows per task.
    """
    partial_counts = aligned_df.select(_TOKEN_COLUMNS).mapInArrow(
        _count_pairs, "pair long, documents long"
    )
    totals = partial_counts.groupBy("pair").agg(F.sum("documents").alias("documents"))
    counts = stage(
        totals.select(
            shiftright("pair", _ID_BITS).cast("int").alias("a_id"),
            col("pair").bitwiseAND(2**_ID_BITS - 1).cast("int").alias("b_id"),
            "documents",
        )
    )
    # Safe to broadcast: there is at most one row per id in A's vocabulary.
    max_counts = broadcast(
        counts.groupBy("a_id").agg(F.max("documents").alias("highest"))
    )
    is_best = col("documents") == col("highest")
    return counts.join(max_counts, "a_id").select(
        *counts.columns, is_best.alias("is_best")
    )


def score_links(
    aligned_df: DataFrame, counts: DataFrame, max_broadcast_pairs: int = 1 << 18
) -> DataFrame:
    """Replace the tokens with ``n_best``, the number of best links, and ``count_sum`` of all links.

    Up to ``max_broadcast_pairs`` of the most frequent pairs are broadcast, so most links are scored
    map-side. The rest are joined with ``counts``, so the limit does not affect the result. A pair
    missing from ``counts`` counts as zero, and a document without tokens gets zero for both scores.
    Other columns are passed through and shuffled once, so drop the text beforehand.
    """
    pair = shiftleft(col("a_id").cast("long"), _ID_BITS) + col("b_id")
    pair_counts = stage(
        counts.select(pair.alias("pair"), "documents", col("is_best").cast("byte"))
    )
    frequent_pairs = aligned_df.sparkSession.sparkContext.broadcast(
        _collect_frequent_pairs(pair_counts, max_broadcast_pairs)
    )
    score_udf = make_text_udf(
        lambda: lambda *tokens: _score_known_pairs(*tokens, *frequent_pairs.value),
        "struct<n_best long, count_sum long, rare array<struct<pair long, links long>>>",
    )
    scored = select_with_passthrough(
        aligned_df, own=score_udf(*_TOKEN_COLUMNS), row=monotonically_increasing_id()
    )
    partial_scores = stage(drop_passthrough(scored, *_TOKEN_COLUMNS))

    rare_pairs = lookup(
        partial_scores.select("row", inline("own.rare")),
        pair_counts,
        ["pair"],
        ["row"],
        "inner",
    )
    rare_scores = rare_pairs.groupBy("row").agg(
        F.sum(col("links") * col("is_best")).alias("n_best"),
        F.sum(col("links") * col("documents")).alias("count_sum"),
    )
    totals = {
        name: col("own")[name] + coalesce(name, lit(0))
        for name in rare_scores.columns[1:]
    }
    return restore_passthrough(
        partial_scores.join(rare_scores, "row", "left"), **totals
    )


def _collect_frequent_pairs(pair_counts: DataFrame, limit: int) -> list[np.ndarray]:
    """Collect the top log2 count buckets that fully fit in ``limit``, as columns sorted by pair."""
    log2_bucket = floor(log2("documents")).alias("octave")
    bucket_sizes = (
        pair_counts.groupBy(log2_bucket).count().orderBy(desc("octave")).collect()
    )
    cumulative_sizes = np.cumsum([size for _, size in bucket_sizes])
    selected_buckets = [
        bucket
        for (bucket, _), total in zip(bucket_sizes, cumulative_sizes)
        if total <= limit
    ]
    table = (
        pair_counts.filter(log2_bucket.isin(selected_buckets)).toArrow().sort_by("pair")
    )
    # Append a sentinel greater than any pair, so a binary search always returns a valid index.
    return [
        np.append(column.to_numpy(), sentinel)
        for column, sentinel in zip(table, [1 << 62, 0, 0])
    ]


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def flush() -> pa.RecordBatch:
        pairs_and_counts = np.unique(np.concatenate(buffer), return_counts=True)
        buffer.clear()
        return pa.record_batch(list(pairs_and_counts), ["pair", "documents"])

    buffer = []
    for chunk in iter_chunks(batches, _TOKEN_COLUMNS[0]):
        buffer.append(_extract_links(*chunk.columns)[1])
        if sum(map(len, buffer)) >= _PAIRS_PER_FLUSH:
            yield flush()
    if buffer:
        yield flush()


def _score_known_pairs(
    tokens_a: pa.Array,
    tokens_b: pa.Array,
    known_pairs: np.ndarray,
    counts: np.ndarray,
    is_best: np.ndarray,
) -> pa.Array:
    """Sum each document's scores over the known pairs and return its other pairs as ``rare``."""
    offsets, pairs, link_counts = _extract_links(tokens_a, tokens_b)
    indices = np.searchsorted(known_pairs, pairs)
    is_known = known_pairs[indices] == pairs
    weights = link_counts * is_known
    rare_indices = np.flatnonzero(~is_known)
    rare_pairs = pa.StructArray.from_arrays(
        [pairs[rare_indices], link_counts[rare_indices]], ["pair", "links"]
    )
    fields = [
        sum_segments(weights * values[indices], offsets) for values in (is_best, counts)
    ]
    fields.append(to_list_array(rare_pairs, np.searchsorted(rare_indices, offsets)))
    return pa.StructArray.from_arrays(fields, ["n_best", "count_sum", "rare"])


def _extract_links(
    tokens_a: pa.Array, tokens_b: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document offsets, each document's distinct pairs, and the link count per pair."""
    (ids_a, offsets_a, token_counts), (ids_b, offsets_b, _) = _unpack_groups(
        tokens_a
    ), _unpack_groups(tokens_b)
    # Only non-empty documents are numbered, so a chunk's document indices fit above the pair bits.
    doc_prefixes = np.append(0, np.cumsum(token_counts > 0)) << _PAIR_BITS
    keys_a = np.repeat(doc_prefixes[:-1], token_counts) | ids_a << _ID_BITS

    group_sizes_a = np.diff(offsets_a)
    group_sizes_b = np.diff(offsets_b)
    large_groups = np.flatnonzero(
        group_sizes_a * group_sizes_b > _LARGE_GROUP_THRESHOLD
    )
    group_sizes_b[large_groups] = 0
    fanout = np.repeat(group_sizes_b, group_sizes_a)
    linked_ids_b = ids_b[
        concat_ranges(np.repeat(offsets_b[:-1], group_sizes_a), fanout)
    ]
    partial_counts = [
        np.unique(np.repeat(keys_a, fanout) | linked_ids_b, return_counts=True)
    ]
    for group in large_groups:
        unique_a, counts_a = np.unique(
            keys_a[offsets_a[group] : offsets_a[group + 1]], return_counts=True
        )
        unique_b, counts_b = np.unique(
            ids_b[offsets_b[group] : offsets_b[group + 1]], return_counts=True
        )
        partial_counts.append(
            (
                np.add.outer(unique_a, unique_b).ravel(),
                np.outer(counts_a, counts_b).ravel(),
            )
        )

    keys, link_counts = map(np.concatenate, zip(*partial_counts))
    if len(large_groups):
        order = np.argsort(keys)
        keys, starts = np.unique(keys[order], return_index=True)
        link_counts = np.add.reduceat(link_counts[order], starts)
    return np.searchsorted(keys, doc_prefixes), keys & (2**_PAIR_BITS - 1), link_counts


def _unpack_groups(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token ids without flags, the group offsets, and the token count per document."""
    data, offsets = to_byte_buffer(tokens)
    flagged_ids = data.view(np.uint32)
    group_offsets = np.append(0, np.flatnonzero(flagged_ids >= GROUP_END_FLAG) + 1)
    return (
        (flagged_ids & ~GROUP_END_FLAG).astype(np.int64),
        group_offsets,
        np.diff(offsets) // flagged_ids.itemsize,
    )
