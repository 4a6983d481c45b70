"""Exact top-k inner product search over quantised vectors, using a bit-sliced index.

Vector tables need ``vec_id`` and ``embedding``; other columns are ignored. Each component x is
quantised to floor(scale * x), and shorter vectors are zero-padded. Rows with a null id, a null
vector, or a component that is null or non-finite after scaling are dropped.
"""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    explode,
    forall,
    greatest,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sequence,
    size,
    xxhash64,
)

from gaugeline.llm.bit_slices import BitSlicedIndex
from gaugeline.session import shuffle_partitions
from gaugeline.skew.ranking import top_rows
from gaugeline.workspace import stage

_INDEX_SCHEMA = (
    "row_block long, scale long, vec_ids binary, shape array<long>, slices binary"
)
_HIT_COLUMNS = ("query_id", "query", "vec_id", "overflow", "score")
_TILE_KEY = ["query_block", "row_block"]
_QUERY_BATCH_SIZE = 8

# Vectors up to this dimension use the full block size. Each doubling halves the block size.
_TYPICAL_DIMENSION = 256


def search_top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    count: int,
    scale: int = 256,
    block_rows: int = 8192,
    block_queries: int = 2048,
) -> DataFrame:
    """Build an index over ``vectors`` and run a single search against it."""
    index = stage(build_index(vectors, scale, block_rows))
    return search_index(index, queries, count, block_queries)


def build_index(
    vectors: DataFrame, scale: int = 256, block_rows: int = 8192
) -> DataFrame:
    """Build an index with one row of bit slices per block of about ``block_rows`` vectors.

    Persist the result before searching it. Duplicate rows are indexed separately. High-dimensional
    vectors get smaller blocks, so task memory depends only on ``block_rows``. Empty input produces
    an empty index.
    """
    blocked_df, _ = _assign_blocks(
        _filter_valid_vectors(vectors, scale), block_rows, "row_block"
    )
    blocks = _group_without_coalescing(blocked_df, ["row_block"])
    return blocks.applyInArrow(
        lambda block: _build_index_block(block, scale), _INDEX_SCHEMA
    )


def search_index(
    index: DataFrame, queries: DataFrame, count: int, block_queries: int = 2048
) -> DataFrame:
    """Return each query's top ``count`` matches as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Ties are broken by the lower id. Vectors with the query's own id are excluded, and queries are
    deduplicated. Scores of any magnitude are compared exactly; an error is raised only if a
    returned score overflows 64 bits.

    Each pair of query block and index block is processed as its own tile, so nothing is broadcast.
    """
    max_row_block, scale = (
        index.agg(F.max("row_block"), F.max("scale")).fillna(0).first()
    )
    distinct_queries = _filter_valid_vectors(queries, scale).distinct()
    blocked_queries, num_query_blocks = _assign_blocks(
        distinct_queries, block_queries, "query_block"
    )
    hits_df = (
        _group_without_coalescing(
            _replicate_across_blocks(blocked_queries, "row_block", max_row_block + 1),
            _TILE_KEY,
        )
        .cogroup(
            _group_without_coalescing(
                _replicate_across_blocks(index, "query_block", num_query_blocks),
                _TILE_KEY,
            )
        )
        .applyInArrow(
            lambda left, right: _search_tile(left, right, count),
            ", ".join(f"{name} long" for name in _HIT_COLUMNS),
        )
    )
    top_k_df = top_rows(
        hits_df, ["query"], [desc("overflow"), desc("score"), "vec_id"], count, "rank"
    )
    overflow_error = raise_error("A score does not fit 64 bits; choose a smaller scale")
    return top_k_df.select(
        "query_id", "rank", "vec_id", coalesce("score", overflow_error).alias("score")
    )


def _filter_valid_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    is_finite = forall(
        "embedding", lambda x: F.abs(x.cast("double") * scale) < math.inf
    )
    valid_df = vectors.filter(col("vec_id").isNotNull() & is_finite)
    return valid_df.select(col("vec_id").cast("long"), "embedding")


def _assign_blocks(
    vectors: DataFrame, block_size: int, block_col: str
) -> tuple[DataFrame, int]:
    """Add a unique ``number`` and a block id to each row, and return the rows and block count.

    The numbered rows are staged so that both values stay stable if an executor is lost.
    """
    size_class = ceil(log2(greatest(size("embedding") / _TYPICAL_DIMENSION, lit(1.0))))
    new_columns = {
        "octave": size_class.cast("int"),
        "number": monotonically_increasing_id(),
    }
    numbered_df = stage(vectors.withColumns(new_columns))
    row_counts = dict(numbered_df.groupBy("octave").count().collect())
    block_counts = [
        math.ceil(row_counts.get(size_class, 0) / max(block_size >> size_class, 1))
        for size_class in range(max(row_counts, default=0) + 1)
    ]
    *block_offsets, total_blocks = accumulate(block_counts, initial=0)
    block_offset, num_blocks = (
        lit(values)[col("octave")] for values in (block_offsets, block_counts)
    )
    return (
        numbered_df.withColumn(
            block_col, block_offset + pmod(xxhash64("number"), num_blocks)
        ),
        total_blocks,
    )


def _replicate_across_blocks(
    df: DataFrame, block_col: str, num_blocks: int
) -> DataFrame:
    max_block = lit(max(num_blocks - 1, 0)).cast("long")
    return df.withColumn(block_col, explode(sequence(lit(0), max_block)))


def _group_without_coalescing(df: DataFrame, keys: list[str]) -> GroupedData:
    """Group by ``keys`` without AQE partition coalescing, as groups are small but CPU-heavy."""
    return df.repartition(shuffle_partitions(df.sparkSession), *keys).groupBy(keys)


def _build_index_block(rows: pa.Table, scale: int) -> pa.Table:
    rows = rows.sort_by("vec_id")
    slices = BitSlicedIndex.of(_levels(rows["embedding"], scale)).slices
    block = {
        "row_block": rows["row_block"][0].as_py(),
        "scale": scale,
        "vec_ids": rows["vec_id"].to_numpy().tobytes(),
        "shape": slices.shape,
        "slices": slices.tobytes(),
    }
    return pa.Table.from_pylist([block])


def _search_tile(queries: pa.Table, index_blocks: pa.Table, count: int) -> pa.Table:
    query_ids = queries["vec_id"].to_numpy()
    query_numbers = queries["number"].to_numpy()
    hits = []
    for block in index_blocks.to_pylist():
        index = BitSlicedIndex(
            np.frombuffer(block["slices"], np.uint64).reshape(block["shape"])
        )
        vec_ids = np.frombuffer(block["vec_ids"], np.int64)
        quantised_queries = _levels(queries["embedding"], block["scale"])
        for batch_start in range(0, len(quantised_queries), _QUERY_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _QUERY_BATCH_SIZE)
            candidate_mask = query_ids[batch, None] != vec_ids
            for query_idx, row_idx, score in index.top_rows(
                quantised_queries[batch], candidate_mask, count
            ):
                overflow = (score >= 2**63) - (score < -(2**63))
                hit = (
                    query_ids[batch_start + query_idx],
                    query_numbers[batch_start + query_idx],
                    vec_ids[row_idx],
                    overflow,
                )
                hits.append(
                    dict(zip(_HIT_COLUMNS, (*hit, None if overflow else score)))
                )
    return pa.Table.from_pylist(
        hits, pa.schema(dict.fromkeys(_HIT_COLUMNS, pa.int64()))
    )


def _levels(vectors: pa.ChunkedArray, scale: int) -> np.ndarray:
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return np.floor(matrix * scale)
