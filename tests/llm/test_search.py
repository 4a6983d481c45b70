"""Test the bit-sliced vector search against brute-force inner products."""

import math

import numpy as np
import pyarrow as pa
import pytest

from gaugeline.llm.bit_slices import BitSlicedIndex
from gaugeline.llm.search import build_index, search_index, search_top_inner_products
from tests.llm.corpora import with_clashing_columns
from tests.support.compare import collect_sorted_tuples


def make_vectors_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


@pytest.mark.parametrize("limit", [0, 1, 3, 200, 10**6])
@pytest.mark.parametrize("shape", [(1, 1), (64, 3), (131, 17), (9, 0)])
def test_index_returns_top_k_and_breaks_ties_by_row_order(limit, shape):
    rng = np.random.default_rng(limit)
    vectors = rng.integers(-limit, limit + 1, shape)
    queries = rng.integers(-limit, limit + 1, (6, shape[1]))
    candidate_mask = rng.random((6, shape[0])) < 0.9
    expected = [
        (query, row, scores[row])
        for query, scores in enumerate(queries @ vectors.T)
        for row in sorted(
            sorted(np.flatnonzero(candidate_mask[query]), key=lambda row: -scores[row])[
                :5
            ]
        )
    ]
    assert (
        list(BitSlicedIndex.of(vectors).top_rows(queries, candidate_mask, 5))
        == expected
    )


def test_scores_exceeding_64_bits_are_exact():
    vectors = np.array([[1e40, 1], [1e40, 2], [-1e40, 3], [0, -4]])
    queries = np.array([[-3e30, -1.0]])
    scores = [
        int(vector[0]) * int(queries[0, 0]) - int(vector[1]) for vector in vectors
    ]
    actual = BitSlicedIndex.of(vectors).top_rows(queries, np.ones((1, 4), bool), 3)
    assert list(actual) == [(0, row, scores[row]) for row in (0, 2, 3)]


def test_multi_block_search_with_duplicate_vectors_matches_brute_force(spark):
    vectors = np.random.default_rng(4).normal(0, 0.2, (150, 8))
    vectors[::3] = vectors[0]
    quantized = np.floor(256 * vectors).astype(int)
    expected = [
        (query_id, rank, vec_id, -negated_score)
        for query_id in range(0, 150, 10)
        for rank, (negated_score, vec_id) in enumerate(
            sorted(
                (-quantized[query_id] @ quantized[row], row)
                for row in range(150)
                if row != query_id
            )[:5],
            1,
        )
    ]
    vectors_df = make_vectors_df(spark, enumerate(vectors.tolist()))
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    assert (
        collect_sorted_tuples(
            search_top_inner_products(
                queries_df, vectors_df, 5, block_rows=40, block_queries=6
            )
        )
        == expected
    )


def test_handles_invalid_duplicate_and_variable_length_vectors(spark):
    invalid_rows = [
        (4, None),
        (5, [None, 1]),
        (6, [math.nan, 1]),
        (7, [-math.inf, 1]),
        (None, [9, 9]),
    ]
    rows = [
        (0, [1, 2]),
        (0, [1, 2]),
        (1, [3]),
        (1, [3]),
        (2, []),
        (3, [-0.5, 0, 7]),
        *invalid_rows,
    ]
    vectors_df = with_clashing_columns(make_vectors_df(spark, rows))
    result_df = search_top_inner_products(
        vectors_df.filter("vec_id IN (0, 6)"), vectors_df, 5, scale=1
    )
    assert collect_sorted_tuples(result_df) == [
        (0, 1, 1, 3),
        (0, 2, 1, 3),
        (0, 3, 2, 0),
        (0, 4, 3, -1),
    ]


def test_overflow_raises_only_for_returned_scores(spark):
    vectors_df = make_vectors_df(
        spark, enumerate([[1e7, 0], [1, 1], [0.5, 1], [-1e30, 0]])
    )
    queries_df = vectors_df.filter("vec_id = 0")
    expected = [(0, 1, 1, 2_560_000_000 * 256), (0, 2, 2, 2_560_000_000 * 128)]
    assert (
        collect_sorted_tuples(search_top_inner_products(queries_df, vectors_df, 2))
        == expected
    )
    with pytest.raises(Exception, match="does not fit 64 bits"):
        search_top_inner_products(queries_df, vectors_df, 3).collect()


def test_saved_index_stores_high_dimensional_vectors_in_separate_blocks(
    spark, tmp_path
):
    padding = [0.0] * 99_999
    rows = [*((n, [n]) for n in range(100)), (100, [*padding, 3]), (101, [*padding, 5])]
    build_index(make_vectors_df(spark, rows), scale=1).write.parquet(
        str(tmp_path / "index")
    )
    index_df = spark.read.parquet(str(tmp_path / "index"))
    assert collect_sorted_tuples(
        index_df.selectExpr("shape[1]", "length(vec_ids) / 8")
    ) == [(1, 100), (100_000, 2)]
    result_df = search_index(
        index_df, make_vectors_df(spark, [(100, [1, *padding[1:], 20]), (200, [2])]), 2
    )
    assert collect_sorted_tuples(result_df, "query_id", "rank", "vec_id", "score") == [
        (100, 1, 101, 100),
        (100, 2, 99, 99),
        (200, 1, 99, 198),
        (200, 2, 98, 196),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(0, [1])])
    assert search_top_inner_products(empty_df, single_row_df, 5).collect() == []
    assert search_top_inner_products(single_row_df, empty_df, 5).collect() == []
