"""Tests for source mixing against hand-computed targets and a sort-based reference sampler."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from gaugeline.llm.mixing import mix_sources, explode_copies
from gaugeline.llm.plans import source_mix_report, build_default_mix
from tests.llm.corpora import (
    assert_columns_preserved,
    sort_by_id,
    documents,
    split,
    with_clashing_columns,
)
from tests.support.compare import collect_sorted_tuples


def make_corpus(spark, counts_by_source):
    """Create a DataFrame with the given number of ten-word documents per source."""
    sources = [
        source for source, count in counts_by_source.items() for _ in range(count)
    ]
    return documents(spark, ["w " * 10] * len(sources), sources=sources)


def test_redistributes_excess_budget_and_allocates_full_epochs_first(
    spark, forced_skew
):
    # With a budget of 4500 words, B (weight 3) and then the null source (3) reach their caps.
    # The remaining 3100 words are split between a (1) and é (2).
    mixed_df = build_default_mix(
        make_corpus(spark, {"é": 110, None: 60, "a": 120, "B": 10}),
        whole_documents=True,
    )
    rows = mixed_df.collect()
    targets = {row.source: row.target for row in rows}
    assert targets == pytest.approx(
        {"B": 200, None: 1200, "a": 3100 / 3, "é": 6200 / 3}
    )
    assert Counter((row.source, row.copies, row.taken) for row in rows) == {
        ("B", 2, 20): 10,
        (None, 2, 20): 60,
        ("a", 1, 10): 103,
        ("a", 0, 0): 17,
        ("é", 2, 20): 97,
        ("é", 1, 10): 13,
    }
    assert Counter(collect_sorted_tuples(explode_copies(mixed_df), "epoch")) == {
        (0,): 283,
        (1,): 167,
    }


def test_sampling_is_quality_weighted_and_deterministic(spark):
    docs_df = make_corpus(spark, {"a": 2000, "b": 5})
    quality = when(col("doc_id") % 3 == 0, 9.0).when(col("doc_id") % 3 == 1, 1.0)
    first_run, second_run = (
        collect_sorted_tuples(
            mix_sources(df, {"a": 1}, 0.1, quality=quality).filter("copies > 0"),
            "doc_id",
        )
        for df in (docs_df, docs_df.repartition(5))
    )
    sample_counts = Counter(doc_id % 3 for (doc_id,) in first_run)
    assert first_run == second_run and max(first_run) < (2000,)
    assert (
        5 * sample_counts[1] < sample_counts[0] < 13 * sample_counts[1]
        and sample_counts[2] == 0
    )


def test_sampling_matches_prefix_sum_over_sorted_keys(spark):
    rng = random.Random(9)
    texts = ["w " * rng.choice([0, 1, 7, 40, 900]) for _ in range(6000)]
    docs_df = documents(
        spark, texts, sources=rng.choices(["a", "a", "b", None], k=len(texts))
    )
    docs_df = docs_df.selectExpr(
        "*", "1 + doc_id % 5 AS grade", "xxhash64(3, doc_id, text) AS hash"
    )
    rows = sort_by_id(
        mix_sources(docs_df, [1, 2], 1.2, most_epochs=3, quality=col("grade"), seed=3)
    )

    def sampling_key(row):
        return -math.log(((row.hash % 2**64 >> 12) + 0.5) / 2**52) / row.grade

    expected = {}
    budgets = {row.source: row.target % row.source_size for row in rows}
    for row in sorted(rows, key=sampling_key):
        sampled_words = min(row["size"], budgets[row.source])
        budgets[row.source] -= sampled_words
        expected[row.doc_id] = row.target // row.source_size * row["size"] + int(
            sampled_words + 0.5
        )
    assert {row.doc_id: row.taken for row in rows} == expected


def test_duplicate_rows_at_budget_cutoff_are_truncated_to_same_prefix(spark):
    words = [f"w{i}" for i in range(100_000)]
    docs_df = documents(spark, [" " + " \n".join(words)] * 4, ids=[7] * 4)
    copies_df = explode_copies(
        mix_sources(docs_df, [1], total_share=1.3, most_epochs=2)
    )
    assert Counter(
        (row.epoch, row.taken, *split(row.text)) for row in copies_df.collect()
    ) == {
        (0, 130_000, *words): 4,
        (1, 130_000, *words[:30_000]): 4,
    }


def test_sample_data_meets_source_targets_to_nearest_word(spark, sample_folder):
    totals_df = (
        source_mix_report(spark, sample_folder).groupBy("source", "target").sum("taken")
    )
    assert all(abs(taken - target) <= 0.5 for _, target, taken in totals_df.collect())


def test_handles_null_empty_long_and_duplicate_texts(spark):
    texts = [None, "", "x y", "x y", "w " * 100_000]
    docs_df = documents(
        spark, texts, [0, None, 2, 2, 3], ["void", "void", "a", "a", "a"]
    )
    rows = mix_sources(
        with_clashing_columns(docs_df), [1], total_share=9, most_epochs=3
    ).collect()
    assert sorted(
        (row["size"], row.source_size, row.target, row.taken) for row in rows
    ) == [
        *[(0, 0, 0, 0)] * 2,
        *[(2, 100_004, 300_012, 6)] * 2,
        (100_000, 100_004, 300_012, 300_000),
    ]
    assert_columns_preserved(rows[0], "size", "copies")


def test_empty_input_returns_no_rows(spark):
    assert build_default_mix(documents(spark, [])).collect() == []
