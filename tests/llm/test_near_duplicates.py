"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import uuid

import numpy as np
import pytest

from gaugeline.llm import near_duplicates
from gaugeline.llm.contraction import find_component_roots
from gaugeline.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    link_near_duplicates,
)
from gaugeline.llm.skipping_join import SkippingJoin
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    random_text,
    random_words,
    with_clashing_columns,
)
from tests.support.compare import collect_sorted_tuples

SMALL_GROUPS = SimilarityConfig(group_sets=6)


def is_similar(left, right, threshold_percent=80):
    return bool(left) and 100 * len(left & right) >= threshold_percent * len(
        left | right
    )


def expected_classes(texts):
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - 4, bool(words)))
        shingle_sets.append({tuple(words[start : start + 5]) for start in starts})
    adjacency = [
        [i for i, right in enumerate(shingle_sets) if is_similar(left, right)]
        for left in shingle_sets
    ]
    roots = list(range(len(shingle_sets)))
    for _ in shingle_sets:
        roots = [
            min([root, *(roots[i] for i in neighbours)])
            for root, neighbours in zip(roots, adjacency)
        ]
    return [
        (i, len(shingle_sets[i]), roots[i], max(len(adjacency[i]) - 1, 0))
        for i in range(len(shingle_sets))
    ]


@pytest.fixture(scope="module")
def corpus():
    """Return texts with near-threshold clusters, one large cluster, duplicates and edge cases."""
    rng = random.Random(6)
    variants = [random_words(seed, rng.randrange(30, 200)) for seed in range(12)]
    for i in range(150):
        words = list(variants[0] if i % 3 == 0 else rng.choice(variants))
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(3)] = rng.choices(
                ["x", "y"], k=rng.randrange(3)
            )
        variants.append(words)
    texts = [" ".join(words) for words in variants]
    texts += [
        f"{random_text(50, 100)} {random_text(seed, rng.randrange(5, 25))}"
        for seed in range(60, 90)
    ]
    texts += [
        None,
        "",
        " ",
        "",
        "a b",
        "A\tB",
        "a b c",
        "É",
        "é",
        random_text(99, 14),
        random_text(99, 12),
    ]
    texts.append("a b b c")
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("percent", [30, 50, 80, 100])
def test_skipping_join_matches_brute_force(percent):
    rng = random.Random(percent)
    for _ in range(20):
        token_sets = [
            set(rng.sample(range(60), rng.randint(1, 40)))
            for _ in range(rng.randint(1, 6))
        ]
        for _ in range(40):
            token_sets.append(
                rng.choice(token_sets) ^ set(rng.sample(range(60), rng.randrange(5)))
                or {0}
            )
        join = SkippingJoin([np.array(list(tokens)) for tokens in token_sets], percent)
        assert sorted(
            (set_id, list(matches)) for set_id, matches in join.answers()
        ) == [
            (
                set_id,
                [
                    i
                    for i, other in enumerate(token_sets)
                    if is_similar(tokens, other, percent)
                ],
            )
            for set_id, tokens in enumerate(token_sets)
        ]


@pytest.mark.parametrize("links_at_once", [50, 1000])
def test_connected_components_are_independent_of_edge_partitioning(
    spark, links_at_once
):
    rng = random.Random(2)
    nodes = [(rng.randrange(-5, 40), rng.randbytes(16)) for _ in range(200)]
    chains = [nodes[:120], nodes[120:198], nodes[198:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    node_type = "struct<id long, digest binary>"
    edges_df = spark.createDataFrame(edges, f"node {node_type}, root {node_type}")
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert collect_sorted_tuples(
        find_component_roots(edges_df, links_at_once)
    ) == sorted(expected)


def test_components_and_link_counts_match_brute_force_across_tiles(
    spark, corpus, forced_skew
):
    linked_df = link_near_duplicates(documents(spark, corpus), SMALL_GROUPS)
    assert collect_sorted_tuples(linked_df) == expected_classes(corpus)


def test_components_match_brute_force_without_link_counts(spark, corpus):
    linked_df = link_near_duplicates(
        documents(spark, corpus), SMALL_GROUPS, count_links=False
    )
    assert collect_sorted_tuples(linked_df) == [
        row[:3] for row in expected_classes(corpus)
    ]


def test_reassigning_sets_from_hot_buckets_preserves_links(spark, corpus):
    linked_df = link_near_duplicates(
        documents(spark, corpus), SimilarityConfig(crowd_sets=8, crowd_homes=2)
    )
    assert collect_sorted_tuples(linked_df) == expected_classes(corpus)


def test_large_cluster_is_split_across_small_tiles(spark, monkeypatch, tmp_path):
    original_join_tile = near_duplicates._join_tile

    def join_tile_spy(tile, similarity):
        (tmp_path / f"{tile.num_rows}-{uuid.uuid4().hex}").touch()
        return original_join_tile(tile, similarity)

    monkeypatch.setattr(near_duplicates, "_join_tile", join_tile_spy)
    cluster_df = documents(spark, [f"{random_text(1)} ending{i}" for i in range(800)])
    linked_df = link_near_duplicates(cluster_df, count_links=False)
    assert collect_sorted_tuples(linked_df, "component_id") == [(0,)] * 800
    tile_sizes = [
        int(marker_file.name.partition("-")[0]) for marker_file in tmp_path.iterdir()
    ]
    assert max(tile_sizes) < 800 / 5 and sum(tile_sizes) < 800 * 2.5


def test_rows_with_duplicate_or_null_ids_are_separate_documents(spark):
    long_text = random_text(1, 40_000)
    docs_df = documents(
        spark,
        [long_text, long_text, f"{long_text} x", "b", "c"],
        ids=[7, 7, None, 7, None],
    )
    assert collect_sorted_tuples(
        link_near_duplicates(docs_df), "doc_id", "component_id", "n_links"
    ) == [
        (None, None, 0),
        (None, 7, 2),
        (7, 7, 0),
        (7, 7, 2),
        (7, 7, 2),
    ]


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    texts = [
        random_text(1),
        random_text(1),
        f"{random_text(1)} x",
        random_text(2),
        None,
        None,
    ]
    docs_df = with_clashing_columns(documents(spark, texts, ids=[3, 3, 4, None, 5, 6]))
    rows = drop_near_duplicates(docs_df).collect()
    assert sorted(row.doc_id or 0 for row in rows) == [0, 3, 5, 6]
    assert_columns_preserved(rows[0])


def test_empty_input_returns_no_rows(spark):
    assert link_near_duplicates(documents(spark, [])).collect() == []
