"""Test token alignment against the output of both tokenizers and brute-force token pair counts."""

import hashlib
import random
from collections import Counter
from itertools import accumulate, pairwise, product

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gaugeline.llm.merge_path import find_group_bounds
from gaugeline.llm.plans import ALIGNED_TOKENIZERS, read_table, token_alignment_report
from gaugeline.llm.segments import get_tokenizer_path
from gaugeline.llm.token_alignment import GROUP_END_FLAG, align_tokens, unpack_tokens
from gaugeline.llm.token_links import count_links, score_links
from gaugeline.workspace import stage
from tests.llm.corpora import (
    assert_columns_preserved,
    sort_by_id,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support.compare import collect_sorted_tuples

TEXT_FRAGMENTS = [
    "the",
    " pump",
    "ing",
    " ",
    "   ",
    "\n",
    "\t",
    ".",
    "'s",
    "2026",
    "é",
    "漢字",
    "😀",
    "\0",
]
TEXT_FRAGMENTS += [
    "<|endoftext|>",
    "<s>",
    "<unk>",
    "<0x41>",
    "\xa0",
    "　",
    "ﬁ",
    "====",
    "\r\n",
    "\xad",
]


@pytest.fixture(scope="module")
def paths():
    return [get_tokenizer_path(name) for name in ALIGNED_TOKENIZERS]


@pytest.fixture(scope="module")
def groups_of(paths):
    """Return a function that splits a text into aligned groups of (A token IDs, B token IDs)."""
    tokenizer_a = Tokenizer.from_file(paths[0])
    tokenizer_b = SentencePieceProcessor(model_file=paths[1])
    tokenizer_a.encode_special_tokens = True

    def get_piece_bytes(token_id):
        piece = tokenizer_b.id_to_piece(token_id)
        is_byte = tokenizer_b.is_byte(token_id)
        return (
            bytes.fromhex(piece[3:5]) if is_byte else piece.replace("▁", " ").encode()
        )

    def compute_groups(text):
        ids_b = tokenizer_b.encode(text or "")
        if not text or b"".join(map(get_piece_bytes, ids_b)) != f" {text}".encode():
            return []
        encoded = tokenizer_a.encode(f" {text}", add_special_tokens=False)
        ids_a = encoded.ids
        token_sequences = [encoded.tokens, map(get_piece_bytes, ids_b)]
        offset_index_a, offset_index_b = (
            {
                end: count
                for count, end in enumerate(accumulate(map(len, tokens), initial=0))
            }
            for tokens in token_sequences
        )
        return [
            (
                ids_a[offset_index_a[start] : offset_index_a[end]],
                ids_b[offset_index_b[start] : offset_index_b[end]],
            )
            for start, end in pairwise(
                sorted(offset_index_a.keys() & offset_index_b.keys())
            )
        ]

    return compute_groups


def expected_report(groups_by_doc):
    links_by_doc = [
        [pair for a, b in groups for pair in product(a, b)] for groups in groups_by_doc
    ]
    counts = Counter(pair for links in links_by_doc for pair in set(links))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    for groups, links in zip(groups_by_doc, links_by_doc):
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        yield (
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(links),
            sum(counts[pair] == max_counts[pair[0]] for pair in links),
            sum(counts[pair] for pair in links),
            serialized and hashlib.sha256(serialized.encode()).hexdigest(),
        )


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(13)
    generated = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(300)
    ]
    return [
        *generated,
        *generated[:3],
        None,
        "",
        " ",
        "a▁b",
        "a" * 3001,
        random_text(1, 200_000),
        "▁",
    ]


@pytest.mark.parametrize("piece_steps", [1, 2, 7, 1000])
def test_partitioned_merge_finds_exactly_the_shared_end_offsets(piece_steps):
    rng = np.random.default_rng(piece_steps)
    for density_a, density_b in product([0, 0.05, 0.5, 1], repeat=2):
        ends_a, ends_b = (
            np.append(np.flatnonzero(rng.random(200) < density) + 1, 201)
            for density in (density_a, density_b)
        )
        _, indices_a, indices_b = np.intersect1d(ends_a, ends_b, return_indices=True)
        bounds = find_group_bounds(ends_a, ends_b, piece_steps)
        assert [list(side_bounds) for side_bounds in bounds] == [
            [0, *indices_a + 1],
            [0, *indices_b + 1],
        ]
    assert [
        list(side_bounds)
        for side_bounds in find_group_bounds(ends_a[:0], ends_b[:0], piece_steps)
    ] == [[0], [0]]


def test_report_matches_brute_force_on_edge_case_texts(
    spark, tmp_path, texts, groups_of
):
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = [
        tuple(row)[1:]
        for row in sort_by_id(token_alignment_report(spark, str(tmp_path)))
    ]
    assert actual == list(expected_report(list(map(groups_of, texts))))


def test_report_matches_brute_force_on_sample_data(spark, sample_folder, groups_of):
    groups_by_doc = [
        groups_of(row.text) for row in sort_by_id(read_table(spark, sample_folder))
    ]
    actual = [
        tuple(row)[1:]
        for row in sort_by_id(token_alignment_report(spark, sample_folder))
    ]
    assert actual == list(expected_report(groups_by_doc))


def test_scores_are_independent_of_broadcast_pair_count(
    spark, paths, texts, groups_of, forced_skew
):
    aligned_df = stage(align_tokens(documents(spark, texts[:300]), *paths))
    counts_df = stage(count_links(aligned_df))
    expected = [row[4:6] for row in expected_report(list(map(groups_of, texts[:300])))]
    for n_broadcast_pairs in (0, 60):
        rows = sort_by_id(score_links(aligned_df, counts_df, n_broadcast_pairs))
        assert [(row.n_best, row.count_sum) for row in rows] == expected


def test_unpack_tokens_returns_token_ids_and_group_indices(
    spark, paths, texts, groups_of
):
    aligned_df = align_tokens(documents(spark, texts), *paths)
    unpacked_df = unpack_tokens(aligned_df.withColumnRenamed("n_a", "ids_a"))
    for row, groups in zip(sort_by_id(unpacked_df), map(groups_of, texts), strict=True):
        for side, actual in enumerate(
            [zip(row.ids_a, row.groups_a), zip(row.ids_b, row.groups_b)]
        ):
            assert list(actual) == [
                (token_id, i) for i, ids in enumerate(groups) for token_id in ids[side]
            ]
    nulls_df = spark.createDataFrame([(None, None)], "tokens_a binary, tokens_b binary")
    assert collect_sorted_tuples(unpack_tokens(nulls_df)) == [([], [], [], [])]
    assert unpack_tokens(nulls_df.limit(0)).collect() == []


def test_large_group_expands_only_distinct_pairs(spark):
    def pack_group(*ids):
        return np.array([*ids[:-1], ids[-1] | GROUP_END_FLAG], "<u4").tobytes()

    rows = [
        (
            0,
            pack_group(1) + pack_group(*[1] * 10**6, 2),
            pack_group(7) + pack_group(*[7] * 10**6),
        )
    ]
    rows.append((1, pack_group(2), pack_group(7, 8)))
    aligned_df = spark.createDataFrame(
        rows, "doc_id long, tokens_a binary, tokens_b binary"
    )
    counts_df = count_links(aligned_df)
    assert collect_sorted_tuples(counts_df) == [
        (1, 7, 1, True),
        (2, 7, 2, True),
        (2, 8, 1, False),
    ]
    assert collect_sorted_tuples(score_links(aligned_df, counts_df)) == [
        (0, 10**12 + 10**6 + 1, 10**12 + 2 * 10**6 + 1),
        (1, 1, 3),
    ]


def test_preserves_extra_columns_and_handles_empty_input(spark, paths):
    docs_df = with_clashing_columns(
        documents(spark, ["Hello 12", "Hello 12"], ids=[None, None])
    )
    aligned_df = align_tokens(docs_df, *paths, as_text=True)
    first, second = score_links(aligned_df, count_links(aligned_df)).collect()
    assert first == second and (first.n_links, first.count_sum) == (4, 8)
    assert first.groups == "18435|22557;1105|28705,28740,28750"
    assert_columns_preserved(first, "n_a", "n_best", "groups")
    empty_df = align_tokens(documents(spark, []), *paths)
    assert score_links(empty_df, count_links(empty_df)).collect() == []
