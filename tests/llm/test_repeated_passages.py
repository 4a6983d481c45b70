"""Test repeated passage removal against a brute-force index of all sliding windows."""

import random

import pytest

from gaugeline.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpora import (
    assert_columns_preserved,
    sort_by_id,
    documents,
    random_text,
    split,
    with_clashing_columns,
)


def expected_kept_words(ids, texts, window):
    min_id_by_ngram = {}
    for doc_id, words in sorted(zip(ids, map(split, texts))):
        for i in range(len(words) - window + 1):
            min_id_by_ngram.setdefault(tuple(words[i : i + window]), doc_id)
    for doc_id, words in zip(ids, map(split, texts)):
        starts = range(len(words) - window + 1)
        duplicate_starts = [
            i for i in starts if min_id_by_ngram[tuple(words[i : i + window])] < doc_id
        ]
        removed_positions = {
            i + offset for i in duplicate_starts for offset in range(window)
        }
        kept_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), kept_words


def assert_matches_reference(spark, ids, texts, window, **options):
    rows = remove_repeated_passages(
        documents(spark, texts, ids), window, **options
    ).collect()
    actual = [(row.doc_id, row.n_words, row.n_removed, split(row.text)) for row in rows]
    assert sorted(actual) == sorted(expected_kept_words(ids, texts, window))
    assert any(0 < row.n_removed < row.n_words for row in rows)


@pytest.mark.parametrize(("window", "anchor_words"), [(9, 2), (7, 7)])
def test_frequent_repeats_with_duplicate_ids_match_brute_force(
    spark, window, anchor_words
):
    rng = random.Random(window)
    words = ["a", "é", "quite-a-long-word-indeed"]
    separators = [" ", "\n", " \t "]
    texts = [
        "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(90))
        )
        for _ in range(80)
    ]
    ids = [rng.randrange(-20, 40) for _ in texts]
    ids, texts = ids + ids[:9] + [1, 2], texts + texts[:9] + [None, ""]
    assert_matches_reference(spark, ids, texts, window, anchor_words=anchor_words)


def test_skewed_passages_and_long_texts_match_brute_force(spark, forced_skew):
    shared_passage = random_text(0, 60)
    long_text = random_text(1, 20_000)
    texts = [
        f"{random_text(seed // 2, 10)} {shared_passage} {random_text(100 + seed, 30)}"
        for seed in range(4, 60)
    ]
    texts += [
        long_text,
        long_text.replace("ggg", "x"),
        "la " * 5000,
        "oh " + "la " * 70,
        random_text(1, 49),
    ]
    assert_matches_reference(spark, range(len(texts)), texts, window=50)


def test_preserves_remaining_whitespace_and_skips_null_ids(spark):
    texts = ["a b c", " x\ty a  b\nc\n\nz a b c", "x y a b c", None]
    docs_df = with_clashing_columns(documents(spark, texts, ids=[1, 2, None, 3]))
    rows = sort_by_id(remove_repeated_passages(docs_df, window=3).fillna(0, ["doc_id"]))
    assert [row.text for row in rows] == ["x y a b c", "a b c", " x\ty z ", None]
    assert [tuple(span) for span in rows[2].removed] == [(2, 5), (6, 9)]
    assert_columns_preserved(rows[2], "n_words")


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
