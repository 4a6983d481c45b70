"""Tests for exact deduplication against a persistent digest index."""

import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest

from gaugeline.llm.exact_duplicates import (
    DigestIndex,
    deduplicate,
    drop_exact_duplicates,
)
from gaugeline.workspace import stage
from tests.llm.corpora import assert_columns_preserved, documents, with_clashing_columns
from tests.support.compare import collect_sorted_tuples

VERDICT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


@pytest.fixture
def index(spark, tmp_path):
    with DigestIndex(spark, str(tmp_path / "index"), buckets=3) as digest_index:
        yield digest_index


def test_deduplication_matches_brute_force_on_skewed_data(spark, index, forced_skew):
    rng = random.Random(11)
    fragments = ["a", "b", "😀", "\xa0", " ", "\t", "\n", "\x0b", "\x0c", "\r", "\x1c"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(200)]
    texts += ["x y"] * 100 + [
        None,
        "z" * 500_000,
        "z" * 499_999 + " z",
        "z" * 499_999 + "y",
    ]
    rng.shuffle(texts)
    digests = [
        hashlib.sha256(b"".join((text or "").encode().split())).digest()
        for text in texts
    ]
    expected = []
    for doc_id, digest in enumerate(digests):
        group = [
            other_id
            for other_id, other_digest in enumerate(digests)
            if other_digest == digest
        ]
        keep_id = min(group, key=lambda other_id: -len(texts[other_id] or ""))
        expected.append((doc_id, keep_id, len(group), doc_id == keep_id, digest))
    assert (
        collect_sorted_tuples(
            deduplicate(documents(spark, texts), index), *VERDICT_COLUMNS, "digest"
        )
        == expected
    )


def test_indexed_documents_take_precedence_and_reruns_are_idempotent(spark, tmp_path):
    index_dir = tmp_path / "it's lasting"
    first_df = documents(spark, ["a", "b", "b "], ids=[5, 6, 7])
    second_df = documents(spark, [" a ", "c", "c", "a"], ids=[1, 2, 3, 4])
    results = []
    for batch_df, buckets in ((first_df, 2), (second_df, 7), (second_df, None)):
        with DigestIndex(spark, str(index_dir), buckets) as index:
            results.append(
                collect_sorted_tuples(deduplicate(batch_df, index), *VERDICT_COLUMNS)
            )
            entries = collect_sorted_tuples(index.entries(), "keep_id")
    assert results[0] == [(5, 5, 1, True), (6, 7, 2, False), (7, 7, 2, True)]
    assert results[1] == [
        (1, 5, 2, False),
        (2, 2, 2, True),
        (3, 2, 2, False),
        (4, 5, 2, False),
    ]
    assert (results[2], entries, index.buckets) == (results[1], [(2,), (5,), (7,)], 2)
    assert not any(
        table.name.startswith("digest_index") for table in spark.catalog.listTables()
    )


def test_reingested_indexed_document_is_kept_over_longer_duplicate(spark, index):
    deduplicate(documents(spark, ["a", "b"], ids=[5, None]), index)
    next_batch_df = documents(
        spark, [" a ", "a", "a", "b", " b"], ids=[1, 5, 5, None, 2]
    )
    assert collect_sorted_tuples(
        deduplicate(next_batch_df, index), "doc_id", "keep_id", "kept"
    ) == [
        (None, None, True),
        (1, 5, False),
        (2, None, False),
        (5, 5, False),
        (5, 5, True),
    ]


def test_compaction_preserves_entries_and_writes_one_file_per_bucket(
    spark, index, tmp_path
):
    for start in (0, 30):
        ids_df = spark.range(start, start + 50)
        index.add(
            ids_df.selectExpr("unhex(sha2(string(id), 256)) AS digest", "id AS keep_id")
        )
    with index.compact_into(str(tmp_path / "compact"), buckets=2) as compacted:
        assert collect_sorted_tuples(compacted.entries()) == collect_sorted_tuples(
            index.entries()
        )
    assert len(list(tmp_path.glob("compact/part-*"))) == 2


def test_index_is_bucketed_sorted_and_not_shuffled_in_joins(
    spark, index, tmp_path, capsys
):
    for start in (0, 50):
        deduplicate(
            documents(spark, [str(i) for i in range(start, start + 100)]), index
        )
    digests_per_file = [
        pq.read_table(path)["digest"].to_pylist()
        for path in tmp_path.glob("index/part-*")
    ]
    assert (
        len(digests_per_file) == 2 * index.buckets
        and sum(map(len, digests_per_file)) == 150
    )
    assert all(digests == sorted(digests) for digests in digests_per_file)

    index.joined(stage(index.entries()), "anti").explain()
    plan = capsys.readouterr().out
    assert re.search("SortMergeJoin.*LeftAnti", plan) and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_keeps_one_row_per_duplicate_group_and_preserves_columns(spark, index):
    texts = ["a b", "a b", "ab", "c", "c", "d", None, ""]
    ids = [1, 1, 1, None, 2, None, 4, 3]
    docs_df = with_clashing_columns(documents(spark, texts, ids))
    assert deduplicate(docs_df, index).filter("kept").count() == 4
    deduplicated_df = drop_exact_duplicates(docs_df, index)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (None, "d"),
        (1, "a b"),
        (2, "c"),
        (3, ""),
    ]
    assert_columns_preserved(deduplicated_df.first())


def test_empty_input_returns_no_rows(spark, index):
    assert drop_exact_duplicates(documents(spark, []), index).collect() == []
    assert index.entries().collect() == []
