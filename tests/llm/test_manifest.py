"""Tests for the Merkle manifest against a pure-Python reference implementation."""

import random

import pyarrow as pa
import pytest

from gaugeline.llm.manifest import (
    ManifestLayout,
    audit_corpus,
    build_manifest,
    build_inclusion_proofs,
    extract_manifest_subset,
    get_manifest_root,
    find_unlisted_rows,
    update_manifest,
)
from gaugeline.workspace import stage
from tests.llm import merkle
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    assert_columns_preserved,
    documents,
    with_clashing_columns,
)
from tests.support.compare import collect_dicts, collect_sorted_tuples


def table(spark, rows):
    return spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENT_SCHEMA))


@pytest.fixture(scope="module")
def rows():
    """Return rows with edge-case group sizes, nulls, a long text, and duplicate IDs and rows."""
    rng = random.Random(12)
    group_sizes = {
        None: 9,
        "": 1,
        "en": 73,
        "de": 8,
        "～": 2,
        "😀": 17,
        "Z": 1,
        "a": 1,
        "b": 1,
    }
    records = [
        {
            "doc_id": rng.choice([rng.randrange(-50, 500)] * 20 + [None, 7]),
            "text": rng.choice([None, "", "-", "1:é", "Text"]),
            "lang": lang,
            "source": rng.choice([None, "web"]),
            "n_chars": rng.choice([None, -1, 4]),
        }
        for lang, size in group_sizes.items()
        for _ in range(size)
    ]
    records[0]["text"] = "😀 long" * 100_000
    return rng.sample(records, len(records)) + records[20:21] * 56


@pytest.mark.parametrize("fanout", [3, 8])
def test_proofs_match_reference_implementation(request, spark, rows, tmp_path, fanout):
    if fanout == 8:
        request.getfixturevalue("forced_skew")
    layout = ManifestLayout(fanout=fanout)
    manifest_df = build_manifest(with_clashing_columns(table(spark, rows)), layout)
    manifest_df.write.partitionBy("level").parquet(str(tmp_path / "manifest"))
    reloaded_df = spark.read.parquet(str(tmp_path / "manifest"))

    expected = sorted(
        (merkle.leaf(row), *rest) for row, *rest in merkle.build_proofs(rows, fanout)
    )
    proofs_df = build_inclusion_proofs(reloaded_df, layout)
    assert (
        collect_sorted_tuples(proofs_df, "leaf", "subroot", "root", "proof") == expected
    )
    assert get_manifest_root(reloaded_df) == expected[0][2]


@pytest.fixture(scope="module")
def sealed(spark, rows):
    return stage(build_manifest(table(spark, rows)))


def test_incremental_update_matches_full_rebuild(spark, rows, sealed, forced_skew):
    deleted = [*rows[:9], rows[20], rows[20], {"doc_id": None}, {"doc_id": 9999}]
    added = [
        {**rows[0], "text": "replaced"},
        {**rows[30], "lang": "new"},
        rows[31],
        rows[31],
    ]
    change_dfs = (
        with_clashing_columns(table(spark, batch)) for batch in (added, deleted)
    )
    updated_df = update_manifest(sealed, *change_dfs)

    deleted_ids = {row["doc_id"] for row in deleted}
    corpus = [row for row in rows if row["doc_id"] not in deleted_ids] + added
    expected = sorted(
        (merkle.leaf(row), *rest) for row, *rest in merkle.build_proofs(corpus)
    )
    assert (
        collect_sorted_tuples(
            build_inclusion_proofs(updated_df), "leaf", "subroot", "root", "proof"
        )
        == expected
    )


def test_subset_verifies_rows_against_full_manifest_root(spark, rows, sealed):
    doc_id_by_lang = {
        row["lang"]: row["doc_id"] for row in rows if rows.count(row) == 1
    }
    subset_ids = {None, *doc_id_by_lang.values()}
    docs_df = with_clashing_columns(
        table(spark, [row for row in rows if row["doc_id"] in subset_ids])
    )
    subset_df = stage(extract_manifest_subset(sealed, docs_df))

    proofs = [
        (row, *rest)
        for row, *rest in merkle.build_proofs(rows)
        if row["doc_id"] in subset_ids
    ]
    expected = sorted((merkle.leaf(row), *rest, True) for row, *rest in proofs)
    assert (
        collect_sorted_tuples(
            audit_corpus(subset_df, docs_df),
            "leaf",
            "subroot",
            "root",
            "proof",
            "verified",
        )
        == expected
    )
    assert subset_df.count() < sealed.count() / 2
    assert (
        extract_manifest_subset(sealed, docs_df.limit(0))
        .filter("NOT in_top_tree")
        .isEmpty()
    )


def test_audit_detects_modified_missing_and_added_rows(spark):
    docs_df = documents(
        spark, ["same", None, "lost", "x", "y", "z"], [0, 1, 2, 3, 3, None]
    )
    modified_df = documents(
        spark, ["same", "", "x", "Y", "z", "new"], [0, 1, 3, 3, None, 9]
    )
    manifest_df, modified_df = build_manifest(docs_df), with_clashing_columns(
        modified_df
    )
    audit_by_leaf = {
        row["leaf"]: row
        for row in collect_dicts(audit_corpus(manifest_df, modified_df))
    }
    unchanged, emptied, missing, x, y, z = (
        audit_by_leaf[merkle.leaf(row)] for row in collect_dicts(docs_df)
    )
    assert [row["verified"] for row in (unchanged, x, z, emptied, missing, y)] == [
        True
    ] * 3 + [False] * 3
    assert emptied["folded_root"] == merkle.compute_root_from_proof(
        merkle.leaf(collect_dicts(modified_df)[1]), extract_proof(emptied)
    )
    assert (missing["found_leaf"], missing["folded_root"]) == (None, None)

    unlisted_df = find_unlisted_rows(manifest_df, modified_df)
    assert collect_sorted_tuples(unlisted_df, "text") == [("",), ("Y",), ("new",)]
    assert_columns_preserved(unlisted_df.first())


def extract_proof(audit_row):
    return [(step["before"], step["after"]) for step in audit_row["proof"]]


def test_single_leaf_is_root_and_empty_manifest_has_no_root(spark):
    single_df = documents(spark, ["only"])
    empty_df = documents(spark, [])
    (row,) = audit_corpus(build_manifest(single_df), single_df).collect()
    assert (row.subroot, row.root, row.proof, row.verified) == (
        row.leaf,
        row.leaf,
        [],
        True,
    )
    empty_manifest_df = build_manifest(empty_df)
    assert (
        get_manifest_root(empty_manifest_df) is None
        and audit_corpus(empty_manifest_df, single_df).collect() == []
    )
    assert get_manifest_root(update_manifest(empty_manifest_df, single_df)) == row.leaf
    assert update_manifest(
        build_manifest(single_df), empty_df, withdrawn=single_df
    ).isEmpty()
