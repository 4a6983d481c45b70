"""Merkle manifest of a corpus: a root that commits to every row, and an inclusion proof per row.

Each group of rows, such as a language, has its own tree. The roots of these trees, the subroots,
are the leaves of a top tree. Every node is labelled with the interval of leaf ranks it covers, so
nodes need no pointers. A node's parent is the node on the next level that contains its interval,
and its siblings are the children in the rest of the parent's interval on either side.

Digests are SHA-256 in lowercase hex. An inner node hashes its children's concatenated digests.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    inline,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    sha2,
    sort_array,
    struct,
)

from gaugeline.functions.payloads import build_struct
from gaugeline.llm.columns import select_with_passthrough, restore_passthrough
from gaugeline.llm.execution import materialise
from gaugeline.skew.lookup import lookup
from gaugeline.skew.numbering import with_sorted_index
from gaugeline.workspace import stage

_PROOF_TYPE = "array<struct<before: string, after: string>>"
_CHILDREN_TYPE = "array<struct<start: long, end: long, digest: string>>"
_NODE_KEY = ["tree", "start", "end"]


@dataclass(frozen=True)
class ManifestLayout:
    """Manifest configuration: the ``columns`` hashed per leaf, the grouping column and the fanout."""

    columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    group_by: str = "lang"
    fanout: int = 8

    def __post_init__(self) -> None:
        if self.fanout < 2:
            raise ValueError("fanout must be at least 2")

    def leaf(self) -> Column:
        """Return the row digest. Each value is encoded as its byte length, a colon and its text."""
        values = [col(name).cast("string") for name in self.columns]
        length_prefixed = [
            concat(octet_length(value), lit(":"), value) for value in values
        ]
        return _hash_concat(*[coalesce(value, lit("-")) for value in length_prefixed])


def build_manifest(
    docs: DataFrame, layout: ManifestLayout = ManifestLayout()
) -> DataFrame:
    """Build all nodes: ``in_top_tree``, ``tree``, ``level``, ranks ``start`` to ``end``, ``digest``.

    Level 0 holds the leaves with their ``doc_id`` or, in the top tree, the subroots with their
    ``subtree`` name. Inner nodes have their ``children``. Store the result partitioned by level.

    Leaves are sorted by id, nulls first, then by digest. Duplicate rows each get a leaf. Subroots
    are sorted by the bytes of their group, nulls first. The last node of a level may have a single
    child, and a tree's only leaf is its own subroot. A null is encoded as a dash to distinguish it
    from an empty string, and texts of any length are hashed in full. Columns outside the layout are
    ignored. Empty input gives an empty manifest.
    """
    return _build_manifest_from_leaves(_hash_leaves(docs, layout), layout)


def update_manifest(
    manifest: DataFrame,
    added: DataFrame,
    withdrawn: DataFrame | None = None,
    layout: ManifestLayout = ManifestLayout(),
) -> DataFrame:
    """Return the manifest after deleting the ids in ``withdrawn`` and then inserting ``added``.

    The result equals a full rebuild, but only the added texts are read; existing leaves are reused.
    To replace a row, withdraw its id and add it again. Withdrawing an id, including null, deletes
    all its rows. Unknown or duplicate ids are harmless. Either DataFrame may be empty.
    """
    new_leaves = _hash_leaves(added, layout)
    retained_leaves = _get_leaves(manifest)
    if withdrawn is not None:
        retained_leaves = _join_leaves_by_id(retained_leaves, withdrawn, "anti")
    return _build_manifest_from_leaves(
        new_leaves.unionByName(retained_leaves.select(new_leaves.columns)), layout
    )


def extract_manifest_subset(
    manifest: DataFrame, docs: DataFrame, layout: ManifestLayout = ManifestLayout()
) -> DataFrame:
    """Return the nodes needed to prove the ids in ``docs``: leaves, ancestors and the top tree.

    Proofs and audits accept a subset in place of the full manifest and yield the same root, at a
    cost that depends only on the subset's size, so it can be shipped with part of the corpus. A
    subset cannot be updated. Ids match as in ``update_manifest``, and other columns of ``docs`` are
    ignored.
    """
    nodes = manifest.filter("NOT in_top_tree")
    ancestors = [
        build_struct(
            level=lit(level),
            start=_level_bucket("start", level, layout) * layout.fanout**level,
        )
        for level in range(_get_tree_height(nodes) + 1)
    ]
    leaves = _join_leaves_by_id(_get_leaves(manifest), docs, "semi")
    node_keys = stage(leaves.select("tree", inline(array(*ancestors))).distinct())
    return manifest.filter("in_top_tree").unionByName(
        nodes.join(node_keys, node_keys.columns, "semi")
    )


def get_manifest_root(manifest: DataFrame) -> str | None:
    """Return the Merkle root of the whole corpus, or None if the corpus is empty."""
    return (
        manifest.filter("in_top_tree AND start = 0")
        .agg(max_by("digest", "end"))
        .first()[0]
    )


def build_inclusion_proofs(
    manifest: DataFrame, layout: ManifestLayout = ManifestLayout()
) -> DataFrame:
    """Return ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` for each leaf.

    A proof has one step per ancestor, ordered bottom-up, with the digests of the siblings
    ``before`` and ``after`` the path.
    """
    return _attach_proofs(_get_leaves(manifest), manifest, layout)


def compute_proof_root(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf digest and its proof."""
    return aggregate(
        proof, leaf, lambda acc, step: _hash_concat(step["before"], acc, step["after"])
    )


def audit_corpus(
    manifest: DataFrame, docs: DataFrame, layout: ManifestLayout = ManifestLayout()
) -> DataFrame:
    """Verify a copy of the corpus against the manifest.

    Returns the output of ``build_inclusion_proofs`` with three more columns. ``found_leaf`` is the
    digest of the row with the leaf's id, ``folded_root`` is the root recomputed from it, and
    ``verified`` is whether that equals ``root``. A missing row gives two nulls and false. If several
    rows share an id, including null, an unchanged one is used, or else the smallest digest.
    """
    hashed = docs.select(_null_safe_id_key(), layout.leaf().alias("digest"))
    actual_digests = materialise(docs.sparkSession, lambda: hashed)
    distinct_digests = actual_digests.distinct().withColumn("intact", col("digest"))
    min_digest_by_id = actual_digests.groupBy("id").agg(F.min("digest").alias("other"))

    leaves = _get_leaves(manifest)
    matched = lookup(
        leaves.select("*", _null_safe_id_key()),
        distinct_digests,
        ["id", "digest"],
        _NODE_KEY,
    )
    matched = lookup(matched, min_digest_by_id, ["id"], _NODE_KEY)
    found_leaves = matched.select(
        *leaves.columns, coalesce("intact", "other").alias("found_leaf")
    )
    recomputed = _attach_proofs(found_leaves, manifest, layout).withColumn(
        "folded_root", compute_proof_root(col("found_leaf"), col("proof"))
    )
    return recomputed.withColumn("verified", col("folded_root").eqNullSafe(col("root")))


def find_unlisted_rows(
    manifest: DataFrame, docs: DataFrame, layout: ManifestLayout = ManifestLayout()
) -> DataFrame:
    """Return the rows added or changed since the manifest was built, with all their columns."""
    hashed = select_with_passthrough(docs, digest=layout.leaf())
    return restore_passthrough(
        hashed.join(_get_leaves(manifest).select("digest").distinct(), "digest", "anti")
    )


def _hash_concat(*cols: Column) -> Column:
    return sha2(concat(*cols), 256)


def _level_bucket(start_col: str, level: int, layout: ManifestLayout) -> Column:
    """Return the start rank's bucket at ``level``. A node can only contain nodes in its bucket."""
    return call_function("div", col(start_col), lit(layout.fanout**level))


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _get_leaves(manifest: DataFrame) -> DataFrame:
    return manifest.filter("NOT in_top_tree AND level = 0").select(
        *_NODE_KEY, "digest", "doc_id"
    )


def _get_tree_height(nodes: DataFrame) -> int:
    return nodes.filter("level > 0").agg(F.max("level")).first()[0] or 0


def _null_safe_id_key() -> Column:
    """Return ``doc_id`` as a null-safe join key."""
    return concat_ws("", "doc_id").alias("id")


def _join_leaves_by_id(leaves: DataFrame, docs: DataFrame, how: str) -> DataFrame:
    ids = stage(docs.select(_null_safe_id_key()).distinct())
    return lookup(
        leaves.select("*", _null_safe_id_key()), ids, ["id"], _NODE_KEY, how
    ).drop("id")


def _hash_leaves(docs: DataFrame, layout: ManifestLayout) -> DataFrame:
    tree = coalesce(concat(lit("="), col(layout.group_by).cast("string")), lit(""))
    return docs.select(tree.alias("tree"), "doc_id", layout.leaf().alias("digest"))


def _build_manifest_from_leaves(leaves: DataFrame, layout: ManifestLayout) -> DataFrame:
    nodes = _build_tree_levels(
        materialise(leaves.sparkSession, lambda: leaves), ["doc_id", "digest"], layout
    )
    leftmost = nodes.filter("start = 0").groupBy(col("tree").alias("subtree"))
    subroots = leftmost.agg(max_by("digest", "end").alias("digest")).withColumn(
        "tree", lit("")
    )
    top_tree = _build_tree_levels(stage(subroots), ["subtree"], layout)
    tiers = [
        tier.withColumn("in_top_tree", lit(tier is top_tree))
        for tier in (nodes, top_tree)
    ]
    return _union_all(tiers)


def _build_tree_levels(
    leaves: DataFrame, order: list[str], layout: ManifestLayout
) -> DataFrame:
    """Build all tree levels from the leaves. No shuffle key has more than ``fanout`` rows."""
    # Add a unique tiebreaker so that range partitioning can spread identical leaves.
    numbered = leaves.withColumn("copy", monotonically_increasing_id())
    ranked = with_sorted_index(numbered, ["tree"], [*order, "copy"], "start").drop(
        "copy"
    )
    levels = [stage(ranked.withColumn("end", col("start") + 1))]
    max_leaf_count = levels[0].agg(F.max("end")).first()[0] or 0
    children = sort_array(collect_list(struct("start", "end", "digest")))
    while layout.fanout ** (len(levels) - 1) < max_leaf_count:
        bucket = _level_bucket("start", len(levels), layout).alias("bucket")
        parents = (
            levels[-1]
            .groupBy("tree", bucket)
            .agg(
                F.min("start").alias("start"),
                F.max("end").alias("end"),
                _hash_concat(array_join(children["digest"], "")).alias("digest"),
                children.alias("children"),
            )
        )
        # The only node on a level is the root of its tree, so it gets no parent.
        levels.append(
            stage(parents.filter("start > 0 OR size(children) > 1").drop("bucket"))
        )
    levels[0] = levels[0].withColumn("children", lit(None).cast(_CHILDREN_TYPE))
    return _union_all(
        [nodes.withColumn("level", lit(level)) for level, nodes in enumerate(levels)]
    )


def _attach_proofs(
    leaves: DataFrame, manifest: DataFrame, layout: ManifestLayout
) -> DataFrame:
    top_tree = manifest.filter("in_top_tree")
    subroots = top_tree.filter("level = 0").select(*_NODE_KEY, "digest", "subtree")
    subroot_paths = _with_merkle_paths(subroots, top_tree, layout).select(
        "subtree", "apex", "proof"
    )
    leaf_paths = _with_merkle_paths(leaves, manifest.filter("NOT in_top_tree"), layout)
    full_paths = lookup(
        leaf_paths,
        stage(subroot_paths.toDF("tree", "root", "crown")),
        ["tree"],
        ["start"],
    )
    return full_paths.select(
        *[name for name in leaves.columns if name not in (*_NODE_KEY, "digest")],
        col("digest").alias("leaf"),
        col("apex").alias("subroot"),
        "root",
        concat("proof", "crown").alias("proof"),
    )


def _with_merkle_paths(
    leaves: DataFrame, nodes: DataFrame, layout: ManifestLayout
) -> DataFrame:
    """Add each leaf's ``apex`` (the root of its own tree) and the ``proof`` up to that root.

    Ancestors are joined top-down, so no join key has more than ``fanout`` rows, and only the paths
    of inner nodes, a fraction of the total, are shuffled.
    """
    inner_nodes = nodes.select(*_NODE_KEY, "digest", "children", "level")
    height = _get_tree_height(nodes)
    levels = [
        leaves,
        *(inner_nodes.filter(col("level") == level + 1) for level in range(height)),
    ]
    empty_proof = array().cast(_PROOF_TYPE)
    paths = levels.pop().withColumns({"apex": col("digest"), "proof": empty_proof})

    start = col("start")
    end = col("end")
    parent_children = col("parent.children")
    proof_step = build_struct(
        before=array_join(
            F.filter(parent_children, lambda child: child["end"] <= start)["digest"], ""
        ),
        after=array_join(
            F.filter(parent_children, lambda child: child["start"] >= end)["digest"], ""
        ),
    )
    inherited_cols = {
        "apex": coalesce("parent.apex", "digest"),
        "proof": coalesce(array_prepend("parent.proof", proof_step), empty_proof),
    }
    while levels:
        is_parent = [
            col("tree") == col("parent.tree"),
            _level_bucket("start", len(levels), layout)
            == _level_bucket("parent.start", len(levels), layout),
            (col("parent.start") <= start) & (end <= col("parent.end")),
        ]
        parents = paths.select(
            struct(*_NODE_KEY, "children", "apex", "proof").alias("parent")
        )
        paths = (
            levels.pop()
            .join(parents, is_parent, "left")
            .withColumns(inherited_cols)
            .drop("parent")
        )
    return paths
