"""Find exact Jaccard matches between documents' word shingle sets and cluster them.

Candidates come from prefix filtering: similar sets share at least one of their rarest shingles.
Shingle frequencies are first estimated from hashed counts, then recomputed exactly for sets that
end up in oversized blocks. The posting list of each prefix shingle is assigned to one block (the
``home`` column), chosen so that lists with the same sets usually share a block. A text is shuffled
once to each of its blocks, where the skipping join runs. Large blocks are split into groups, and
each task joins a tile of two groups. Exact duplicates count as one set, and matching pairs are
never emitted from a task.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    nullif,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from gaugeline.functions.payloads import build_struct
from gaugeline.llm.batches import to_list_array, sizes_to_offsets, make_text_udf
from gaugeline.llm.columns import text_digest, text_or_empty
from gaugeline.llm.contraction import find_component_roots
from gaugeline.llm.execution import materialise
from gaugeline.llm.key_filter import prefilter_by_keys, filter_kept_rows
from gaugeline.llm.shingles import rank_buckets, iter_shingle_sets
from gaugeline.llm.skipping_join import SkippingJoin, min_overlap
from gaugeline.session import shuffle_partitions
from gaugeline.skew.lookup import lookup
from gaugeline.workspace import stage

_NULL_ID_SENTINEL = 2**63 - 1
_NODE_TYPE = "struct<id long, digest binary>"
_SET_COLUMNS = ["node", "n_shingles", "copies"]

# Prefixes are extended by the minimum overlap divided by this value. Similar sets then share that
# many more prefix shingles, so each set can skip as many of its longest posting lists.
_SPARE_DIVISOR = 20

# Below this group size, per-tile startup overhead outweighs the benefit of smaller tiles.
_MIN_GROUP_SIZE = 16
# Children per group when groups are joined along a tree. Keeps link chains within a block short.
_TREE_FANOUT = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two texts are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``percent`` percent.

    The other fields only affect performance. ``group_sets`` and ``group_shingles`` limit the size
    of the groups in a large block. A block is oversized if it has more than ``crowd_sets`` sets, or
    if one of them belongs to more than ``crowd_homes`` blocks.
    """

    shingle_words: int = 5
    percent: int = 80
    group_sets: int = 2000
    group_shingles: int = 500_000
    crowd_sets: int = 4000
    crowd_homes: int = 16


def link_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Return only ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

    ``component_id`` is the smallest id in the connected component, and ``n_links`` counts the other
    rows linked to this one. The threshold is inclusive. Null texts and texts without words are never
    linked. Every row is a separate document, even if its id is duplicated or null; ``component_id``
    is null only if the component has no non-null id. A very long text is shingled in full and
    takes up a whole group.

    Counting has to visit every link between distinct texts. With ``count_links=False``, ``n_links``
    is omitted and a large, densely linked cluster of near duplicates is processed in linear time.
    """
    components = materialise(
        docs.sparkSession, lambda: _assign_components(docs, similarity, count_links)
    )
    component_id = nullif("root.id", lit(_NULL_ID_SENTINEL)).alias("component_id")
    return components.select(
        "doc_id", "n_shingles", component_id, *["n_links"] * count_links
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each component, and only one copy of repeated rows.

    Rows are selected by key, so the final filter does not shuffle documents without duplicates.
    """

    def build_keep_flags() -> DataFrame:
        is_kept = col("root") == _build_node(col("doc_id"), col("digest"))
        components = _assign_components(docs, similarity, count_links=False)
        return components.select(
            "doc_id", col("digest").alias("mark"), is_kept.alias("kept")
        )

    return filter_kept_rows(
        docs, text_digest(), materialise(docs.sparkSession, build_keep_flags)
    )


def _build_node(doc_id: Column, digest: Column) -> Column:
    return build_struct(id=coalesce(doc_id, lit(_NULL_ID_SENTINEL)), digest=digest)


def _assign_components(
    docs: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return each row's id, ``digest``, ``n_shingles``, ``n_links`` and ``root``.

    ``root`` is the smallest node in the row's connected component.
    """
    texts = docs.select(
        col("doc_id").cast("long"),
        text_digest().alias("digest"),
        text_or_empty().alias("text"),
    )
    prefixes = stage(_with_prefixes(texts, similarity))
    sets = (
        prefixes.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles", "spare")
        .agg(F.min("doc_id").alias("first_id"), count("*").alias("copies"))
        .withColumn("node", _build_node(col("first_id"), col("digest")))
    )
    candidates = _reblock_oversized(
        _collect_candidate_blocks(_assign_blocks(sets, prefixes)), texts, similarity
    )
    candidate_texts = stage(_join_texts(candidates, texts))
    block_members = candidate_texts.withColumns(
        {"home": explode("homes"), "is_settled": lit(False)}
    )

    group_counts = _compute_group_counts(
        block_members, similarity, all_meet=count_links
    )
    tile_results = stage(
        _join_tiles(block_members, group_counts, similarity, all_meet=count_links)
    )
    roots = find_component_roots(tile_results)
    if not count_links:
        roots = _complete_large_blocks(
            roots, block_members, group_counts.filter("open > 2"), similarity
        )
    link_counts = tile_results.groupBy("node").agg(F.sum("links").alias("links"))
    set_results = stage(
        sets.join(link_counts, "node", "left").join(roots, "node", "left")
    )
    return lookup(
        prefixes.select("doc_id", "digest"), set_results, ["digest"], ["doc_id"]
    ).select(
        "doc_id",
        "digest",
        coalesce("n_shingles", lit(0)).alias("n_shingles"),
        expr("coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links"),
        coalesce("root", "node", _build_node(col("doc_id"), col("digest"))).alias(
            "root"
        ),
    )


def _with_prefixes(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    shingle_words = similarity.shingle_words
    percent = similarity.percent
    bucket_ranks = texts.sparkSession.sparkContext.broadcast(
        rank_buckets(texts, shingle_words)
    )

    def compute_prefixes(chunk: pa.Array) -> pa.Array:
        sets = list(iter_shingle_sets(chunk, shingle_words, bucket_ranks.value))
        sizes = np.array([len(shingles) for shingles in sets])
        min_overlaps = min_overlap(sizes, percent)
        prefix_lengths = np.minimum(
            sizes, sizes - min_overlaps + 1 + min_overlaps // _SPARE_DIVISOR
        )
        prefixes = np.concatenate(
            [shingles[:length] for shingles, length in zip(sets, prefix_lengths)]
        )
        # The smallest possible matching set limits how many posting lists can be skipped.
        n_skippable = min_overlap(min_overlaps, percent) // _SPARE_DIVISOR
        fields = [
            sizes,
            n_skippable,
            to_list_array(prefixes.view(np.int64), sizes_to_offsets(prefix_lengths)),
        ]
        return pa.StructArray.from_arrays(fields, ["n_shingles", "spare", "prefix"])

    return_type = "struct<n_shingles long, spare long, prefix array<long>>"
    with_profile = texts.withColumn(
        "profile", make_text_udf(lambda: compute_prefixes, return_type)("text")
    )
    return with_profile.select("doc_id", "digest", "profile.*")


def _assign_blocks(sets: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Assign each set to the block (``home``) of each posting list in its ``prefix``.

    The ``spare`` longest lists are skipped. A list is first labelled with its leader, the set with
    the smallest key. It is then relabelled with the smallest label among the leader's own lists,
    which brings a cluster of near duplicates into the same block.
    """
    set_key = xxhash64("digest").alias("key")
    postings = prefixes.select(set_key, explode("prefix").alias("shingle"))
    shared_shingles = stage(
        postings.groupBy("shingle")
        .agg(
            F.min("key").alias("leader"),
            F.max("key").alias("last"),
            count("*").alias("length"),
        )
        .filter("leader < last")
        .drop("last")
    )
    posting_lists = (
        lookup(
            prefilter_by_keys(postings, shared_shingles, ["shingle"]),
            shared_shingles,
            ["shingle"],
            ["key"],
            "inner",
        )
        .groupBy("key")
        .agg(
            sort_array(collect_set(struct("length", "shingle", "leader"))).alias(
                "lists"
            )
        )
    )
    leaders = expr("array_distinct(slice(lists.leader, 1, size(lists) - spare))")
    set_leaders = stage(
        sets.select("*", set_key)
        .join(posting_lists, "key")
        .filter("size(lists) > spare")
        .select(*_SET_COLUMNS, "key", explode(leaders).alias("leader"))
    )
    leader_blocks = (
        set_leaders.groupBy("key").agg(F.min("leader")).toDF("leader", "home")
    )
    relabelled = lookup(set_leaders, leader_blocks, ["leader"], ["key"])
    return relabelled.select(*_SET_COLUMNS, coalesce("home", "leader").alias("home"))


def _collect_candidate_blocks(block_members: DataFrame) -> DataFrame:
    """Return one row per candidate set, with its sorted block ids in ``homes``."""
    return stage(
        block_members.groupBy(_SET_COLUMNS).agg(
            sort_array(collect_set("home")).alias("homes")
        )
    )


def _reblock_oversized(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop oversized blocks and reassign their sets using exact counts of all their shingles.

    As the corpus grows, hashed counts fail to identify more of the frequent shingles. Two sets that
    had to be compared in a dropped block are both reassigned, so no link is lost.
    """
    block_id = explode("homes").alias("home")
    by_block = candidates.select(size("homes").alias("n_homes"), block_id).groupBy(
        "home"
    )
    is_oversized = (count("*") > similarity.crowd_sets) | (
        F.max("n_homes") > similarity.crowd_homes
    )
    oversized_blocks = stage(
        by_block.agg(is_oversized.alias("is_crowded")).filter("is_crowded")
    )
    if oversized_blocks.isEmpty():
        return candidates

    block_members = lookup(
        candidates.select(*_SET_COLUMNS, block_id), oversized_blocks, ["home"], ["node"]
    )
    to_reassign = _join_texts(
        stage(block_members.filter("is_crowded").select(_SET_COLUMNS).distinct()), texts
    )
    full_sets = stage(_with_all_shingles(to_reassign, similarity))
    unchanged = block_members.filter("is_crowded IS NULL").select(*_SET_COLUMNS, "home")
    return _collect_candidate_blocks(
        unchanged.union(_assign_blocks(full_sets, full_sets))
    )


def _with_all_shingles(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Use each full shingle set as its prefix, so ``spare`` is the minimum overlap minus one."""

    def hash_shingles(chunk: pa.Array) -> pa.Array:
        hashes = list(iter_shingle_sets(chunk, similarity.shingle_words))
        return to_list_array(
            np.concatenate(hashes).view(np.int64),
            sizes_to_offsets(list(map(len, hashes))),
        )

    n_skippable = expr(f"(n_shingles * {similarity.percent} - 1) DIV 100 AS spare")
    prefix = make_text_udf(lambda: hash_shingles, "array<long>")("text").alias("prefix")
    return sets.select(*_SET_COLUMNS, "node.digest", n_skippable, prefix)


def _join_texts(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each set to the text of its lowest-id row, so its other copies are not shuffled."""
    join_keys = ["id", "digest"]
    keyed_sets = candidates.select("*", "node.*")
    keyed_texts = texts.select(
        coalesce("doc_id", lit(_NULL_ID_SENTINEL)).alias("id"), "digest", "text"
    )
    return (
        prefilter_by_keys(keyed_texts, keyed_sets, join_keys)
        .dropDuplicates(join_keys)
        .join(keyed_sets, join_keys)
        .drop(*join_keys)
    )


def _compute_group_counts(
    block_members: DataFrame, similarity: SimilarityConfig, all_meet: bool
) -> DataFrame:
    """Compute how many groups to split each block's ``open`` and ``settled`` sets into.

    A tile gets about one partition's share of all sets or, with ``all_meet``, of all pairs. Each
    block's parallelism is therefore proportional to its share of the work.
    """
    load = least(col("n_shingles") / similarity.group_shingles, lit(1.0))
    status_filters = {"open": ~col("is_settled"), "settled": col("is_settled")}
    aggregations = [
        build_struct(sets=count_if(condition), load=F.sum(when(condition, load))).alias(
            status
        )
        for status, condition in status_filters.items()
    ]
    block_stats = block_members.groupBy("home").agg(*aggregations)
    active_blocks = stage(
        block_stats.filter("open.sets > 0 AND open.sets + settled.sets > 1")
    )
    total_exprs = [
        "sum(open.sets + settled.sets)",
        "sum(open.sets * (open.sets / 2 + settled.sets))",
    ]
    n_partitions = shuffle_partitions(block_members.sparkSession)
    sets_per_task, pairs_per_task = (
        (total or 0) / n_partitions
        for total in active_blocks.selectExpr(total_exprs).first()
    )
    target_size = math.sqrt(pairs_per_task) if all_meet else sets_per_task / 2
    group_size = min(max(target_size, _MIN_GROUP_SIZE), similarity.group_sets)

    def count_groups(stats: Column) -> Column:
        return ceil(greatest(stats["sets"] / group_size, stats["load"])).cast("int")

    return active_blocks.withColumns(
        {status: count_groups(col(status)) for status in status_filters}
    )


def _join_tiles(
    block_members: DataFrame,
    group_counts: DataFrame,
    similarity: SimilarityConfig,
    all_meet: bool,
) -> DataFrame:
    """Run the similarity join between the groups of each block.

    With ``all_meet``, every pair of groups is joined unless both are settled. Otherwise, groups are
    joined only along the edges of a tree.
    """
    group_id = expr(
        "if(is_settled, open + pmod(hash(node), settled), pmod(hash(node), open))"
    )
    max_partner = expr("if(is_settled, open, open + settled) - 1")
    partners = sequence(lit(0), max_partner)
    if not all_meet:
        children = sequence(group_id * _TREE_FANOUT + 1, (group_id + 1) * _TREE_FANOUT)
        neighbours = array_append(
            children, floor((group_id - 1) / _TREE_FANOUT).cast("int")
        )
        valid_neighbours = F.filter(
            neighbours, lambda group: group.between(0, max_partner)
        )
        partners = when(max_partner > 0, valid_neighbours).otherwise(partners)
    tile_keys = ["home", "low", "high"]
    return (
        lookup(block_members, group_counts, ["home"], ["node"], "inner")
        .withColumns({"group": group_id, "partner": explode(partners)})
        .withColumns(
            {"low": least("group", "partner"), "high": greatest("group", "partner")}
        )
        .select(*tile_keys, "group", "node", "copies", "homes", "text")
        .repartition(shuffle_partitions(block_members.sparkSession), *tile_keys)
        .groupBy(tile_keys)
        .applyInArrow(
            lambda tile: _join_tile(tile, similarity),
            f"node {_NODE_TYPE}, root {_NODE_TYPE}, links long",
        )
    )


def _join_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return each linked set's component root within the tile and its number of linked rows.

    To avoid double counting, a link is counted only in the tile of its two groups, in the lowest
    block that both sets share.
    """
    (batch,) = tile.combine_chunks().to_batches()
    batch = batch.take(pc.sort_indices(batch["node"].field("id")))
    block_id = batch["home"][0].as_py()
    is_diagonal = batch["low"][0] == batch["high"][0]
    group_ids = batch["group"].to_numpy()
    copies = batch["copies"].to_numpy()
    earlier_blocks = [
        blocks[: blocks.index(block_id)] for blocks in batch["homes"].to_pylist()
    ]
    rows_by_block = defaultdict(list)
    for row_idx, blocks in enumerate(earlier_blocks):
        for block in blocks:
            rows_by_block[block].append(row_idx)
    rows_by_block = {
        block: np.array(indices) for block, indices in rows_by_block.items()
    }

    sets = list(iter_shingle_sets(batch["text"], similarity.shingle_words))
    roots = np.arange(len(sets))
    link_counts = np.zeros(len(sets), np.int64)
    for row_idx, matches in SkippingJoin(sets, similarity.percent).answers():
        matched_roots = roots[matches]
        if matched_roots.min() < matched_roots.max():
            roots[np.isin(roots, matched_roots)] = matched_roots.min()
        count_mask = (group_ids != group_ids[row_idx]) | is_diagonal
        count_mask[row_idx] = False
        for block in earlier_blocks[row_idx]:
            count_mask[rows_by_block[block]] = False
        link_counts[row_idx] = copies[matches] @ count_mask[matches]
    result = pa.table(
        {"node": batch["node"], "root": batch["node"].take(roots), "links": link_counts}
    )
    return result.filter((link_counts > 0) | (roots != np.arange(len(sets))))


def _complete_large_blocks(
    roots: DataFrame,
    block_members: DataFrame,
    large_blocks: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Run the remaining comparisons in ``large_blocks``, where the tree join skipped group pairs.

    Sets in a block's largest component are marked as settled and not compared with each other,
    since further links between them cannot change the components.
    """
    if large_blocks.isEmpty():
        return roots
    pending = stage(
        lookup(block_members, large_blocks, ["home"], ["node"], "semi").join(
            roots, "node", "left"
        )
    )
    pending = pending.withColumn("root", coalesce("root", "node"))
    component_sizes = pending.groupBy("home", "root").count()
    largest_roots = component_sizes.groupBy("home").agg(
        F.max(struct("count", "root"))["root"].alias("largest")
    )
    with_largest = lookup(pending, stage(largest_roots), ["home"], ["node"])
    block_members = with_largest.withColumn("is_settled", col("root") == col("largest"))
    group_counts = _compute_group_counts(block_members, similarity, all_meet=True)
    if group_counts.isEmpty():
        return roots
    tile_results = stage(
        _join_tiles(block_members, group_counts, similarity, all_meet=True)
    )
    return find_component_roots(roots.union(tile_results.select("node", "root")))
