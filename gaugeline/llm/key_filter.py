"""Prefilter rows with a Bloom filter to avoid shuffling those whose join keys cannot match."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, concat_ws, count, isnotnull

from gaugeline.llm.columns import (
    select_with_passthrough,
    passthrough_hash,
    restore_passthrough,
)
from gaugeline.skew.bloom import build_bloom_filter
from gaugeline.skew.ranking import get_first_row_per_key
from gaugeline.workspace import stage


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows whose keys are in ``keys_df``, plus false positives. Follow with an exact join.

    The filter grows with the number of keys up to ``spark.gaugeline.filterBytes``, which limits its
    broadcast size. If there are so many keys that it would reject almost nothing, no filter is
    built and all rows pass. ``keys_df`` is read twice.
    """
    return _split_by_key_filter(df, keys_df, keys)[0]


def with_candidate_flag(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column that is true for the rows ``prefilter_by_keys`` would return."""
    blocks, might_contain = build_bloom_filter(keys_df, keys)
    if blocks is None:
        return df.withColumn(flag_col, might_contain)
    flagged = df.join(blocks, might_contain, "left").withColumn(
        flag_col, isnotnull("_block")
    )
    return flagged.drop(*blocks.columns)


def filter_kept_rows(
    docs: DataFrame, fingerprint: Column, decisions: DataFrame
) -> DataFrame:
    """Return the documents flagged as ``kept``, deduplicated by id and ``fingerprint``.

    ``decisions`` has one row per document, with ``doc_id``, ``mark`` (the fingerprint) and
    ``kept``. A document is fingerprinted and shuffled, once, only if the Bloom filter flags it as a
    candidate for removal.
    """
    keys = ["id", "mark"]
    id_text = concat_ws("", col("doc_id").cast("long"))
    removal_keys = stage(
        decisions.groupBy(id_text.alias("id"), "mark")
        .agg(bool_or("kept").alias("stays"), count("*").alias("rows"))
        .filter("NOT stays OR rows > 1")
    )
    candidates, unaffected = _split_by_key_filter(
        select_with_passthrough(docs, id=id_text, mark=fingerprint),
        removal_keys,
        ["id"],
    )
    deduplicated = get_first_row_per_key(
        candidates.withColumn("origin", passthrough_hash(candidates)), keys, ["origin"]
    )
    kept_candidates = deduplicated.join(removal_keys, keys, "left").filter(
        "stays IS NOT FALSE"
    )
    return restore_passthrough(unaffected).union(restore_passthrough(kept_candidates))


def _split_by_key_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose keys may be in ``keys_df`` and rows whose keys definitely are not."""
    blocks, might_contain = build_bloom_filter(keys_df, keys)
    if blocks is None:
        return df, df.limit(0)
    return df.join(blocks, might_contain, "semi"), df.join(
        blocks, might_contain, "anti"
    )
