"""Remove passages duplicated from earlier documents using seed-and-extend matching.

Documents are joined on anchors selected by winnowing. To avoid an all-pairs comparison, each
occurrence of an anchor is compared only with its leader (the occurrence in the earliest document),
and the match is extended word by word in both directions. A window that does not match the leader
can only duplicate one in another occurrence that does not match it either, so these few remaining
windows are deduplicated by fingerprint.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    first,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from gaugeline.functions.payloads import build_struct
from gaugeline.llm import seeds
from gaugeline.llm.batches import make_text_udf
from gaugeline.llm.columns import (
    passthrough_col,
    select_with_passthrough,
    restore_passthrough,
    text_or_empty,
)
from gaugeline.llm.execution import materialise
from gaugeline.llm.key_filter import prefilter_by_keys
from gaugeline.skew.lookup import lookup
from gaugeline.workspace import stage

# Ids are not necessarily unique, so the key includes a hash of the text as the version.
_DOCUMENT_KEY = ["doc_id", "version"]

# Seeds on the same alignment diagonal of two documents are extended in chunks of this many words.
_PASSAGE_WORDS = 1024


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, anchor_words: int = 12
) -> DataFrame:
    """Remove from ``text`` every run of ``window`` words that also occurs in a lower ``doc_id``.

    Words are compared exactly, ignoring the whitespace between them, and always against the
    original input. Adds ``n_words``, ``n_removed`` and ``removed``, the maximal removed ranges as
    ``start`` and ``end`` word offsets. ``anchor_words`` only affects performance: shorter anchors
    produce fewer seeds, while longer ones are more selective.

    Rows with the same ``doc_id`` are not deduplicated against each other, and duplicate rows get
    the same result. Rows with a null id are excluded from matching, and null text stays null. Texts
    are searched in full regardless of length; matches are extended about 1,000 words at a time.
    """
    version = xxhash64(text_or_empty())
    keyed_df = select_with_passthrough(
        docs, doc_id=col("doc_id").cast("long"), version=version
    )
    texts_df = keyed_df.select(
        *_DOCUMENT_KEY, passthrough_col("text").alias("text")
    ).dropna()

    def find_repeats() -> DataFrame:
        extract_seeds = partial(
            seeds.winnow, window=window, anchor_words=min(anchor_words, window)
        )
        pairs_df = stage(
            _build_aligned_pairs(
                stage(texts_df.mapInArrow(extract_seeds, seeds.SEED_SCHEMA))
            )
        )
        extend_seeds = partial(seeds.extend, window=window)
        extended_df = stage(
            _with_passages(pairs_df, texts_df).mapInArrow(
                extend_seeds, seeds.EXTENSION_SCHEMA
            )
        )
        return (
            extended_df.select(*_DOCUMENT_KEY, inline("repeats"))
            .unionByName(_find_repeats_among_followers(extended_df))
            .groupBy(_DOCUMENT_KEY)
            .agg(collect_list(struct("first", "windows")).alias("repeats"))
        )

    repeats_df = materialise(docs.sparkSession, find_repeats)
    remove_repeats_udf = make_text_udf(
        lambda: partial(seeds.cut, window=window), seeds.REMOVAL_RESULT_TYPE
    )
    # The repeats are much smaller than the texts, so use a shuffle hash join to avoid sorting texts.
    joined_df = keyed_df.join(repeats_df.hint("shuffle_hash"), _DOCUMENT_KEY, "left")
    result = col("result")
    return restore_passthrough(
        joined_df.withColumn(
            "result", remove_repeats_udf(passthrough_col("text"), "repeats")
        ),
        text=coalesce(result["text"], passthrough_col("text")),
        **{name: result[name] for name in ("n_words", "n_removed", "removed")},
    )


def _build_aligned_pairs(seeds_df: DataFrame) -> DataFrame:
    """Pair each document span with the leader's span on the same diagonal, with their seeds."""
    occurrence = struct(*_DOCUMENT_KEY, "position", "first", "byte_from", "byte_to")
    leaders_df = stage(
        seeds_df.groupBy("anchor")
        .agg(
            F.min(occurrence).alias("leader"),
            F.max("doc_id").alias("last_id"),
            (count("*") > 2).alias("has_rivals"),
        )
        .filter("leader.doc_id < last_id")
    )
    candidates_df = prefilter_by_keys(seeds_df, leaders_df, ["anchor"])
    matches_df = lookup(
        candidates_df, leaders_df, ["anchor"], ["doc_id", "position"], "inner"
    )

    def aggregate_span(prefix: str) -> Column:
        return build_struct(
            **{name: first(f"{prefix}{name}") for name in _DOCUMENT_KEY},
            byte_from=F.min(f"{prefix}byte_from"),
            byte_to=F.max(f"{prefix}byte_to"),
        )

    diagonal = col("leader.position") - col("position")
    alignment = build_struct(
        **{name: first(name) for name in _DOCUMENT_KEY},
        is_later=first(col("doc_id") > col("leader.doc_id")),
        first=F.min("first"),
        shift=F.min("first") + first(diagonal) - F.min("leader.first"),
        seeds=sort_array(
            collect_set(struct("position", "first", "windows", "has_rivals"))
        ),
    ).alias("alignment")
    chunk_id = floor(col("first") / _PASSAGE_WORDS)
    return (
        matches_df.filter(occurrence != col("leader"))
        .groupBy(*_DOCUMENT_KEY, "leader.doc_id", "leader.version", diagonal, chunk_id)
        .agg(
            aggregate_span("").alias("own"),
            aggregate_span("leader.").alias("led"),
            alignment,
        )
        .select(monotonically_increasing_id().alias("pair"), "own", "led", "alignment")
    )


def _with_passages(pairs_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Fetch the text of both spans in each pair using a single join."""
    spans = array(
        col("own").withField("alignment", col("alignment")),
        col("led").withField("alignment", lit(None)),
    )
    spans_df = pairs_df.select("pair", inline(spans))
    span_bytes = expr(
        "substring(cast(text AS binary), byte_from + 1, byte_to - byte_from)"
    )
    is_follower = col("alignment").isNotNull()
    return (
        lookup(
            spans_df,
            prefilter_by_keys(texts_df, spans_df, _DOCUMENT_KEY),
            _DOCUMENT_KEY,
            ["pair"],
            "inner",
        )
        .select("pair", "alignment", span_bytes.alias("stretch"))
        .groupBy("pair")
        .agg(
            first(when(is_follower, col("stretch")), ignorenulls=True).alias("passage"),
            first(when(~is_follower, col("stretch")), ignorenulls=True).alias("source"),
            first("alignment", ignorenulls=True).alias("alignment"),
        )
    )


def _find_repeats_among_followers(extended_df: DataFrame) -> DataFrame:
    fingerprint_cols = ["high", "low"]
    unmatched_df = extended_df.select(*_DOCUMENT_KEY, inline("unmatched"))
    duplicates_df = stage(
        unmatched_df.groupBy(fingerprint_cols)
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .filter("first_id < last_id")
    )
    return (
        lookup(
            prefilter_by_keys(unmatched_df, duplicates_df, fingerprint_cols),
            duplicates_df,
            fingerprint_cols,
            ["doc_id"],
            "inner",
        )
        .filter("doc_id > first_id")
        .select(*_DOCUMENT_KEY, "first", lit(1).alias("windows"))
    )
