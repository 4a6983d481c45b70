"""A Bloom filter of bounded size, for key sets that are too large to broadcast."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    broadcast,
    call_function,
    col,
    expr,
    get,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from gaugeline.functions.evaluation import evaluate_once

FILTER_BYTES_SETTING = "spark.gaugeline.filterBytes"
DEFAULT_FILTER_BYTES = 32 << 20

# The false positive rate is about 0.1% with these values, and 50% at the minimum bits per key.
_BITS_PER_KEY = 32
_MIN_BITS_PER_KEY = 2
_NUM_HASHES = 4
_BLOCK_WORDS = 16
_BLOCK_BITS = 64 * _BLOCK_WORDS


def build_key_filter(
    build_side: DataFrame, keys: Sequence[Column | str]
) -> Callable[[DataFrame], DataFrame]:
    """Build a shuffle-free filter for the keys in ``build_side``. It may keep false positives."""
    # The filter references the key many times, so compute its hash once up front.
    key_hash = evaluate_once(xxhash64(*keys)).alias("_digest")
    blocks, might_contain = build_bloom_filter(build_side.select(key_hash), ["_digest"])
    if blocks is None:
        return lambda rows: rows
    return (
        lambda rows: rows.select("*", key_hash)
        .join(blocks, might_contain, "semi")
        .drop("_digest")
    )


def build_bloom_filter(
    build_side: DataFrame, keys: Sequence[Column | str]
) -> tuple[DataFrame | None, Column]:
    """Return the filter's blocks (``None`` if there are too many keys) and their join condition."""
    key_hash = xxhash64(*keys)
    key_count = build_side.agg(approx_count_distinct(key_hash)).first()[0]
    max_bytes = build_side.sparkSession.conf.get(
        FILTER_BYTES_SETTING, str(DEFAULT_FILTER_BYTES)
    )
    max_bits = 8 * int(max_bytes)
    if key_count * _MIN_BITS_PER_KEY > max_bits:
        return None, lit(True)

    block = pmod(
        key_hash, lit(min(key_count * _BITS_PER_KEY, max_bits) // _BLOCK_BITS + 1)
    )
    word, *bit_offsets = (
        _extract_bit_index(key_hash, index) for index in range(1 + _NUM_HASHES)
    )
    word %= _BLOCK_WORDS
    bits = (
        call_function("shiftleft", lit(1).cast("long"), offset)
        for offset in bit_offsets
    )
    mask = reduce(Column.bitwiseOR, bits)

    key_masks = build_side.select(
        block.alias("_block"), word.alias("word"), mask.alias("mask")
    )
    words = [
        expr(f"bit_or(if(word = {index}, mask, 0L))") for index in range(_BLOCK_WORDS)
    ]
    blocks = broadcast(key_masks.groupBy("_block").agg(array(*words).alias("_words")))
    return blocks, (block == col("_block")) & (
        mask.bitwiseAND(get("_words", word)) == mask
    )


def _extract_bit_index(key_hash: Column, slice_index: int) -> Column:
    return shiftright(key_hash, 58 - 6 * slice_index).bitwiseAND(63).cast("int")
