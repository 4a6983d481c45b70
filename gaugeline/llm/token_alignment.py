"""Align the output of two tokenizers on the same text, for cross-tokenizer distillation.

A text is split into *groups* at the byte offsets where both tokenizers end a token. Within a group,
every token from tokenizer A is *linked* to every token from tokenizer B.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, concat, lit, nullif, try_validate_utf8

from gaugeline.llm.batches import (
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    sum_segments,
    make_text_udf,
)
from gaugeline.llm.columns import with_struct_fields
from gaugeline.llm.execution import cache_per_worker
from gaugeline.llm.merge_path import find_group_bounds
from gaugeline.llm.spelling import TokenizerAdapter

# This bit is set in the id of the last token of each group.
GROUP_END_FLAG = np.uint32(1 << 31)

_ALIGNMENT_SCHEMA = (
    "n_a long, n_b long, n_groups long, n_links long, tokens_a binary, tokens_b binary"
)
_UNPACKED_COLUMNS = ["ids_a", "groups_a", "ids_b", "groups_b"]

# Separator after an id: within one side, at the end of A's side, of a group, and of the text.
_SEPARATORS = [",", "|", ";", ""]


def align_tokens(
    docs_df: DataFrame, path_a: str, path_b: str, as_text: bool = False
) -> DataFrame:
    """Add the counts ``n_a``, ``n_b``, ``n_groups`` and ``n_links``, and the packed token ids.

    Each path points to a byte-level BPE JSON file or a SentencePiece model. Both tokenizers receive
    the text with one leading space. ``tokens_a`` and ``tokens_b`` hold little-endian 32-bit ids,
    with ``GROUP_END_FLAG`` set on the last id of each group. ``as_text`` also adds a ``groups``
    column formatted as ``a1,a2|b1;a3|b2,b3``.

    A text has no tokens if it is null, empty or invalid UTF-8, or if it does not round-trip exactly
    through both tokenizers. Long texts are aligned whole, in linear time and memory. Duplicate rows
    get identical results, and empty input gives empty output. Existing columns with the same names
    are overwritten.
    """
    spark = docs_df.sparkSession
    broadcast_models = spark.sparkContext.broadcast(
        [Path(path).read_bytes() for path in (path_a, path_b)]
    )

    def build_aligner() -> Callable[[pa.Array], pa.Array]:
        adapters = [TokenizerAdapter.of(model) for model in broadcast_models.value]
        id_strings = (
            _build_id_strings(max(len(adapter.spellings) for adapter in adapters))
            if as_text
            else None
        )
        return partial(_align_chunk, spellers=adapters, id_words=id_strings)

    return_type = f"struct<{_ALIGNMENT_SCHEMA}{', groups string' * as_text}>"
    prefixed_text = concat(lit(" "), nullif(try_validate_utf8("text"), lit("")))
    align_udf = make_text_udf(cache_per_worker(spark, build_aligner), return_type)
    return with_struct_fields(docs_df, align_udf(coalesce(prefixed_text, lit(""))))


def unpack_tokens(aligned_df: DataFrame) -> DataFrame:
    """Replace the packed token columns from ``align_tokens`` with plain arrays for training.

    ``ids_a`` and ``ids_b`` hold the token ids, and ``groups_a`` and ``groups_b`` hold each token's
    zero-based group index within its document. All four are empty for null or empty tokens. Row
    count and order are preserved, and existing columns with these names are overwritten.
    """

    def unpack(tokens_a: pa.Array, tokens_b: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            [*_unpack_ids_and_groups(tokens_a), *_unpack_ids_and_groups(tokens_b)],
            _UNPACKED_COLUMNS,
        )

    fields = ", ".join(f"{name} array<int>" for name in _UNPACKED_COLUMNS)
    unpacked = make_text_udf(lambda: unpack, f"struct<{fields}>")(
        "tokens_a", "tokens_b"
    )
    return with_struct_fields(aligned_df, unpacked).drop("tokens_a", "tokens_b")


def _unpack_ids_and_groups(tokens: pa.Array) -> list[pa.ListArray]:
    data, byte_offsets = to_byte_buffer(tokens)
    flagged_ids = data.view(np.uint32)
    offsets = byte_offsets // flagged_ids.itemsize
    global_group_ids = np.append(0, np.cumsum(flagged_ids >= GROUP_END_FLAG))
    group_ids = global_group_ids[:-1] - np.repeat(
        global_group_ids[offsets[:-1]], np.diff(offsets)
    )
    return [
        to_list_array(values.astype(np.int32), offsets)
        for values in (flagged_ids & ~GROUP_END_FLAG, group_ids)
    ]


def _align_chunk(
    texts: pa.Array, spellers: list[TokenizerAdapter], id_words: pa.Array | None
) -> pa.Array:
    """Align all texts in a single merge.

    Both tokenizers end a token at the end of each text, so no group spans two texts.
    """
    encoded = [adapter.encode(texts) for adapter in spellers]
    decoded = [
        to_byte_buffer(adapter.spellings.take(ids))
        for adapter, (ids, _) in zip(spellers, encoded)
    ]
    is_lossless = np.ones(len(texts), bool)
    for (_, offsets), (data, byte_offsets) in zip(encoded, decoded):
        is_lossless &= np.asarray(
            pc.equal(
                to_binary_array(data, byte_offsets[offsets]), texts.cast(pa.binary())
            )
        )
    if not is_lossless.all():
        return _align_chunk(pc.if_else(is_lossless, texts, ""), spellers, id_words)

    (ids_a, offsets_a), (ids_b, offsets_b) = encoded
    bounds_a, bounds_b = find_group_bounds(
        *(byte_offsets[1:] for _, byte_offsets in decoded)
    )
    group_offsets = np.searchsorted(bounds_a, offsets_a)
    fields = {
        "n_a": np.diff(offsets_a),
        "n_b": np.diff(offsets_b),
        "n_groups": np.diff(group_offsets),
        "n_links": sum_segments(np.diff(bounds_a) * np.diff(bounds_b), group_offsets),
        "tokens_a": to_binary_array(_flag_group_ends(ids_a, bounds_a), offsets_a),
        "tokens_b": to_binary_array(_flag_group_ends(ids_b, bounds_b), offsets_b),
    }
    if id_words is not None:
        string_indices = _interleave_ids(
            ids_a, bounds_a, ids_b, bounds_b, group_offsets
        )
        data, byte_offsets = to_byte_buffer(id_words.take(string_indices))
        fields["groups"] = to_binary_array(
            data, byte_offsets[offsets_a + offsets_b]
        ).view(pa.string())
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _flag_group_ends(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    flagged_ids = ids.copy()
    flagged_ids[bounds[1:] - 1] |= GROUP_END_FLAG
    return flagged_ids


def _build_id_strings(vocab_size: int) -> pa.Array:
    return pa.array(
        [
            f"{token_id}{separator}"
            for token_id in range(vocab_size)
            for separator in _SEPARATORS
        ]
    )


def _interleave_ids(
    ids_a: np.ndarray,
    bounds_a: np.ndarray,
    ids_b: np.ndarray,
    bounds_b: np.ndarray,
    group_offsets: np.ndarray,
) -> np.ndarray:
    """Return each id's index in the ``_build_id_strings`` table, ordered by group, A before B."""
    side_sizes = np.column_stack([np.diff(bounds_a), np.diff(bounds_b)]).ravel()
    is_a = np.repeat(np.tile([True, False], len(bounds_a) - 1), side_sizes)
    indices = np.empty(len(is_a), np.uint32)
    indices[np.flatnonzero(is_a)], indices[np.flatnonzero(~is_a)] = ids_a, ids_b
    indices *= len(_SEPARATORS)
    group_ends = bounds_a + bounds_b
    indices[bounds_a[1:] + bounds_b[:-1] - 1] |= _SEPARATORS.index("|")
    indices[group_ends[1:] - 1] |= _SEPARATORS.index(";")
    indices[group_ends[group_offsets[group_offsets > 0]] - 1] |= _SEPARATORS.index("")
    return indices
