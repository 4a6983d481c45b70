"""Pack tokenised documents into fixed-length sequences, splitting only those that do not fit."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from gaugeline.llm.batches import (
    to_binary_array,
    iter_chunks,
    sizes_to_offsets,
    concat_ranges,
)
from gaugeline.llm.columns import (
    passthrough_col,
    select_with_passthrough,
    restore_passthrough,
)
from gaugeline.llm.execution import materialise, cache_per_worker
from gaugeline.llm.packing_plan import Configuration, plan_packing
from gaugeline.llm.token_ids import Encoder
from gaugeline.session import shuffle_partitions
from gaugeline.workspace import stage

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "slots",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def tokenise_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise each text in full, append ``end_id`` and split the ids into pieces that fit.

    Every piece of a document except the first has exactly ``capacity`` ids. The result has only
    ``doc_id``, the ``piece`` index, its ``start`` token offset, its ``length``, and its ``ids`` as
    little-endian uint32 values. A null or empty text yields one piece containing just ``end_id``.
    Duplicate rows yield duplicate pieces, and a null ``doc_id`` is passed through.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    get_encoder = cache_per_worker(
        docs.sparkSession, lambda: Encoder(tokenizer_json.value)
    )

    def tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            token_ids, offsets = get_encoder().encode(chunk["text"])
            terminated_ids = np.insert(token_ids, offsets[1:], end_id).astype(
                "<u4", copy=False
            )
            yield _split_token_ids(
                chunk["doc_id"], terminated_ids, np.diff(offsets) + 1, capacity
            )

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        tokenise_batches, _PIECE_SCHEMA
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, using few sequences.

    The plan is built from the ``length`` histogram and provides one slot per piece. Pieces of equal
    length are interchangeable, so they fill the slots in a deterministic order based on ``doc_id``
    and ``piece``. The ranking window is salted (the ``lane`` column) to avoid skew, because most
    pieces may have the same length.
    """
    spark = pieces.sparkSession
    salt = pmod(xxhash64("doc_id", "piece"), lit(shuffle_partitions(spark)))
    salted = materialise(
        spark, lambda: select_with_passthrough(pieces, length=col("length"), lane=salt)
    )
    salt_counts = stage(salted.groupBy("length", "lane").count())
    histogram = dict(salt_counts.groupBy("length").sum("count").take(capacity + 1))
    slot_runs = spark.createDataFrame(
        _build_slot_runs(plan_packing(histogram, capacity))
    )

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    rank_window = Window.partitionBy("length", "lane").orderBy(
        passthrough_col("doc_id"), passthrough_col("piece")
    )
    ranked = (
        salted.withColumn("rank", row_number().over(rank_window) - 1)
        .join(
            salt_counts.select("length", "lane", rank_offset.alias("before")),
            ["length", "lane"],
        )
        .join(broadcast(slot_runs), "length")
        .withColumn("slot", expr("before + rank - first_rank"))
        .filter("slot >= 0 AND slot < slots")
    )
    return restore_passthrough(
        ranked,
        sequence_id=expr("first_sequence + slot DIV per_sequence"),
        offset=expr("first_offset + slot % per_sequence * length"),
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``.

    Null document ids are kept, other columns are ignored, and empty input gives an empty result.
    """
    token_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _split_token_ids(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    end = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    start = np.maximum(end - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": to_binary_array(token_ids, sizes_to_offsets(end - start)),
        }
    )


def _build_slot_runs(plan: Mapping[Configuration, int]) -> pa.Table:
    """Build one row of slots per configuration and length, so the table scales with the plan only."""
    runs, next_rank, first_sequence = [], Counter(), 0
    for configuration, n_sequences in plan.items():
        offset = 0
        for length, per_sequence in Counter(configuration).items():
            runs.append(
                (
                    length,
                    next_rank[length],
                    n_sequences * per_sequence,
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length] += n_sequences * per_sequence
            offset += length * per_sequence
        first_sequence += n_sequences
    columns = np.array(runs, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(dict(zip(_SLOT_COLUMNS, columns)))
