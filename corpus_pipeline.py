"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is materialised as Parquet in the shared directory and read back by the next, so losing
an executor never recomputes more than part of one stage.

Every stage processes texts of any length without truncation and returns empty output for empty
input. All stages except the last preserve the input columns exactly, regardless of their names.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, size, when

from gaugeline.llm.columns import (
    passthrough_col,
    select_with_passthrough,
    restore_passthrough,
)
from gaugeline.llm.credentials import scan_credentials
from gaugeline.llm.execution import materialise
from gaugeline.llm.mixing import explode_copies
from gaugeline.llm.near_duplicates import drop_near_duplicates
from gaugeline.llm.plans import build_packed_pieces, read_table, build_default_mix
from gaugeline.llm.quality_rules import apply_quality_rules


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail a quality rule, including null and empty texts.

    Long texts are subject to the same ratio checks, and duplicate rows get the same result.
    """
    return restore_passthrough(
        apply_quality_rules(_select_operator_inputs(docs, "text")).filter("kept")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact matches, near duplicates and repeated rows, keeping the smallest id.

    Null and empty texts are never treated as duplicates and are kept. Null ids sort last.
    """
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask all parts of credentials and update ``n_chars`` for modified texts. No rows are dropped.

    Null and empty texts are unchanged, and duplicate rows are masked identically.
    """
    scanned_df = scan_credentials(_select_operator_inputs(docs, "text"))
    updated_cols = {"text": col("text")}
    if "n_chars" in docs.columns:
        masked_length = when(size("spans") > 0, length("text"))
        updated_cols["n_chars"] = coalesce(masked_length, passthrough_col("n_chars"))
    return restore_passthrough(scanned_df, **updated_cols)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample to the target source weights, emitting each document 0 to 2 times with the same id.

    Texts are not truncated, so a source can miss its target by up to half a document. Null and
    empty texts count as zero words but are sampled normally. Duplicate rows are sampled together.
    """
    mixed_df = build_default_mix(
        _select_operator_inputs(docs, "doc_id", "text", "source"), whole_documents=True
    )
    return restore_passthrough(explode_copies(mixed_df))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's token ids into sequences. A document that appears twice is packed twice.

    A null or empty text yields only the end-of-text token, and long texts are split into chunks
    that fit. ``doc_id`` is the only input column retained.
    """
    return build_packed_pieces(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed token chunks."""
    docs = read_table(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = materialise(spark, partial(stage_fn, spark, docs, sf_dir))
    return docs


def _select_operator_inputs(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Expose only the columns an operator needs, so its output cannot overwrite input columns."""
    return select_with_passthrough(docs, **{name: col(name) for name in input_cols})
