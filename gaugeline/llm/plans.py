"""Entry points that run each corpus operator with default settings on a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat,
    crc32,
    lit,
    lower,
    sha2,
    transform,
    when,
)

from gaugeline.llm.columns import normalise_whitespace, text_or_empty
from gaugeline.llm.credentials import STRONG_DETECTORS, scan_credentials
from gaugeline.llm.exact_duplicates import DigestIndex, deduplicate
from gaugeline.llm.execution import materialise
from gaugeline.llm.manifest import audit_corpus, build_manifest
from gaugeline.llm.mixing import letter_ratio, mix_sources
from gaugeline.llm.near_duplicates import link_near_duplicates
from gaugeline.llm.packing import tokenise_and_split, pack_pieces
from gaugeline.llm.personal_data import PII_DETECTORS, sanitise
from gaugeline.llm.quality_classifier import score_quality, train_quality_model
from gaugeline.llm.quality_rules import BASE_RULES, apply_quality_rules
from gaugeline.llm.repeated_passages import remove_repeated_passages
from gaugeline.llm.search import search_top_inner_products
from gaugeline.llm.segments import get_tokenizer_path
from gaugeline.llm.spans import span_summary_columns
from gaugeline.llm.token_alignment import align_tokens
from gaugeline.llm.token_counts import UnigramVocabulary, count_tokens
from gaugeline.llm.token_links import count_links, score_links
from gaugeline.workspace import new_scratch_path, stage

SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT_ID = 2
PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"
ALIGNED_TOKENIZERS = (PACKING_TOKENIZER, COUNTING_VOCABULARY)


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's PII matches by type and all spans changed by sanitisation."""
    sanitised_df = sanitise(read_table(spark, folder))
    return sanitised_df.select(
        "doc_id", *span_summary_columns(col("spans"), PII_DETECTORS)
    )


def credential_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's high-confidence secrets by type and all credential spans."""
    scanned_df = scan_credentials(read_table(spark, folder))
    return scanned_df.select(
        "doc_id", *span_summary_columns(col("spans"), STRONG_DETECTORS)
    )


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the words removed by passage deduplication and a hash of each remaining text."""
    text_hash = sha2(normalise_whitespace(text_or_empty()), 256).alias("kept_sha256")
    deduped_df = remove_repeated_passages(read_table(spark, folder), window=50)
    return materialise(
        spark, lambda: deduped_df.select("doc_id", "n_words", "n_removed", text_hash)
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5 neighbours by inner product for each ``vec_id`` divisible by 50."""
    vectors = read_table(spark, folder, "embeddings")
    return search_top_inner_products(
        vectors.filter("vec_id % 50 = 0"), vectors, count=5, scale=256
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a quality model, holding out about 20% of the ids, and score every document."""
    docs = read_table(spark, folder)
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))
    labels = read_table(spark, folder, "labels").filter(~is_held_out)
    model = train_quality_model(
        docs, labels.select("doc_id", col("quality").alias("label"))
    )
    predicted = (col("score") >= 0.3).cast("int").alias("predicted")
    scored_df = score_quality(docs, model).withColumn("held_out", is_held_out)
    return materialise(
        spark, lambda: scored_df.select("doc_id", "held_out", "score", predicted)
    )


def token_count_report(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Count each document's tokens using a unigram model with a 32,000-piece vocabulary."""
    path = get_tokenizer_path(COUNTING_VOCABULARY, tokenizer_folder)
    counts_df = count_tokens(
        read_table(spark, folder), UnigramVocabulary.from_sentencepiece(path)
    )
    return materialise(spark, lambda: counts_df.select("doc_id", "n_tokens"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shingle count and near-duplicate cluster."""
    return link_near_duplicates(read_table(spark, folder), count_links=False)


def packed_documents(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packing_layout(read_table(spark, folder), tokenizer_folder)


def build_packing_layout(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each piece's packed position, with a checksum instead of its token ids."""
    return pack_pieces(
        _tokenise_with_checksums(docs, tokenizer_folder).drop("ids"), SEQUENCE_LENGTH
    )


def build_packed_pieces(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each piece's packed position and token ``ids``, as input to ``assemble_sequences``."""
    return pack_pieces(
        _tokenise_with_checksums(docs, tokenizer_folder), SEQUENCE_LENGTH
    )


def _tokenise_with_checksums(
    docs: DataFrame, tokenizer_folder: str | None
) -> DataFrame:
    path = get_tokenizer_path(PACKING_TOKENIZER, tokenizer_folder)
    pieces = tokenise_and_split(docs, path, SEQUENCE_LENGTH, END_OF_DOCUMENT_ID)
    return pieces.withColumn("ids_crc32", crc32("ids"))


def source_mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words each document contributes to the data mix."""
    columns = ["doc_id", "size", "source_size", "target", "taken", "source", "copies"]
    return materialise(
        spark, lambda: build_default_mix(read_table(spark, folder)).select(columns)
    )


def build_default_mix(docs: DataFrame, whole_documents: bool = False) -> DataFrame:
    """Build a mix 1.5x the corpus size, cycling source weights 3, 1, 2, capped at two epochs."""
    options = {"quality": letter_ratio(), "whole_documents": whole_documents}
    return mix_sources(docs, [3, 1, 2], total_share=1.5, most_epochs=2, **options)


def quality_rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's main text statistics, pass/fail result and failed rules."""
    base_rule_names = lit([rule.name for rule in BASE_RULES])
    return apply_quality_rules(read_table(spark, folder)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        arrays_overlap("failed_rules", base_rule_names).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def exact_duplicate_report(
    spark: SparkSession, folder: str, index_folder: str | None = None
) -> DataFrame:
    """Map each document to its canonical row. Reuse ``index_folder`` across incremental runs."""
    with DigestIndex(
        spark, index_folder or new_scratch_path(spark, "digest-index")
    ) as index:
        results_df = deduplicate(read_table(spark, folder), index)
    digest = lower(F.hex("digest")).alias("text_sha256")
    return results_df.select("doc_id", "keep_id", "group_size", "kept", digest)


def manifest_report(docs: DataFrame, copy_df: DataFrame) -> DataFrame:
    """Report each document's Merkle manifest entry and verify it against a copy of the table."""
    siblings = transform("proof", lambda step: concat(step["before"], step["after"]))
    proof_hash = sha2(array_join(siblings, ""), 256).alias("proof_sha256")
    columns = [
        "doc_id",
        "leaf",
        "subroot",
        "root",
        proof_hash,
        "folded_root",
        "verified",
    ]
    return materialise(
        docs.sparkSession,
        lambda: audit_corpus(build_manifest(docs), copy_df).select(columns),
    )


def token_alignment_report(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Align each document's two tokenisations and score its token links by corpus frequency."""
    paths = [get_tokenizer_path(name, tokenizer_folder) for name in ALIGNED_TOKENIZERS]
    summary_cols = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    groups_hash = (
        when(col("n_a") > 0, sha2("groups", 256)).otherwise("").alias("groups_sha256")
    )

    def build_report() -> DataFrame:
        aligned_df = align_tokens(read_table(spark, folder), *paths, as_text=True)
        tokens_df = stage(
            aligned_df.select(*summary_cols, groups_hash, "tokens_a", "tokens_b")
        )
        scored_df = score_links(tokens_df, count_links(tokens_df))
        return scored_df.select(*summary_cols, "n_best", "count_sum", "groups_sha256")

    return materialise(spark, build_report)
