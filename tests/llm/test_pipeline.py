"""End-to-end tests for the corpus pipeline. The secrets and low-quality texts are synthetic."""

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from gaugeline.llm.packing import assemble_sequences
from gaugeline.llm.plans import END_OF_DOCUMENT_ID, PACKING_TOKENIZER
from gaugeline.llm.segments import get_tokenizer_path
from gaugeline.workspace import stage
from tests.llm.corpora import (
    assert_columns_preserved,
    sort_by_id,
    documents,
    random_text,
    with_clashing_columns,
)


@pytest.fixture
def odd_docs(spark):
    long_text = random_text(1, 60_000)
    return with_clashing_columns(
        documents(spark, [None, "", long_text, long_text], ids=[0, 1, 2, 2])
    )


def test_each_stage_transforms_rows_and_preserves_columns(spark):
    clean_texts = [random_text(seed) for seed in range(10)]
    texts = [
        *clean_texts,
        clean_texts[0],
        f"{clean_texts[1]} more",
        "### " * 80,
        None,
        f"{random_text(20)} token=madeup99",
    ]
    ids = [*range(len(texts)), 2, None]
    sources = [None, *["web"] * 13, "api", "web", "web"]
    docs_df = with_clashing_columns(
        documents(spark, [*texts, clean_texts[2], random_text(21)], ids, sources)
    )
    outputs, current_df = [], docs_df
    for _, transform in corpus_pipeline.STAGES:
        current_df = stage(transform(spark, current_df, ""))
        outputs.append(current_df.collect())
    filtered, deduplicated, redacted, mixed, pieces = outputs

    for rows in outputs[:-1]:
        assert list(rows[0].asDict()) == docs_df.columns
        assert_columns_preserved(rows[0])
    assert Counter(row.doc_id for row in filtered) == Counter([*range(12), 14, 2, None])
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [*range(10), 14, None]
    )
    (changed_row,) = set(redacted) - set(deduplicated)
    assert (changed_row.text, changed_row.n_chars) == (
        f"{random_text(20)} [REDACTED]",
        len(random_text(20)) + 11,
    )
    assert set(mixed) == set(redacted) and len(mixed) == 18
    assert Counter(row.doc_id for row in pieces) == Counter(row.doc_id for row in mixed)


def test_packing_stage_outputs_training_sequence_tokens(spark):
    texts = ["the pump runs", "the valve is [REDACTED]", "the pump runs"]
    _, pack = corpus_pipeline.STAGES[-1]
    packed_tokens = []
    for row in assemble_sequences(
        pack(spark, documents(spark, texts, [0, 1, 0]), "")
    ).collect():
        pieces = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        packed_tokens += [piece.tolist() for piece in pieces]
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(PACKING_TOKENIZER, None)))
    encodings = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert sorted(packed_tokens) == sorted(
        [*encoding.ids, END_OF_DOCUMENT_ID] for encoding in encodings
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [2, 2]),
        ("near_duplicates", [0, 1, 2]),
        ("secret_scan", [0, 1, 2, 2]),
    ],
)
def test_filter_stage_handles_null_empty_long_and_duplicate_texts(
    spark, odd_docs, name, kept
):
    result_df = dict(corpus_pipeline.STAGES)[name](spark, odd_docs, "")
    assert sort_by_id(result_df) == [sort_by_id(odd_docs)[doc_id] for doc_id in kept]


def test_mixing_and_packing_handle_null_empty_long_and_duplicate_texts(spark, odd_docs):
    (_, mix), (_, pack) = corpus_pipeline.STAGES[-2:]
    input_rows = sort_by_id(odd_docs)
    mixed_counts = Counter(mix(spark, odd_docs, "").collect())
    assert set(mixed_counts) == set(input_rows) and mixed_counts[input_rows[2]] == 4

    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(PACKING_TOKENIZER, None)))
    long_doc_length = (
        len(tokenizer.encode(input_rows[2].text, add_special_tokens=False).ids) + 1
    )
    lengths_df = pack(spark, odd_docs, "").groupBy("doc_id").sum("length")
    assert dict(lengths_df.collect()) == {0: 1, 1: 1, 2: 2 * long_doc_length}


def test_pipeline_packs_only_cleaned_texts(spark, tmp_path):
    clean_texts = [random_text(seed) for seed in range(6)]
    texts = [
        *clean_texts,
        f"{random_text(6)} token=madeup99",
        f"{clean_texts[0]} more",
        "### " * 80,
        "",
        None,
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(PACKING_TOKENIZER, None)))
    doc_tokens = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in pieces
    ]
    decoded = {
        (doc_id, tokenizer.decode(token_ids[:-1])) for doc_id, token_ids in doc_tokens
    }
    assert decoded == set(enumerate([*clean_texts, f"{random_text(6)} [REDACTED]"]))


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert "sequence_id" in packed_df.columns and packed_df.collect() == []
