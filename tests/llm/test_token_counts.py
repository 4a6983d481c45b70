"""Test token counts against the unigram model from the tokenizers library."""

import random

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from tokenizers import Tokenizer, models

from gaugeline.llm.plans import COUNTING_VOCABULARY
from gaugeline.llm.segments import SegmentCache, get_tokenizer_path
from gaugeline.llm.token_counts import SPACE_MARKER, UnigramVocabulary, count_tokens
from tests.llm.corpora import (
    assert_columns_preserved,
    sort_by_id,
    documents,
    random_text,
    with_clashing_columns,
)


def assert_counts_match_tokenizer(spark, vocabulary, texts):
    byte_pieces = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    pieces = [("<unk>", 0.0), *vocabulary.scores.items(), *byte_pieces]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, vocabulary.byte_fallback))
    normalized = [
        f" {text}".replace(" ", SPACE_MARKER) if text else "" for text in texts
    ]
    rows = sort_by_id(count_tokens(documents(spark, texts), vocabulary))
    assert [row.n_tokens for row in rows] == [
        len(tokenizer.encode(text).ids) for text in normalized
    ]


def test_real_vocabulary_matches_tokenizer_on_edge_case_and_long_texts(spark):
    vocabulary = UnigramVocabulary.from_sentencepiece(
        get_tokenizer_path(COUNTING_VOCABULARY)
    )
    texts = [
        None,
        "",
        " ",
        "a   b  ",
        "Größe 東京 🦩🦩\n\tend",
        f"x{SPACE_MARKER}y",
        "same",
        "same",
    ]
    assert_counts_match_tokenizer(
        spark, vocabulary, [*texts, random_text(1, 30_000), "ab" * 20_000]
    )


@pytest.mark.parametrize("byte_fallback", [True, False])
@pytest.mark.parametrize("spans_words", [True, False])
def test_tied_scores_and_unknown_characters_match_tokenizer(
    spark, byte_fallback, spans_words
):
    rng = random.Random(5)
    alphabet = "abcé" + SPACE_MARKER * spans_words
    pieces = ["".join(rng.choices(alphabet, k=rng.randint(2, 4))) for _ in range(60)]
    pieces += [
        "a",
        "b",
        SPACE_MARKER,
        f"{SPACE_MARKER}a",
        f"{SPACE_MARKER}ab",
        SPACE_MARKER * 2,
    ]
    scores = {piece: float(-len(piece) - rng.randrange(2)) for piece in pieces}
    texts = [
        "".join(rng.choices("aaabbbcé  ", k=rng.randrange(40))) for _ in range(400)
    ]
    assert_counts_match_tokenizer(
        spark, UnigramVocabulary(scores, byte_fallback), texts
    )


def test_from_json_accepts_only_unigram_models(tmp_path):
    path = str(tmp_path / "unigram.json")
    pieces = [("<unk>", 0.0), ("a", -1.5)]
    Tokenizer(models.Unigram(pieces, 0, False)).save(path)
    assert UnigramVocabulary.from_json(path) == UnigramVocabulary(dict(pieces), False)
    Tokenizer(models.BPE()).save(path)
    with pytest.raises(ValueError, match="no unigram model"):
        UnigramVocabulary.from_json(path)


def test_cache_eviction_does_not_change_results():
    cache = SegmentCache(pc.binary_reverse, capacity=64)
    for seed in range(5):
        segments = [
            b"x" * size + b"y" for size in random.Random(seed).choices(range(20), k=50)
        ]
        assert cache(pa.array(segments)).to_pylist() == [
            segment[::-1] for segment in segments
        ]


def test_preserves_extra_columns_and_handles_empty_input(spark):
    vocabulary = UnigramVocabulary({f"{SPACE_MARKER}a": -1.0})
    docs_df = with_clashing_columns(documents(spark, ["a a"], ids=[None]))
    (row,) = count_tokens(docs_df, vocabulary).collect()
    assert row.n_tokens == 2
    assert_columns_preserved(row, "n_tokens")
    assert count_tokens(documents(spark, []), vocabulary).collect() == []
