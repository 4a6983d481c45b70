"""Tests for sequence packing: plan optimality and consistency with the reference tokenizer."""

import math
import random
import zlib
from collections import Counter
from functools import cache
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gaugeline.llm.packing import assemble_sequences, tokenise_and_split, pack_pieces
from gaugeline.llm.packing_plan import plan_packing
from gaugeline.llm.plans import (
    PACKING_TOKENIZER,
    build_packed_pieces,
    build_packing_layout,
)
from gaugeline.llm.segments import get_tokenizer_path
from gaugeline.llm.token_ids import Encoder
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    random_text,
    with_clashing_columns,
)


def count_sequences(histogram, capacity):
    plan = plan_packing(histogram, capacity)
    packed_counts = Counter()
    for pattern, n_sequences in plan.items():
        assert sum(pattern) <= capacity
        packed_counts.update(
            {length: n * n_sequences for length, n in Counter(pattern).items()}
        )
    assert packed_counts == Counter(histogram)
    return sum(plan.values())


def test_plan_beats_best_fit_decreasing_on_its_worst_case():
    # On this input, best-fit decreasing needs 11/9 times the optimal number of sequences.
    assert count_sequences({51: 600, 27: 600, 26: 600, 23: 1200}, 100) == 900


@pytest.mark.parametrize("scale", [1, 10**9])
def test_plan_is_near_lower_bound_at_any_scale(scale):
    rng = random.Random(7)
    length_counts = Counter(
        1 + int(rng.lognormvariate(4.5, 1)) % 256 for _ in range(5000)
    )
    histogram = {length: count * scale for length, count in length_counts.items()}
    lower_bound = math.ceil(
        sum(length * count for length, count in histogram.items()) / 256
    )
    assert count_sequences(histogram, 256) <= 1.003 * lower_bound


def brute_force_min_sequences(histogram, capacity):
    """Return the minimum number of sequences by exhaustive search over packing patterns."""

    @cache
    def min_sequences(counts):
        patterns = product(*(range(count + 1) for count in counts))
        feasible = (
            pattern
            for pattern in patterns
            if 0 < np.dot(pattern, list(histogram)) <= capacity
        )
        return min(
            (
                1 + min_sequences(tuple(np.subtract(counts, pattern)))
                for pattern in feasible
            ),
            default=0,
        )

    return min_sequences(tuple(histogram.values()))


def test_plan_is_within_one_sequence_of_optimal_for_small_histograms():
    rng = random.Random(8)
    histograms = [
        {n: rng.randint(1, 3) for n in rng.sample(range(2, 20), 4)} for _ in range(40)
    ]
    excess = [
        count_sequences(counts, 24) - brute_force_min_sequences(counts, 24)
        for counts in histograms
    ]
    assert set(excess) <= {0, 1} and sum(excess) <= 2


def test_plan_handles_edge_case_histograms():
    assert [count_sequences(counts, 8) for counts in ({}, {8: 3}, {1: 17}, {5: 4})] == [
        0,
        3,
        3,
        4,
    ]
    with pytest.raises(ValueError, match="from 1 to 8"):
        plan_packing({9: 1}, 8)


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_cached_segment_encoding_matches_tokenizer(name):
    rng = random.Random(8)
    fragments = [
        " ",
        " ",
        " ",
        "\n",
        "\xa0",
        "\u3000",
        "\x85",
        "\x1c",
        "the",
        "'s",
        "'",
        "7",
        "é",
    ]
    fragments += ["—", "😀", ".", "<|endoftext|>", "\x00"]
    tokenizer_json = Path(get_tokenizer_path(name)).read_text("utf-8")
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for _ in range(5):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(1000)
        ]
        token_ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            tokens.tolist() for tokens in np.split(token_ids, offsets[1:-1])
        ] == expected


def test_sequences_contain_every_document_piece_without_gaps(spark):
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER)
    capacity = 32
    texts = [random_text(seed, seed % 17) for seed in range(60)] + [
        " a" * 31,
        " a" * 63,
        None,
    ]
    texts += [random_text(1, 3000), *["a copy"] * 30]
    doc_ids = [*range(64), *[99] * 29, None]
    docs_df = with_clashing_columns(documents(spark, texts, doc_ids))
    packed_df = pack_pieces(
        tokenise_and_split(docs_df, tokenizer_path, capacity, end_id=2), capacity
    )
    sequences = assemble_sequences(packed_df).collect()
    tokens_by_sequence = {
        row.sequence_id: tuple(np.frombuffer(row.ids, "<u4")) for row in sequences
    }
    assert max(map(len, tokens_by_sequence.values())) == capacity

    expected = Counter()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in zip(doc_ids, texts):
        tokens = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 2)
        for piece_index, end in enumerate(reversed(range(len(tokens), 0, -capacity))):
            start = max(end - capacity, 0)
            expected[doc_id, piece_index, start, tokens[start:end]] += 1
    assert expected == Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            tokens_by_sequence[row.sequence_id][row.offset :][: row.length],
        )
        for row in packed_df.collect()
    )


def test_layout_includes_token_id_checksum_for_each_piece(spark):
    texts = [random_text(1, 900), "é 😀", None]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))
    tokens_by_doc = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
    rows = build_packing_layout(documents(spark, texts)).collect()
    for row in rows:
        token_ids = tokens_by_doc[row.doc_id][row.start : row.start + row.length]
        assert row.ids_crc32 == zlib.crc32(
            b"".join(token_id.to_bytes(4, "little") for token_id in token_ids)
        )
    assert sum(row.length for row in rows) == sum(map(len, tokens_by_doc))


def test_packing_preserves_extra_columns_and_assembly_keeps_null_ids(spark):
    docs_df = documents(spark, ["a", "b"], ids=[None, 1])
    pieces_df = tokenise_and_split(
        docs_df, get_tokenizer_path(PACKING_TOKENIZER), 8, end_id=2
    )
    packed_df = pack_pieces(with_clashing_columns(pieces_df), 8)
    assert_columns_preserved(packed_df.first(), "start", "length")
    (sequence,) = assemble_sequences(packed_df).collect()
    assert (set(sequence.doc_ids), sequence.offsets) == ({None, 1}, [0, 2])


def test_empty_input_returns_no_rows(spark):
    assert build_packing_layout(documents(spark, [])).collect() == []
    assert assemble_sequences(build_packed_pieces(documents(spark, []))).collect() == []
