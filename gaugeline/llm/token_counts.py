"""Count the tokens of a unigram tokenizer without materialising them.

An Aho-Corasick automaton finds every vocabulary piece in a text. The Viterbi pass over those
matches tracks only the best score and its token count, so no backtracking is needed.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from gaugeline.llm.batches import (
    to_binary_array,
    to_byte_buffer,
    sum_segments,
    make_text_udf,
)
from gaugeline.llm.columns import text_or_empty
from gaugeline.llm.execution import cache_per_worker
from gaugeline.llm.segments import SegmentCache, split_segments

# Unigram conventions: the space symbol, and the unknown token's penalty below the minimum score.
SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class UnigramVocabulary:
    """Pieces and their scores. With ``byte_fallback``, unknown text counts one token per byte."""

    scores: Mapping[str, float]
    byte_fallback: bool = True

    @classmethod
    def from_sentencepiece(cls, path: str) -> UnigramVocabulary:
        """Load the regular pieces and scores of a SentencePiece model, ignoring its normalisation.

        A BPE model is treated as a unigram model over its pieces, so counts differ from the BPE's.
        """
        model = SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        piece_ids = range(model.get_piece_size())
        regular_ids = (
            piece_id
            for piece_id in piece_ids
            if not any(check(piece_id) for check in special_checks)
        )
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in regular_ids
        }
        return cls(scores, any(map(model.is_byte, piece_ids)))

    @classmethod
    def from_json(cls, path: str) -> UnigramVocabulary:
        """Load the pieces and scores of a ``tokenizers`` JSON file, ignoring its normalisation."""
        model = json.loads(Path(path).read_text("utf-8"))["model"]
        if model["type"] != "Unigram":
            raise ValueError(f"{path} holds no unigram model")
        return cls(dict(model["vocab"]), model.get("byte_fallback", False))


def count_tokens(docs_df: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add ``n_tokens``, the number of tokens in the best-scoring segmentation of each full text.

    Follows the unigram model in the ``tokenizers`` library. Each text gets a leading space, and
    scores are summed in double precision. An out-of-vocabulary character may be treated as unknown,
    and consecutive unknowns count as one token unless byte fallback is enabled. Ties go to the
    segmentation with the longer last piece. Null and empty texts have zero tokens. Rows are counted
    independently, so duplicate rows get identical counts.
    """
    spark = docs_df.sparkSession
    broadcast_vocab = spark.sparkContext.broadcast(
        (dict(vocabulary.scores), vocabulary.byte_fallback)
    )
    get_counter = cache_per_worker(
        spark, lambda: _build_token_counter(*broadcast_vocab.value)
    )
    count_udf = make_text_udf(get_counter, "long")
    return docs_df.withColumn("n_tokens", count_udf(text_or_empty()))


class _ViterbiCounter:
    """Counts tokens in texts that use plain spaces instead of ``SPACE_MARKER``."""

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool) -> None:
        self._byte_fallback = byte_fallback
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, True))
        self._automaton.make_automaton()

    def count(self, text: str) -> int:
        """Return the token count of the best-scoring segmentation.

        Matches are ordered by end position, longest first, and a later match wins only with a
        strictly higher score.
        """
        best_scores = [0.0] + [-np.inf] * len(text)
        token_counts = [0] * len(best_scores)
        unknown_run_end = -1
        for last_index, (length, score, is_known) in self._matches(text):
            end = last_index + 1
            path_score = best_scores[end - length] + score
            if path_score > best_scores[end]:
                best_scores[end] = path_score
                if is_known:
                    token_counts[end] = token_counts[end - length] + 1
                elif self._byte_fallback:
                    token_counts[end] = token_counts[last_index] + len(
                        text[last_index].encode()
                    )
                else:
                    token_counts[end] = token_counts[last_index] + (
                        unknown_run_end != last_index
                    )
                    unknown_run_end = end
        return token_counts[-1]

    def _matches(self, text: str) -> Iterable[tuple[int, tuple[int, float, bool]]]:
        known_matches = self._automaton.iter(text)
        if self._characters.issuperset(text):
            return known_matches
        unknown_matches = [
            (index, (1, self._unknown_score, False))
            for index, character in enumerate(text)
            if character not in self._characters
        ]
        return sorted([*known_matches, *unknown_matches], key=lambda match: match[0])


def _build_token_counter(scores: Mapping[str, float], byte_fallback: bool) -> Callable:
    scores = {
        piece.replace(SPACE_MARKER, " "): score for piece, score in scores.items()
    }
    viterbi = _ViterbiCounter(scores, byte_fallback)
    # If no piece crosses a word boundary, every segmentation splits where a run of spaces starts.
    can_split_words = not any(re.search("[^ ] ", piece) for piece in scores)

    def count_segments(segments: pa.Array) -> pa.Array:
        texts = segments.cast(pa.string()).to_numpy(zero_copy_only=False)
        counts = np.fromiter(map(viterbi.count, texts), np.uint32, len(texts))
        return to_binary_array(counts, np.arange(len(counts) + 1))

    segment_cache = SegmentCache(count_segments)

    def count_texts(texts: pa.Array) -> pa.Array:
        normalized = pc.replace_substring(texts, SPACE_MARKER, " ").cast(pa.string())
        prefix = pc.if_else(pc.equal(normalized, ""), "", " ")
        data, offsets = to_byte_buffer(
            pc.binary_join_element_wise(prefix, normalized, "")
        )
        is_space = data == ord(" ")
        is_boundary = is_space & ~np.roll(is_space, 1) & can_split_words
        segments, bounds = split_segments(data, offsets, is_boundary)
        counts, _ = to_byte_buffer(segment_cache(segments))
        return pa.array(sum_segments(counts.view(np.uint32), bounds))

    return count_texts
