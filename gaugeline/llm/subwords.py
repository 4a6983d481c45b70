"""Feature hashing for words, word n-grams and character n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from gaugeline.llm.batches import sizes_to_offsets, concat_ranges, sum_segments
from gaugeline.llm.words import Words, hash_ngrams, mix_bits

GRAM_SIZES = (3, 4, 5)
PHRASE_WORDS = 3

# Added once per text, so its relative frequency tells the model how short the text is.
_END_OF_TEXT_BUCKET = 0
# Phrases already seen in the same text map here, since mean pooling would otherwise hide repeats.
_REPEATED_PHRASE_BUCKET = 1
_SPACE_CODE_POINT = ord(" ")


@dataclass(frozen=True)
class SubwordFeatures:
    """Hashed features for a batch of texts, computed once per distinct word.

    Text ``t`` has the word ids ``words[bounds[t]:bounds[t + 1]]``, and word id ``w`` has the
    buckets ``features[offsets[w]:offsets[w + 1]]``. The word n-gram buckets of text ``t`` are
    ``phrases[phrase_bounds[t]:phrase_bounds[t + 1]]``.
    """

    words: np.ndarray
    bounds: np.ndarray
    features: np.ndarray
    offsets: np.ndarray
    phrases: np.ndarray
    phrase_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, bucket_bits: int) -> SubwordFeatures:
        """Hash words, their space-padded character n-grams, and word n-grams into buckets."""
        words = Words.of(texts)
        word_hashes = words.hashes()
        encoded = pa.array(word_hashes).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        representative_indices = np.empty(len(encoded.dictionary), np.int64)
        representative_indices[word_ids] = np.arange(len(word_ids))
        code_points = _space_padded_code_points(words, representative_indices)

        space_indices = np.flatnonzero(code_points == _SPACE_CODE_POINT)
        max_ngram_sizes = (
            np.repeat(space_indices[1:], np.diff(space_indices))
            - np.arange(space_indices[-1])
            + 1
        )
        hashes = np.zeros((len(max_ngram_sizes), 1 + len(GRAM_SIZES)), np.uint64)
        is_valid = np.zeros(hashes.shape, bool)
        hashes[space_indices[:-1], 0], is_valid[space_indices[:-1], 0] = (
            encoded.dictionary.to_numpy(),
            True,
        )
        char_hashes = mix_bits(
            np.pad(code_points, (0, max(GRAM_SIZES))).astype(np.uint64)
        )
        for column, size in enumerate(GRAM_SIZES, 1):
            hashes[:, column] = hash_ngrams(char_hashes, size)[: len(max_ngram_sizes)]
            is_valid[:, column] = max_ngram_sizes >= size
        features = _hash_to_buckets(hashes[is_valid], bucket_bits)
        counts = 1 + sum(
            np.maximum(np.diff(space_indices) + 2 - size, 0) for size in GRAM_SIZES
        )
        phrases = _compute_phrase_buckets(words, word_hashes, bucket_bits)
        return cls(word_ids, words.bounds, features, sizes_to_offsets(counts), *phrases)

    def means(self, bucket_values: np.ndarray) -> np.ndarray:
        """Return the mean of ``bucket_values`` over each text's features."""
        word_sums = sum_segments(bucket_values[self.features], self.offsets)
        sums = (
            sum_segments(word_sums[self.words], self.bounds)
            + bucket_values[_END_OF_TEXT_BUCKET]
        )
        sums += sum_segments(bucket_values[self.phrases], self.phrase_bounds)
        counts = sum_segments(np.diff(self.offsets)[self.words], self.bounds) + 1
        return sums / (counts + np.diff(self.phrase_bounds))

    def shares(self, text_index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct buckets of one text and their relative frequencies."""
        word_ids = self.words[self.bounds[text_index] : self.bounds[text_index + 1]]
        sizes = self.offsets[word_ids + 1] - self.offsets[word_ids]
        word_features = self.features[concat_ranges(self.offsets[word_ids], sizes)]
        phrases = self.phrases[
            self.phrase_bounds[text_index] : self.phrase_bounds[text_index + 1]
        ]
        features = np.concatenate([word_features, phrases, [_END_OF_TEXT_BUCKET]])
        buckets, counts = np.unique(features, return_counts=True)
        return buckets, (counts / len(features)).astype(np.float32)


def _hash_to_buckets(hashes: np.ndarray, bucket_bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bucket_bits)).view(np.int64)


def _compute_phrase_buckets(
    words: Words, word_hashes: np.ndarray, bucket_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    starts, counts = words.run_starts(PHRASE_WORDS)
    phrase_hashes = hash_ngrams(word_hashes, PHRASE_WORDS)[starts]
    per_text_keys = phrase_hashes + np.repeat(
        np.arange(len(counts), dtype=np.uint64), counts
    )
    phrase_ids = pa.array(per_text_keys).dictionary_encode().indices.to_numpy()
    is_new = np.diff(np.maximum.accumulate(phrase_ids), prepend=-1) > 0
    return np.where(
        is_new, _hash_to_buckets(phrase_hashes, bucket_bits), _REPEATED_PHRASE_BUCKET
    ), sizes_to_offsets(counts)


def _space_padded_code_points(words: Words, indices: np.ndarray) -> np.ndarray:
    """Return the code points of the selected words, separated and surrounded by single spaces."""
    sizes = words.ends[indices] - words.starts[indices]
    padded = np.insert(
        words.data[concat_ranges(words.starts[indices], sizes)],
        sizes_to_offsets(sizes),
        _SPACE_CODE_POINT,
    )
    return np.frombuffer(
        padded.tobytes().decode(errors="replace").encode("utf-32-le"), "<u4"
    )
