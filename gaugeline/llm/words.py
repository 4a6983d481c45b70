"""Vectorised word splitting and n-gram hashing with numpy, avoiding a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from gaugeline.llm.batches import to_byte_buffer, sizes_to_offsets, concat_ranges

# The odd multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_BLOCK_BYTES = 8
_BLOCK_MASKS = np.array(
    [2 ** (8 * size) - 1 for size in range(_BLOCK_BYTES + 1)], np.uint64
)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` starts at byte ``offsets[t]`` and contains
    the words from ``bounds[t]`` up to, but excluding, ``bounds[t + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, fold_case: bool = False) -> Words:
        """Split texts on ASCII whitespace. ``fold_case`` lowercases A-Z only."""
        data, offsets = to_byte_buffer(texts)
        if fold_case:
            data = data | (
                ((data >= ord("A")) & (data <= ord("Z"))).view(np.uint8) << 5
            )
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        is_continuation = np.zeros(len(data) + 1, bool)
        is_continuation[1:-1] = in_word[1:] & in_word[:-1]
        is_continuation[offsets] = False
        starts = np.flatnonzero(in_word & ~is_continuation[:-1])
        ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self, seed: int = 1) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        return hash_byte_ranges(self.data, self.starts, self.ends, seed)

    def run_starts(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index of each n-gram within a text, and the count per text."""
        counts = np.maximum(self.counts - n + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), counts


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 1
) -> np.ndarray:
    """Return a 64-bit hash of each non-empty byte range, processed in eight-byte blocks."""
    padded = np.concatenate([data, np.zeros(_BLOCK_BYTES, np.uint8)])
    blocks = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_blocks(
        block_starts: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        salt = (
            remaining_bytes.view(np.uint64) + np.uint64(seed << 40)
        ) * _GOLDEN_RATIO_64
        return mix_bits(
            (
                blocks[block_starts]
                & _BLOCK_MASKS[np.minimum(remaining_bytes, _BLOCK_BYTES)]
            )
            ^ salt
        )

    sizes = ends - starts
    hashes = hash_blocks(starts, sizes)
    long_ranges = np.flatnonzero(sizes > _BLOCK_BYTES)
    tail_counts = (sizes[long_ranges] - 1) // _BLOCK_BYTES
    range_indices = np.repeat(long_ranges, tail_counts)
    tail_starts = starts[range_indices] + _BLOCK_BYTES * concat_ranges(
        np.ones_like(tail_counts), tail_counts
    )
    tail_hashes = hash_blocks(tail_starts, ends[range_indices] - tail_starts)
    hashes[long_ranges] += np.add.reduceat(
        tail_hashes, sizes_to_offsets(tail_counts)[:-1]
    )
    return hashes


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every window of ``n`` consecutive hashes by repeatedly doubling the window length."""
    length = 1
    while length < n:
        step = min(length, n - length)
        # "a b c" and "a b b c" have the same halves, so mix in the step to avoid a collision.
        hashes = mix_bits(
            hashes[:-step] * (_GOLDEN_RATIO_64 + np.uint64(2 * step)) + hashes[step:]
        )
        length += step
    return hashes


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers in place. The mapping is bijective."""
    for multiplier in _MIX_MULTIPLIERS:
        values ^= values >> np.uint64(30)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values
