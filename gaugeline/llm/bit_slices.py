"""A bit-sliced index of integer vectors with top-k inner product search.

Based on Rinfret, O'Neil and O'Neil, "Bit-Sliced Index Arithmetic" (2001). A slice is a bitmap
holding one bit of one attribute for all rows, so each word operation processes 64 rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_WORD_BITS = 64


class BitSlicedIndex:
    """The ``slices`` of a block of rows, indexed by bit (least significant first) and attribute.

    Rows and queries are matrices of integers stored as floats, which avoids integer overflow.
    """

    def __init__(self, slices: np.ndarray) -> None:
        self.slices = slices
        num_bits, self._attributes, num_words = slices.shape
        # A negative weight selects the complement of a slice; padding selects the empty bitmap.
        empty = np.zeros((num_bits, 1, num_words), np.uint64)
        self._selectable = np.concatenate([slices, ~slices, empty], axis=1)

    @classmethod
    def of(cls, rows: np.ndarray) -> BitSlicedIndex:
        """Build an index of the rows. Inverting the sign bit offsets values to be non-negative."""
        *bit_planes, is_negative = _iter_bit_planes(
            rows.T, _max_bit_length(np.maximum(rows, -1 - rows)) + 1
        )
        return cls(
            np.stack([_pack_masks(masks) for masks in (*bit_planes, ~is_negative)])
        )

    def top_rows(
        self, queries: np.ndarray, allowed_mask: np.ndarray, k: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (query, row, score) for each query's top ``k`` allowed rows.

        Ties are broken in favour of the lower row index.
        """
        queries = queries[:, : self._attributes]
        tied = _pack_masks(allowed_mask)
        selected = np.zeros_like(tied)
        score_slices = self._score_slices(queries, tied.shape)
        for score_slice in score_slices[::-1]:
            candidates = selected | (tied & score_slice)
            exceeds_k = np.bitwise_count(candidates).sum(axis=1, keepdims=True) > k
            selected = np.where(exceeds_k, selected, candidates)
            tied &= np.where(exceeds_k, score_slice, ~score_slice)
        is_selected = _unpack_bitmaps(selected)
        is_tied = _unpack_bitmaps(tied)
        remaining = k - is_selected.sum(axis=1, keepdims=True)
        query_ids, row_ids = np.nonzero(
            is_selected | (is_tied & (is_tied.cumsum(axis=1) <= remaining))
        )

        score_bits = (
            score_slices.view(np.uint8)[:, query_ids, row_ids // 8] >> (7 - row_ids % 8)
            & 1
        )
        packed_scores = np.packbits(score_bits.T, axis=1, bitorder="little")
        biases = list(map(self._bias, queries))
        for query_id, row_id, packed_score in zip(query_ids, row_ids, packed_scores):
            yield query_id, row_id, int.from_bytes(
                packed_score.tobytes(), "little"
            ) - biases[query_id]

    def _bias(self, query: np.ndarray) -> int:
        """Return the constant that offsetting and complementing add to each score of the query."""
        positive_sum, negative_sum = (
            sum(map(int, weights[weights > 0])) for weights in (query, -query)
        )
        return (positive_sum + negative_sum) * 2 ** (
            len(self.slices) - 1
        ) - negative_sum

    def _score_slices(self, queries: np.ndarray, shape: tuple[int, ...]) -> np.ndarray:
        """Compute the bit slices of every query's scores, least significant first.

        Uses shift-and-add: bit j of a weight adds slice b of its attribute at bit position j + b.
        """
        selections = self._selections(queries)
        num_positions = len(selections) + len(self.slices) - 1 if selections else 0
        carries = np.zeros((0, *shape), np.uint64)
        sums = []
        while len(sums) < num_positions or carries.any():
            addends = [
                self._selectable[len(sums) - bit][selection]
                for bit, selection in enumerate(selections)
                if 0 <= len(sums) - bit < len(self.slices)
            ]
            total, carries = _carry_save_add(np.concatenate([carries, *addends]))
            sums.append(total)
        return np.array(sums, np.uint64).reshape(-1, *shape)

    def _selections(self, queries: np.ndarray) -> list[np.ndarray]:
        """Return the bitmap indices each weight bit selects, padded with the empty bitmap's."""
        weights = np.abs(queries).T
        empty_index = 2 * self._attributes
        bitmap_indices = np.arange(len(weights))[:, None] + self._attributes * (
            queries.T < 0
        )
        return [
            np.sort(np.where(is_set, bitmap_indices, empty_index), axis=0)[
                : is_set.sum(axis=0).max()
            ]
            for is_set in _iter_bit_planes(weights, _max_bit_length(weights))
        ]


def _max_bit_length(values: np.ndarray) -> int:
    return int(values.max(initial=0)).bit_length()


def _iter_bit_planes(values: np.ndarray, num_bits: int) -> Iterator[np.ndarray]:
    """Yield the lowest ``num_bits`` two's complement bit planes. Halving a float is exact."""
    for _ in range(num_bits):
        halves = np.floor(values / 2)
        yield values != 2 * halves
        values = halves


def _unpack_bitmaps(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=1).view(bool)


def _pack_masks(masks: np.ndarray) -> np.ndarray:
    padded = np.pad(masks, [(0, 0), (0, -masks.shape[1] % _WORD_BITS)])
    return np.ascontiguousarray(np.packbits(padded, axis=1)).view(np.uint64)


def _carry_save_add(addends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add bitmaps of equal weight with full adders. Return the sum and the carries."""
    zeros = np.zeros((1, *addends.shape[1:]), np.uint64)
    carries = [zeros[:0]]
    while len(addends) > 1:
        if len(addends) == 2:
            addends = np.concatenate([addends, zeros])
        num_adders = len(addends) // 3
        first = addends[:num_adders]
        second = addends[num_adders : 2 * num_adders]
        rest = addends[2 * num_adders :]
        partial_sum = first ^ second
        carries.append((first & second) | (partial_sum & rest[:num_adders]))
        rest[:num_adders] ^= partial_sum
        addends = rest
    return (addends if len(addends) else zeros)[0], np.concatenate(carries)
