"""Exact Jaccard similarity self-join within one tile, using set relations to prune work.

Follows Wang et al., "Leveraging Set Relations in Exact Set Similarity Join" (2017). Posting lists
are split into blocks by set size and sorted by token position, so one failed position filter skips
the rest of a block. A set that is similar to an already probed set needs no index probe: its
matches are derived from that set's results and the few tokens in which the two differ.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from gaugeline.llm.batches import sizes_to_offsets, concat_ranges, sum_segments

_UNKNOWN = -1


def min_overlap(size, threshold_pct: int):
    """Return the fewest tokens a set must share with another to be ``threshold_pct``% similar."""
    return -(-size * threshold_pct // 100)


class SkippingJoin:
    """Similarity self-join over non-empty sets, each given as an array of distinct tokens."""

    def __init__(self, sets: Sequence[np.ndarray], threshold_pct: int) -> None:
        self._percent = threshold_pct
        self._sizes = np.array([len(tokens) for tokens in sets])
        self._offsets = sizes_to_offsets(self._sizes)
        set_ids = np.repeat(np.arange(len(sets)), self._sizes)

        # Renumber tokens by ascending frequency within this tile, and sort each set in that order.
        raw_tokens = np.concatenate(sets)
        _, tokens, token_freqs = np.unique(
            raw_tokens, return_inverse=True, return_counts=True
        )
        freq_order = np.argsort(token_freqs, stable=True)
        ranks = np.argsort(freq_order)[tokens]
        self._tokens = np.sort(set_ids * len(token_freqs) + ranks) - set_ids * len(
            token_freqs
        )
        self._marks = np.zeros(len(token_freqs), bool)
        self._index_prefixes(set_ids)
        self._index_exceptions(set_ids, token_freqs[freq_order])

    def answers(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each set's id with the ids of all sets similar to it, including itself."""
        is_pending = np.ones(len(self._sizes), bool)
        for pivot_id in np.argsort(self._sizes, stable=True).tolist():
            if not is_pending[pivot_id]:
                continue
            overlaps = np.full(len(self._sizes), _UNKNOWN)
            candidates = self._probe(pivot_id)
            overlaps[candidates] = self._overlaps(pivot_id, candidates)
            is_match = overlaps >= self._needed(self._sizes[pivot_id], self._sizes)
            is_pending[pivot_id] = False
            yield pivot_id, np.flatnonzero(is_match)
            for match_id in np.flatnonzero(is_match & is_pending).tolist():
                is_pending[match_id] = False
                yield match_id, self._derive(match_id, pivot_id, overlaps)

    def _index_prefixes(self, set_ids: np.ndarray) -> None:
        sizes = self._sizes[set_ids]
        positions = np.arange(len(set_ids)) - self._offsets[set_ids]
        entries = np.flatnonzero(positions <= sizes - min_overlap(sizes, self._percent))
        self._stride = int(self._sizes.max()) + 1
        keys = self._tokens[entries] * self._stride + sizes[entries]
        order = np.lexsort((positions[entries], keys))
        entries, keys = entries[order], keys[order]
        is_block_start = np.diff(keys, prepend=-1) > 0
        self._block_keys, self._block_starts = keys[is_block_start], np.flatnonzero(
            is_block_start
        )
        self._entry_keys = (np.cumsum(is_block_start) - 1) * self._stride + positions[
            entries
        ]
        self._entry_owners = set_ids[entries]

    def _index_exceptions(self, set_ids: np.ndarray, token_freqs: np.ndarray) -> None:
        """Index each token by the sets that contain it or, if most do, the sets that lack it."""
        self._first_common = int(
            np.searchsorted(token_freqs, len(self._sizes) // 2, "right")
        )
        is_common = self._tokens >= self._first_common
        is_absent = np.ones(
            (len(token_freqs) - self._first_common, len(self._sizes)), bool
        )
        is_absent[self._tokens[is_common] - self._first_common, set_ids[is_common]] = (
            False
        )
        rare_postings = set_ids[~is_common][np.argsort(self._tokens[~is_common])]
        self._exceptions = np.concatenate([rare_postings, np.nonzero(is_absent)[1]])
        self._exception_counts = np.concatenate(
            [token_freqs[: self._first_common], is_absent.sum(axis=1)]
        )
        self._exception_starts = sizes_to_offsets(self._exception_counts)

    def _probe(self, set_id: int) -> np.ndarray:
        """Return candidate sets whose first token shared with this set is early enough in both."""
        size = self._sizes[set_id]
        threshold_pct = self._percent
        min_size = min_overlap(size, threshold_pct)
        prefix_keys = self._set(set_id)[: size - min_size + 1] * self._stride
        max_sizes = (size - np.arange(len(prefix_keys))) * (
            100 + threshold_pct
        ) // threshold_pct - size
        lower = np.searchsorted(self._block_keys, prefix_keys + min_size)
        upper = np.searchsorted(
            self._block_keys, prefix_keys + np.minimum(max_sizes + 1, self._stride)
        )
        blocks = concat_ranges(lower, np.maximum(upper - lower, 0))

        sizes = self._block_keys[blocks] % self._stride
        starts = self._block_starts[blocks]
        max_positions = sizes - self._needed(size, sizes)
        ends = np.searchsorted(
            self._entry_keys, blocks * self._stride + max_positions, "right"
        )
        entries = concat_ranges(starts, np.maximum(ends - starts, 0))
        return np.flatnonzero(np.bincount(self._entry_owners[entries]))

    def _derive(self, set_id: int, pivot_id: int, overlaps: np.ndarray) -> np.ndarray:
        """Derive a set's matches from the ``overlaps`` of a pivot of equal or smaller size.

        The set requires at least as much overlap as the pivot, so a set that does not match the
        pivot can only qualify with a positive overlap delta. Only then is its overlap with the
        pivot computed, and it is cached in ``overlaps`` in place.
        """
        added = self._beyond(set_id, pivot_id)
        removed = self._beyond(pivot_id, set_id)
        deltas = self._held_by_each(added) - self._held_by_each(removed)
        uncached_ids = np.flatnonzero((deltas > 0) & (overlaps == _UNKNOWN))
        if len(uncached_ids):
            overlaps[uncached_ids] = self._overlaps(pivot_id, uncached_ids)
        meets_threshold = overlaps + deltas >= self._needed(
            self._sizes[set_id], self._sizes
        )
        return np.flatnonzero(meets_threshold & (overlaps != _UNKNOWN))

    def _held_by_each(self, tokens: np.ndarray) -> np.ndarray:
        is_common = tokens >= self._first_common
        counts = self._exception_counts[tokens]
        set_ids = self._exceptions[
            concat_ranges(self._exception_starts[tokens], counts)
        ]
        signs = np.repeat(np.where(is_common, -1.0, 1.0), counts)
        return is_common.sum() + np.bincount(set_ids, signs, len(self._sizes))

    def _overlaps(self, set_id: int, other_ids: np.ndarray) -> np.ndarray:
        sizes = self._sizes[other_ids]
        tokens = self._tokens[concat_ranges(self._offsets[other_ids], sizes)]
        return sum_segments(self._has(set_id, tokens), sizes_to_offsets(sizes))

    def _beyond(self, set_id: int, other_id: int) -> np.ndarray:
        tokens = self._set(set_id)
        return tokens[~self._has(other_id, tokens)]

    def _has(self, set_id: int, tokens: np.ndarray) -> np.ndarray:
        self._marks[self._set(set_id)] = True
        is_member = self._marks[tokens]
        self._marks[self._set(set_id)] = False
        return is_member

    def _set(self, set_id: int) -> np.ndarray:
        return self._tokens[self._offsets[set_id] : self._offsets[set_id + 1]]

    def _needed(self, size, other_sizes: np.ndarray) -> np.ndarray:
        return -(-(size + other_sizes) * self._percent // (100 + self._percent))
