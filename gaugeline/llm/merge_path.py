"""Align two tokenisations of the same bytes with a partitioned merge of their token end offsets.

The partitioning follows Odeh, Green, Mwassi, Shmueli and Birk, "Merge Path" (2012). A merge is a
path through the grid of A tokens by B tokens that crosses each diagonal once. A binary search along
a diagonal finds that crossing, so the partitions between crossings can be merged independently.
"""

from __future__ import annotations

import numpy as np

STEPS_PER_PARTITION = 32

_SENTINEL = np.iinfo(np.int64).max


def find_group_bounds(
    ends_a: np.ndarray,
    ends_b: np.ndarray,
    steps_per_partition: int = STEPS_PER_PARTITION,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the A and B token indices at which each group starts and the last group ends.

    Both arrays of byte offsets must be strictly increasing and end at the same offset. A group ends
    at every offset they share. Overlaps left open at the end of a partition belong to the first
    group that a later partition closes, so reading the boundaries in partition order stitches the
    partitions together.
    """
    diagonals = np.arange(0, len(ends_a) + len(ends_b), steps_per_partition)
    padded = np.append(ends_a, _SENTINEL), np.append(ends_b, _SENTINEL - 1)
    idx_a = _search_diagonals(*padded, diagonals)
    tokens_a, tokens_b, is_boundary = _overlaps(
        *padded, idx_a, diagonals - idx_a, steps_per_partition
    )
    return np.append(0, tokens_a[is_boundary] + 1), np.append(
        0, tokens_b[is_boundary] + 1
    )


def _search_diagonals(
    ends_a: np.ndarray, ends_b: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """For each diagonal d, count how many of the first d merged offsets are from A. Ties go to A."""
    low = np.maximum(diagonals - (len(ends_b) - 1), 0)
    high = np.minimum(diagonals, len(ends_a) - 1)
    while (is_active := low < high).any():
        middle = (low + high) // 2
        take_a = is_active & (ends_a[middle] <= ends_b[diagonals - middle - 1])
        low = np.where(take_a, middle + 1, low)
        high = np.where(take_a, high, middle)
    return low


def _overlaps(
    ends_a: np.ndarray,
    ends_b: np.ndarray,
    idx_a: np.ndarray,
    idx_b: np.ndarray,
    num_steps: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge all partitions in lockstep.

    Returns, per partition and step, the two overlapping tokens and whether their end offsets match.
    """
    tokens_a, tokens_b = np.empty((2, num_steps, len(idx_a)), np.int32)
    is_boundary = np.empty(tokens_a.shape, bool)
    for step in range(num_steps):
        end_a = ends_a.take(idx_a, mode="clip")
        end_b = ends_b.take(idx_b, mode="clip")
        tokens_a[step], tokens_b[step], is_boundary[step] = idx_a, idx_b, end_a == end_b
        a_ends_first = end_a <= end_b
        idx_a = idx_a + a_ends_first
        idx_b = idx_b + ~a_ends_first
    return tokens_a.T, tokens_b.T, is_boundary.T
