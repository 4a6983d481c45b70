"""Cache tokenisation results per distinct text segment, since most words in a corpus repeat."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gaugeline.llm.batches import to_binary_array, to_byte_buffer
from gaugeline.llm.words import hash_byte_ranges

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_MAX_CACHE_BYTES = 16 << 20


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def split_segments(
    data: np.ndarray, offsets: np.ndarray, is_boundary: np.ndarray
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts before each boundary byte. Return the segments and per-text segment offsets."""
    is_boundary = np.append(is_boundary, True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


class SegmentCache:
    """A size-bounded cache that memoises ``compute`` over non-empty segments.

    Hash lookups are verified by comparing bytes, so collisions are safe. When the cache is full it
    evicts the newest quarter of its entries, since frequent segments tend to be seen early.
    """

    def __init__(
        self,
        compute: Callable[[pa.BinaryArray], pa.BinaryArray],
        capacity: int = _MAX_CACHE_BYTES,
    ) -> None:
        self._compute = compute
        self._capacity = capacity
        self._places = np.zeros(capacity // 4, np.int32)
        self._known = _GrowableBinaryArray()
        self._results = _GrowableBinaryArray()
        # Unused hash slots point to entry 0, so fill it with a placeholder.
        self._learn(pa.array([b" "]))

    def __call__(self, segments: pa.BinaryArray) -> pa.BinaryArray:
        data, offsets = to_byte_buffer(segments)
        slots = (
            hash_byte_ranges(data, offsets[:-1], offsets[1:]) % len(self._places)
        ).view(np.int64)
        entry_indices = self._places[slots]
        misses = pc.indices_nonzero(
            pc.not_equal(self._known.take(entry_indices), segments)
        ).to_numpy()
        encoded_misses = segments.take(misses).dictionary_encode()
        self._places[slots[misses]] = entry_indices[misses] = (
            self._known.count + encoded_misses.indices.to_numpy()
        )
        self._learn(encoded_misses.dictionary)
        results = self._results.take(entry_indices)
        while self._known.size > self._capacity:
            self._known.count = self._results.count = self._known.count * 3 // 4
            self._places[self._places >= self._known.count] = 0
        return results

    def _learn(self, segments: pa.BinaryArray) -> None:
        self._results.extend(self._compute(segments))
        self._known.extend(segments)


class _GrowableBinaryArray:
    """An array of byte strings that, unlike an Arrow array, is not copied on every append."""

    def __init__(self) -> None:
        self.count = 0
        self._data = np.empty(0, np.uint8)
        self._offsets = np.zeros(1, np.int32)

    @property
    def size(self) -> int:
        return int(self._offsets[self.count])

    def extend(self, items: pa.BinaryArray) -> None:
        data, offsets = to_byte_buffer(items)
        self._data = _write_to_buffer(self._data, self.size, data)
        self._offsets = _write_to_buffer(self._offsets, self.count, self.size + offsets)
        self.count += len(items)

    def take(self, indices: np.ndarray) -> pa.BinaryArray:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), self.count, buffers).take(indices)


def _write_to_buffer(buffer: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
    end = start + len(values)
    if end > len(buffer):
        buffer, existing_values = np.empty(2 * end, buffer.dtype), buffer[:start]
        buffer[:start] = existing_values
    buffer[start:end] = values
    return buffer
