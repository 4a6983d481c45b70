"""Process Arrow batches of texts in chunks of bounded size."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, struct

CHUNK_BYTES = 1 << 20
_SUM_SLICES = 64


def make_text_udf(
    setup: Callable[[], Callable[..., pa.Array]], result_type: str
) -> Callable[..., Column]:
    """Build an Arrow UDF that processes a text column, and any additional columns, in chunks.

    Each task calls ``setup`` once to get the function that computes the results for a chunk.
    """

    @arrow_udf(result_type)
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process_chunk = setup()
        for batch in batches:
            columns = batch.flatten()
            for chunk_slice in iter_chunk_slices(columns[0]):
                yield process_chunk(*(column[chunk_slice] for column in columns))

    return lambda *columns: text_udf(struct(*columns))


def sum_partition_arrays(
    df: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    like: np.ndarray,
) -> np.ndarray:
    """Compute one array per partition, with the shape and dtype of ``like``, and return their sum.

    The executors sum the arrays slice by slice, so only the total is collected to the driver.
    """
    dtype = like.dtype
    schema = "part long, numbers binary"

    def serialise_slices(slices: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for slice_id, values in slices.items():
            if values.any():
                packed = values.astype(dtype).tobytes()
                yield pa.record_batch({"part": [slice_id], "numbers": [packed]})

    def compute_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from serialise_slices(
            dict(enumerate(np.array_split(compute(batches).ravel(), _SUM_SLICES)))
        )

    def sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Accumulate in double precision so single-precision results do not depend on arrival order.
        totals = defaultdict(np.int64)
        for batch in batches:
            for slice_id, packed in zip(batch["part"].to_pylist(), batch["numbers"]):
                totals[slice_id] += np.frombuffer(packed.as_buffer(), dtype)
        yield from serialise_slices(totals)

    total = np.zeros(like.size, dtype)
    slice_views = np.array_split(total, _SUM_SLICES)
    slice_sums = (
        df.mapInArrow(compute_slices, schema)
        .repartition("part")
        .mapInArrow(sum_slices, schema)
    )
    for slice_id, packed in slice_sums.collect():
        slice_views[slice_id][:] = np.frombuffer(packed, dtype)
    return total.reshape(like.shape)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``CHUNK_BYTES`` in ``column``."""
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch[column]):
            yield batch[chunk_slice]


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of ``texts``, each exceeding ``CHUNK_BYTES`` by at most one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // CHUNK_BYTES, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments of these sizes, plus the end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment delimited by ``offsets``. Empty segments sum to zero."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array with one list per segment delimited by ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the raw bytes of each segment delimited by ``offsets``."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
