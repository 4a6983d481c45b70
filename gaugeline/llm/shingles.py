"""Compute word shingle sets for texts, in a global order that puts rare shingles first."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gaugeline.llm.batches import iter_chunk_slices, sum_partition_arrays
from gaugeline.llm.words import Words, hash_ngrams

_BUCKET_BITS = 18
_LOW_BITS = np.uint64(64 - _BUCKET_BITS)
_LOW_MASK = np.uint64(2 ** (64 - _BUCKET_BITS) - 1)


def iter_shingle_sets(
    texts: pa.Array, shingle_size: int, bucket_ranks: np.ndarray | None = None
) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's ``shingle_size``-word shingles.

    ASCII letters are lowercased, and a text with fewer words forms a single shingle. The high bits
    of a hash identify its bucket. If ``bucket_ranks`` is given, they are replaced by the bucket's
    rank, which introduces no collisions.
    """
    for chunk_slice in iter_chunk_slices(texts):
        words = Words.of(texts[chunk_slice], fold_case=True)
        word_hashes = words.hashes()
        ngram_hashes = hash_ngrams(word_hashes, shingle_size)
        for start, end in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
            if end - start >= shingle_size:
                shingles = ngram_hashes[start : end - shingle_size + 1]
            else:
                shingles = hash_ngrams(word_hashes[start:end], end - start)
            if bucket_ranks is not None:
                ranks = bucket_ranks[(shingles >> _LOW_BITS).view(np.int64)]
                shingles = ranks << _LOW_BITS | shingles & _LOW_MASK
            ordered = np.sort(shingles)
            yield np.concatenate(
                [ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]]
            )


def rank_buckets(texts_df: DataFrame, shingle_size: int) -> np.ndarray:
    """Count shingles in a fixed number of hash buckets and rank the buckets by ascending count."""

    def count_shingles(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(2**_BUCKET_BITS, np.int64)
        for batch in batches:
            for shingles in iter_shingle_sets(batch["text"], shingle_size):
                counts[(shingles >> _LOW_BITS).view(np.int64)] += 1
        return counts

    totals = sum_partition_arrays(
        texts_df.select("text"), count_shingles, like=count_shingles([])
    )
    return np.argsort(np.argsort(totals, stable=True)).astype(np.uint64)
