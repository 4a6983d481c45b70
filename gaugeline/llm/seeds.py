"""Word-level kernels for passage deduplication: winnowing, seed extension and removal.

A window is a run of words of the minimum length that counts as a repeat. Its anchor is its
minimizer, the short n-gram with the lowest hash. Identical windows therefore have the same anchor
at the same offset, as guaranteed by Schleimer, Wilkerson and Aiken, "Winnowing" (2003).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from gaugeline.llm.batches import (
    iter_chunks,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
)
from gaugeline.llm.words import Words, hash_ngrams

# A seed is one occurrence of an anchor, at word offset ``position``. It anchors ``windows``
# consecutive windows starting at word offset ``first``, spanning bytes ``byte_from`` to ``byte_to``.
SEED_SCHEMA = (
    "doc_id long, version long, anchor long, position int, first int, windows int,"
    " byte_from int, byte_to int"
)
EXTENSION_SCHEMA = (
    "doc_id long, version long, repeats array<struct<first int, windows int>>,"
    " unmatched array<struct<high long, low long, first int>>"
)
REMOVAL_RESULT_TYPE = "struct<text string, n_words long, n_removed long, removed array<struct<start int, end int>>>"

_REPEATS_ARROW_TYPE = pa.list_(
    pa.struct([("first", pa.int32()), ("windows", pa.int32())])
)
_REMOVED_ARROW_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_POSITION_MASK = np.uint64(2**32 - 1)


def winnow(
    batches: Iterator[pa.RecordBatch], window: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield each text's seeds, keeping only the first of any that anchor identical windows."""
    for chunk in iter_chunks(batches):
        words = Words.of(chunk["text"])
        window_starts, _ = words.run_starts(window)
        if not len(window_starts):
            continue
        word_hashes = words.hashes()
        ngram_hashes = hash_ngrams(word_hashes, anchor_words)
        anchors = _find_minimizers(ngram_hashes, window - anchor_words + 1)[
            window_starts
        ]
        seed_offsets = np.flatnonzero(np.diff(anchors, prepend=-1))
        window_counts = np.diff(seed_offsets, append=len(window_starts))
        doc_idx = (
            np.searchsorted(words.bounds, window_starts[seed_offsets], "right") - 1
        )

        dedup_keys = np.add.reduceat(
            hash_ngrams(word_hashes, window)[window_starts], seed_offsets
        ) + doc_idx.view(np.uint64)
        unique_idx = np.sort(np.unique(dedup_keys, return_index=True)[1])
        doc_idx, window_counts = doc_idx[unique_idx], window_counts[unique_idx]
        anchor_pos = anchors[seed_offsets[unique_idx]]
        first_word = window_starts[seed_offsets[unique_idx]]
        location_columns = {
            "position": anchor_pos - words.bounds[doc_idx],
            "first": first_word - words.bounds[doc_idx],
            "windows": window_counts,
            "byte_from": words.starts[first_word] - words.offsets[doc_idx],
            "byte_to": words.ends[first_word + window_counts + window - 2]
            - words.offsets[doc_idx],
        }
        yield pa.record_batch(
            {name: chunk[name].take(doc_idx) for name in ("doc_id", "version")}
            | {"anchor": ngram_hashes[anchor_pos].view(np.int64)}
            | {
                name: values.astype(np.int32)
                for name, values in location_columns.items()
            }
        )


def extend(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Extend the seeds of each ``passage`` against its ``source``, the leader's text.

    Yields the window ranges of the maximal repeats, plus a 128-bit fingerprint for each window
    that does not match the leader but may match another occurrence of the anchor.
    """
    for chunk in iter_chunks(batches, "passage"):
        pairs = zip(
            *(chunk[name].to_pylist() for name in ("passage", "source", "alignment"))
        )
        repeats, unmatched = zip(*(_extend_pair(*pair, window) for pair in pairs))

        unmatched_counts = np.array([len(starts) for starts in unmatched])
        unmatched_starts = np.array(
            [start for starts in unmatched for start in starts], np.int32
        )
        words = Words.of(chunk["passage"].filter(unmatched_counts > 0))
        shifts = (
            words.bounds[:-1]
            - chunk["alignment"].field("first").to_numpy()[unmatched_counts > 0]
        )
        window_starts = unmatched_starts + np.repeat(
            shifts, unmatched_counts[unmatched_counts > 0]
        )
        hash_halves = [
            hash_ngrams(words.hashes(hash_seed), window)[window_starts].view(np.int64)
            for hash_seed in (1, 2)
        ]
        fingerprints = pa.StructArray.from_arrays(
            [*hash_halves, unmatched_starts], ["high", "low", "first"]
        )
        yield pa.record_batch(
            {name: chunk["alignment"].field(name) for name in ("doc_id", "version")}
            | {"repeats": pa.array(repeats, _REPEATS_ARROW_TYPE)}
            | {
                "unmatched": to_list_array(
                    fingerprints, sizes_to_offsets(unmatched_counts)
                )
            }
        )


def cut(texts: pa.Array, repeats: pa.ListArray, window: int) -> pa.StructArray:
    """Remove the repeated windows from each text. The output ``text`` is null if unchanged."""
    words = Words.of(texts)
    cleaned_texts = [None] * len(texts)
    removed_runs = [[]] * len(texts)
    affected_rows = np.flatnonzero(repeats.is_valid().to_numpy(zero_copy_only=False))
    affected_words = Words.of(texts.take(affected_rows))
    window_hashes = hash_ngrams(affected_words.hashes(), window)
    for row, begin, end in zip(
        affected_rows, affected_words.bounds, affected_words.bounds[1:]
    ):
        row_repeats = repeats[row].values
        repeat_starts = concat_ranges(
            row_repeats.field("first").to_numpy(),
            row_repeats.field("windows").to_numpy(),
        )
        # A window that recurs within a text is seeded only once, so find all its copies by hash.
        row_hashes = window_hashes[begin : end - window + 1]
        removed_runs[row] = _merge_windows(
            np.flatnonzero(np.isin(row_hashes, row_hashes[repeat_starts])), window
        )
        cleaned_texts[row] = _remove_word_runs(words, row, removed_runs[row])
    return pa.StructArray.from_arrays(
        [
            pa.array(cleaned_texts, pa.string()),
            words.counts,
            pa.array(
                [sum(end - start for start, end in runs) for runs in removed_runs],
                pa.int64(),
            ),
            pa.array(removed_runs, _REMOVED_ARROW_TYPE),
        ],
        ["text", "n_words", "n_removed", "removed"],
    )


def _find_minimizers(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return the argmin of each sliding window of ``size`` hashes, comparing their high bits."""
    keys = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    length = 1
    while length < size:
        step = min(length, size - length)
        keys = np.minimum(keys[:-step], keys[step:])
        length += step
    return (keys & _POSITION_MASK).view(np.int64)


def _extend_pair(
    passage: bytes, source: bytes, alignment: dict, window: int
) -> tuple[list[tuple[int, int]], list[int]]:
    passage_words = passage.split()
    source_words = source.split()
    passage_start = alignment["first"]
    shift = alignment["shift"]
    lower_bound = max(0, -shift)
    upper_bound = min(len(passage_words), len(source_words) - shift)
    repeats, unmatched = [], []
    left = right = 0
    for seed in alignment["seeds"]:
        if not left <= seed["position"] - passage_start < right:
            left = right = seed["position"] - passage_start
            while (
                left > lower_bound
                and passage_words[left - 1] == source_words[left - 1 + shift]
            ):
                left -= 1
            while (
                right < upper_bound
                and passage_words[right] == source_words[right + shift]
            ):
                right += 1
            if right - left >= window and alignment["is_later"]:
                repeats.append((passage_start + left, right - left - window + 1))
        if seed["has_rivals"]:
            matched_starts = range(
                passage_start + left, passage_start + right - window + 1
            )
            anchored_starts = range(seed["first"], seed["first"] + seed["windows"])
            unmatched += [
                start for start in anchored_starts if start not in matched_starts
            ]
    return repeats, unmatched


def _merge_windows(window_starts: np.ndarray, window: int) -> list[tuple[int, int]]:
    gaps = np.flatnonzero(np.diff(window_starts) > window)
    starts = window_starts[np.append(0, gaps + 1)]
    ends = window_starts[np.append(gaps, -1)] + window
    return list(zip(starts.tolist(), ends.tolist()))


def _remove_word_runs(words: Words, row: int, runs: list[tuple[int, int]]) -> bytes:
    """Return the row's text with the given word runs and their trailing whitespace removed."""
    begin, end = words.offsets[row : row + 2]
    word_starts = np.append(
        words.starts[words.bounds[row] : words.bounds[row + 1]], end
    )
    boundaries = [begin, *word_starts[np.ravel(runs)], end]
    return b"".join(
        words.data[low:high].tobytes()
        for low, high in zip(boundaries[::2], boundaries[1::2])
    )
