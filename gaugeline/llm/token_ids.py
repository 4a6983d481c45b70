"""Encode texts to token ids with a ``tokenizers`` model, tokenising each distinct word once."""

from __future__ import annotations

import json
from collections.abc import Iterable
from itertools import chain
from string import ascii_letters

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from gaugeline.llm.batches import to_binary_array, to_byte_buffer, sizes_to_offsets
from gaugeline.llm.segments import SegmentCache, split_segments

_SEGMENTS_PER_CALL = 256

# UTF-8 lead bytes of characters that cannot be whitespace. All non-ASCII Unicode whitespace
# starts with one of the four excluded bytes.
_IS_VISIBLE = np.arange(256) > ord(" ")
_IS_VISIBLE[[0xC2, 0xE1, 0xE2, 0xE3]] = False
_PUNCTUATION = ".,;:!?"
_IS_PUNCTUATION = np.isin(np.arange(256), list(_PUNCTUATION.encode()))
_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))


class Encoder:
    """Batch encoder that matches ``Tokenizer.encode`` with ``add_special_tokens=False``.

    Tokens of a plain byte-level BPE never cross word boundaries, so texts are split between words
    and the encoded segments are cached. Other models encode whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = None
        if _is_plain_byte_level(json.loads(definition)):
            self._token_bytes = _token_bytes(self._tokenizer)
            self._memo = SegmentCache(self._encode_segments)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offsets that delimit each text."""
        if self._memo is None:
            encoded = [self._ids(text or "") for text in texts.to_pylist()]
            return _flatten_ids(encoded), sizes_to_offsets(
                [len(ids) for ids in encoded]
            )
        data, offsets = to_byte_buffer(texts)
        segments, bounds = split_segments(data, offsets, _token_starts(data, offsets))
        id_bytes, byte_offsets = to_byte_buffer(self._memo(segments))
        ids = id_bytes.view(np.uint32)
        return ids, byte_offsets[bounds] // ids.itemsize

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_segments(self, segments: pa.BinaryArray) -> pa.BinaryArray:
        """Encode concatenated segments in batches, then split the ids by byte length.

        Only a leading space followed by a visible character guarantees a token boundary with the
        previous segment, so any other segment starts a new batch.
        """
        data, offsets = to_byte_buffer(segments)
        starts = offsets[:-1]
        has_safe_boundary = (data[starts] == ord(" ")) & _IS_VISIBLE[
            np.roll(data, -1)[starts]
        ]
        is_batch_start = ~has_safe_boundary | (np.diff(offsets) == 1)
        is_batch_start[::_SEGMENTS_PER_CALL] = True
        batches = np.split(data, starts[is_batch_start][1:])
        ids = _flatten_ids(self._ids(batch.tobytes().decode()) for batch in batches)
        return to_binary_array(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        )


def _token_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mark spaces before visible characters, and punctuation between a letter and such a space."""
    is_boundary = (data == ord(" ")) & _IS_VISIBLE.take(np.roll(data, -1))
    is_boundary[offsets[offsets > 0] - 1] = False
    candidates = np.flatnonzero(is_boundary[2:])
    is_boundary[
        candidates[_IS_LETTER[data[candidates]] & _IS_PUNCTUATION[data[candidates + 1]]]
        + 1
    ] = True
    return is_boundary


def _flatten_ids(encoded: Iterable[list[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(encoded), np.uint32)


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's byte length, indexed by id. Byte-level tokens use one char per byte."""
    byte_lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        byte_lengths[token_id] = len(token.content.encode())
    return np.array(
        [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)]
    )


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or set(token["content"]) & {" ", *_PUNCTUATION}
            for token in definition["added_tokens"]
        )
    )
