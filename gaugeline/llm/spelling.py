"""A common interface to byte-level and SentencePiece tokenizers: batch encoding and token bytes."""

from __future__ import annotations

import json
from collections.abc import Callable
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from gaugeline.llm.batches import to_binary_array, to_byte_buffer, sizes_to_offsets
from gaugeline.llm.segments import SegmentCache, split_segments
from gaugeline.llm.token_ids import Encoder

_SENTENCEPIECE_SPACE = "▁"
_LINE_FEED = "\n"


class TokenizerAdapter(NamedTuple):
    """A tokenizer's batch ``encode`` function and the bytes of each token id (``spellings``).

    ``encode`` expects texts with a leading space and returns flattened token ids with per-text
    offsets. It adds no special tokens and treats special token strings as plain text.
    """

    encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    spellings: pa.BinaryArray

    @classmethod
    def of(cls, model_bytes: bytes) -> TokenizerAdapter:
        """Load from the contents of a byte-level ``tokenizers`` JSON or SentencePiece file."""
        if model_bytes.startswith(b"{"):
            return _build_byte_level_adapter(json.loads(model_bytes))
        encoder = _SentencePieceEncoder(model_bytes)
        return cls(encoder.encode, encoder.spellings)


def _build_byte_level_adapter(config: dict) -> TokenizerAdapter:
    # Byte-level vocabularies map printable bytes to themselves and the rest to code points 256+.
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    byte_decoder = dict(enumerate(remapped_bytes, start=256))
    added_tokens = [token for token in config["added_tokens"] if not token["special"]]
    bytes_by_id = {
        token_id: token.translate(byte_decoder).encode("latin-1", "replace")
        for token, token_id in config["model"]["vocab"].items()
    }
    bytes_by_id |= {token["id"]: token["content"].encode() for token in added_tokens}
    token_bytes = pa.array(
        [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)]
    )
    return TokenizerAdapter(
        Encoder(json.dumps(config | {"added_tokens": added_tokens})).encode, token_bytes
    )


class _SentencePieceEncoder:
    """Encoder for a SentencePiece model that adds the leading space itself.

    A token cannot span a byte bigram that occurs in no vocabulary piece. If the model's normaliser
    leaves text unchanged, texts are split at those bigrams and the encoded segments are cached.
    Other models encode whole texts.
    """

    def __init__(self, model_bytes: bytes) -> None:
        self._model = SentencePieceProcessor(model_proto=model_bytes)
        self.spellings = pa.array(
            map(self._spelling, range(self._model.get_piece_size()))
        )
        data, offsets = to_byte_buffer(self.spellings)
        self._is_joint = np.zeros(1 << 16, bool)
        self._is_joint[np.delete(_byte_bigrams(data), offsets[:-1])] = True
        bigram_mask = self._is_joint.reshape(256, 256)
        can_split = self._keeps_text() and not bigram_mask[ord(_LINE_FEED)].any()
        # Never split before a UTF-8 continuation byte.
        bigram_mask[:, 0x80:0xC0] = True
        self._memo = SegmentCache(self._encode_segments) if can_split else None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._memo is None:
            return _flatten_with_offsets(
                self._ids([(text or "")[1:] for text in texts.to_pylist()])
            )
        data, offsets = to_byte_buffer(texts)
        segments, bounds = split_segments(
            data, offsets, ~self._is_joint.take(_byte_bigrams(data))
        )
        id_bytes, byte_offsets = to_byte_buffer(self._memo(segments))
        ids = id_bytes.view(np.uint32)
        return ids, byte_offsets[bounds] // ids.itemsize

    def _encode_segments(self, segments: pa.BinaryArray) -> pa.BinaryArray:
        # A line feed prefix absorbs the model's leading space and never merges with what follows.
        texts = [_LINE_FEED + segment.decode() for segment in segments.to_pylist()]
        prefix_ids, *encoded = self._ids([_LINE_FEED, *texts])
        return to_binary_array(
            *_flatten_with_offsets([ids[len(prefix_ids) :] for ids in encoded])
        )

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)

    def _spelling(self, token_id: int) -> bytes:
        piece = self._model.id_to_piece(token_id)
        if self._model.is_byte(token_id):
            return bytes([int(piece.strip("<>"), 16)])
        return piece.replace(_SENTENCEPIECE_SPACE, " ").encode()

    def _keeps_text(self) -> bool:
        probe = (
            "  "
            + "".join(map(chr, chain(range(0xD800), range(0xE000, 0x10000))))
            + "  "
        )
        return self._model.normalize(probe) == f" {probe}".replace(
            " ", _SENTENCEPIECE_SPACE
        )


def _byte_bigrams(data: np.ndarray) -> np.ndarray:
    """Pack each byte and its predecessor into a 16-bit integer."""
    return np.roll(data, 1).astype(np.uint16) << 8 | data


def _flatten_with_offsets(encoded: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(encoded), np.uint32), sizes_to_offsets(
        list(map(len, encoded))
    )
