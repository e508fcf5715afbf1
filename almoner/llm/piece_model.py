"""Load the vocabulary from a SentencePiece model file."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO

from almoner.llm.word_cache import read_tokenizer_file

# Field numbers and enum values from the SentencePiece protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_ADDS_PREFIX = 3
_SQUEEZES_SPACES = 4
_NORMAL, _USER_DEFINED, _BYTE = 1, 4, 6
_UNIGRAM, _BPE = 1, 2
_SPACE_MARK = "▁"


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary.

    `pieces` maps text to its id and score. `byte_ids` holds the byte fallback ids for characters
    that have no piece. Scores are merge priorities if `merges` is set (BPE), and log probabilities
    otherwise.
    """

    size: int
    pieces: dict[str, tuple[int, float]]
    byte_ids: tuple[int, ...]
    merges: bool
    prefix: str = " "

    @classmethod
    def load(cls, path: str | os.PathLike | None = None) -> PieceModel:
        """Load a lossless BPE or unigram model. Raise ValueError if it alters or drops text."""
        fields = list(
            _iter_protobuf_fields(read_tokenizer_file(path, "piece_bpe_32k.model"))
        )
        entries = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        trainer, normalizer = (
            dict(_iter_protobuf_fields(dict(fields)[n]))
            for n in (_TRAINER, _NORMALIZER)
        )
        pieces, byte_ids = {}, {}
        for piece_id, entry in enumerate(entries):
            text = entry[_TEXT].decode()
            piece_type = entry.get(_KIND, _NORMAL)
            if piece_type == _NORMAL:
                (score,) = struct.unpack("<f", entry.get(_SCORE, bytes(4)))
                pieces[text.replace(_SPACE_MARK, " ")] = piece_id, score
            elif piece_type == _BYTE:
                byte_ids[int(text.strip("<>"), 16)] = piece_id

        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        checks = {
            "is neither BPE nor unigram": model_type not in (_UNIGRAM, _BPE),
            "has no byte fallback": len(byte_ids) != 256,
            "has user-defined pieces": any(
                e.get(_KIND) == _USER_DEFINED for e in entries
            ),
            "normalises characters": normalizer.get(_CHARACTER_MAP),
            "squeezes spaces": normalizer.get(_SQUEEZES_SPACES, True),
            "puts spaces last": trainer.get(_SPACE_AS_SUFFIX),
        }
        if errors := [reason for reason, failed in checks.items() if failed]:
            raise ValueError(f"Can't use a model that {' and '.join(errors)}.")
        prefix = " " if normalizer.get(_ADDS_PREFIX, True) else ""
        ordered_byte_ids = tuple(byte_ids[byte] for byte in range(256))
        return cls(len(entries), pieces, ordered_byte_ids, model_type == _BPE, prefix)

    def spellings(self) -> list[bytes]:
        """Return the UTF-8 bytes for each id. Control ids map to empty bytes."""
        id_to_bytes = [b""] * self.size
        for text, (piece_id, _) in self.pieces.items():
            id_to_bytes[piece_id] = text.encode()
        for byte, piece_id in enumerate(self.byte_ids):
            id_to_bytes[piece_id] = bytes([byte])
        return id_to_bytes


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = BytesIO(message)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 0x80 else byte & 0x7F | read_varint() << 7

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            yield field_number, stream.read(
                read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            )
