"""Reads the vocabulary and the settings of a SentencePiece model file."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

from starsift.session import pickle_module_by_value

pickle_module_by_value(__name__)

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"

# Field numbers and enum values of the model's protocol buffer.
_PIECE = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_UNKNOWN_SURFACE = 44
_BEGIN_PIECE = 46
_END_PIECE = 47
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_BPE_MODEL_TYPE = 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)


def _read_varint(data: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        byte, position = data[position], position + 1
        value |= (byte & 0x7F) << shift
        shift += 7
        if byte < 0x80:
            return value, position


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        if tag & 7 == 0:
            value, position = _read_varint(message, position)
        else:
            size, position = (
                _read_varint(message, position)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], position)
            )
            value = message[position : position + size]
            position = position + size
        yield tag >> 3, value


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary. Lists are indexed by token id, and pieces use plain spaces instead of ``SPACE_MARK``."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    begin_ids: list[int]
    end_ids: list[int]
    unknown_surface: str
    dummy_prefix: bool

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Load the model at ``path``, or the default model from ``TOKENIZER_DIR`` if no path is given.

        To avoid incorrect encoding, raises ValueError if the model normalises its input or has pieces that bypass
        BPE merges.
        """
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
        fields = list(_fields(path.read_bytes()))
        entries = [dict(_fields(value)) for number, value in fields if number == _PIECE]
        trainer, normalizer, denormalizer = (
            dict(_fields(dict(fields).get(number, b"")))
            for number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        kinds = [entry.get(_KIND, NORMAL) for entry in entries]
        unsupported = {
            "is not of the merge type": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
            "rewrites characters": normalizer.get(_CHARACTER_MAP)
            or denormalizer.get(_CHARACTER_MAP),
            "removes spaces": normalizer.get(_SQUEEZE_SPACES, True),
            "does not mark spaces before words": trainer.get(_SPACE_AS_SUFFIX)
            or not normalizer.get(_ESCAPE_SPACES, 1),
            "has user-defined or unused pieces": USER_DEFINED in kinds
            or UNUSED in kinds,
            "lacks byte pieces for other characters": kinds.count(BYTE) != 256,
        }
        if reasons := [reason for reason, applies in unsupported.items() if applies]:
            raise ValueError(f"Cannot encode with {path}: it {' and '.join(reasons)}")

        def find_control_ids(text: bytes) -> list[int]:
            return [
                index
                for index, entry in enumerate(entries)
                if entry[_TEXT] == text and kinds[index] == CONTROL
            ]

        return cls(
            pieces=[
                entry[_TEXT].decode().replace(SPACE_MARK, " ") for entry in entries
            ],
            scores=[
                struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
            ],
            kinds=kinds,
            begin_ids=find_control_ids(trainer.get(_BEGIN_PIECE, b"<s>")),
            end_ids=find_control_ids(trainer.get(_END_PIECE, b"</s>")),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
            dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
        )

    def ids_of_kind(self, kind: int) -> dict[str, int]:
        """Return a mapping from piece text to token id for all pieces of the given ``kind``."""
        return {
            piece: index
            for index, piece in enumerate(self.pieces)
            if self.kinds[index] == kind
        }
