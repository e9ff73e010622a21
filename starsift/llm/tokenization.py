"""Encodes documents to SentencePiece token ids and decodes them, matching the SentencePiece library's output.

A token cannot span two characters that are never adjacent in any vocabulary piece. Texts are split at these
boundaries into roughly word-sized chunks, and the backtracking encoder runs only on chunks missing from the worker's
cache. Processing is map-only and requires no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from starsift.llm.backtracking import BacktrackingEncoder
from starsift.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    PieceModel,
)
from starsift.llm.staging import text_or_empty
from starsift.llm.workers import (
    BoundedCache,
    sizes_to_offsets,
    once_per_worker,
    text_slices,
)
from starsift.session import pickle_module_by_value

pickle_module_by_value(__name__)

CACHE_BYTES = 4 << 20

_ID_DTYPE = np.dtype("<i4")
_SURROGATE_ESCAPE = re.compile("[\udc80-\udcff]")


def _byte_piece(value: int) -> str:
    return f"<0x{value:02X}>"


def _pack_ids(ids: Iterable[int]) -> bytes:
    return np.fromiter(ids, _ID_DTYPE).tobytes()


class Encoder:
    """Encodes texts to token ids."""

    def __init__(self, model: PieceModel, add_special_tokens: bool = True) -> None:
        self._dummy_prefix = model.dummy_prefix
        self._begin, self._end = (
            (model.begin_ids, model.end_ids) if add_special_tokens else ([], [])
        )
        ids = model.ids_of_kind(NORMAL)
        self._byte_ids = model.ids_of_kind(BYTE)
        self._ids = {piece: _pack_ids([token_id]) for piece, token_id in ids.items()}
        self._splitter = BacktrackingEncoder(
            {piece: model.scores[token_id] for piece, token_id in ids.items()}
        )
        self._remembered = BoundedCache(self._encode_stretch, CACHE_BYTES)

        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[:, 0x80:0xC0] = False
        for piece in map(str.encode, self._ids):
            for prev_byte, next_byte in zip(piece, piece[1:]):
                self._may_cut[prev_byte, next_byte] = False

    def _as_bytes(self, character: str) -> bytes:
        return _pack_ids(
            self._byte_ids[_byte_piece(value)] for value in character.encode()
        )

    def _encode_stretch(self, chunk: bytes) -> bytes:
        pieces = self._splitter.split(chunk.decode())
        return b"".join(
            [self._ids.get(piece) or self._as_bytes(piece) for piece in pieces]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        prefix = " " if self._dummy_prefix else ""
        normalized = [
            (text and prefix + text.replace(SPACE_MARK, " ")).encode()
            for text in texts.to_pylist()
        ]
        data = np.frombuffer(b"".join(normalized), np.uint8)
        text_offsets = sizes_to_offsets([len(text) for text in normalized])

        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut[data[:-1], data[1:]]
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(chunk_offsets), pa.py_buffer(data)]
        chunks = pa.Array.from_buffers(
            pa.large_binary(), len(chunk_offsets) - 1, buffers
        ).dictionary_encode()

        encoded_chunks = list(
            map(
                self._remembered.__getitem__,
                chunks.dictionary.to_numpy(zero_copy_only=False),
            )
        )
        _, byte_offsets, packed_ids = (
            pa.array(encoded_chunks, pa.large_binary()).take(chunks.indices).buffers()
        )
        id_offsets = (
            np.frombuffer(byte_offsets, np.int64)[
                np.searchsorted(chunk_offsets, text_offsets)
            ]
            // _ID_DTYPE.itemsize
        )
        ids = np.frombuffer(packed_ids, _ID_DTYPE, id_offsets[-1])
        for special_ids, offset_slice in (
            (self._begin, slice(None, -1)),
            (self._end, slice(1, None)),
        ):
            for special_id in special_ids:
                ids = np.insert(ids, id_offsets[offset_slice], special_id)
                id_offsets = id_offsets + np.arange(len(id_offsets))
        return pa.ListArray.from_arrays(pa.array(id_offsets, pa.int32()), ids)


class Decoder:
    """Decodes token ids to text."""

    def __init__(self, model: PieceModel) -> None:
        self._dummy_prefix = model.dummy_prefix
        self._kinds = np.array(model.kinds, np.int8)
        byte_values = {_byte_piece(value): bytes([value]) for value in range(256)}
        surfaces = [
            (
                byte_values[piece]
                if kind == BYTE
                else (model.unknown_surface if kind == UNKNOWN else piece).encode()
            )
            for piece, kind in zip(model.pieces, model.kinds)
        ]
        self._surfaces = pa.array(surfaces, pa.large_binary())

    def _joined(self, ids: np.ndarray) -> str:
        surfaces = self._surfaces.take(ids)
        data = surfaces.buffers()[2][: surfaces.total_values_length].to_pybytes()
        try:
            return data.decode()
        except UnicodeDecodeError:
            return _SURROGATE_ESCAPE.sub("�", data.decode(errors="surrogateescape"))

    def decode(self, ids: np.ndarray) -> str | None:
        """Decode ``ids``, replacing each invalid UTF-8 byte with U+FFFD. Return None if any id is out of range."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._kinds):
            return None
        # Control tokens produce no text, but the bytes on either side must not combine into one character.
        boundaries = [
            -1,
            *np.flatnonzero(self._kinds[ids] == CONTROL).tolist(),
            len(ids),
        ]
        runs = [
            ids[left + 1 : right]
            for left, right in zip(boundaries, boundaries[1:])
            if left + 1 < right
        ]
        text = "".join(map(self._joined, runs))
        return (
            text.removeprefix(" ")
            if self._dummy_prefix and runs and self._kinds[runs[0][0]] == NORMAL
            else text
        )


def encode_documents(
    documents: DataFrame, model: PieceModel, add_special_tokens: bool = True
) -> DataFrame:
    """Add the token ``ids`` of each text, without truncation. Null or empty texts get only the BOS and EOS ids.

    All rows, including duplicates, and all other columns are preserved. An existing ``ids`` column is overwritten.
    """
    get_encoder = once_per_worker(
        documents.sparkSession, lambda: Encoder(model, add_special_tokens)
    )

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            get_encoder().encode(sub_batch)
            for texts in batches
            for sub_batch in text_slices(texts)
        )

    return documents.withColumn("ids", encode(text_or_empty()))


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Add the ``decoded`` text of ``ids``, or null if ``ids`` is null or contains a null or out-of-range id."""
    get_decoder = once_per_worker(encoded.sparkSession, lambda: Decoder(model))

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        rows = (row.values for row in id_lists)
        texts = [
            (
                None
                if ids is None or ids.null_count
                else get_decoder().decode(ids.to_numpy())
            )
            for ids in rows
        ]
        return pa.array(texts, pa.string())

    return encoded.withColumn("decoded", decode("ids"))


def round_trip(
    documents: DataFrame, model: PieceModel, packed: bool = False
) -> DataFrame:
    """Add ``ids`` and ``decoded`` in one pass to show where tokenization is lossy.

    If ``packed``, ids are stored as binary little-endian 32-bit integers, the layout training data loaders memory-map.
    """
    get_codec = once_per_worker(
        documents.sparkSession, lambda: (Encoder(model), Decoder(model))
    )

    @arrow_udf(f"ids {'binary' if packed else 'array<int>'}, decoded string")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = get_codec()
        for id_lists in (
            encoder.encode(sub_batch)
            for texts in batches
            for sub_batch in text_slices(texts)
        ):
            rows = [ids.values.to_numpy() for ids in id_lists]
            ids = (
                pa.array([row.tobytes() for row in rows], pa.binary())
                if packed
                else id_lists
            )
            decoded = pa.array(map(decoder.decode, rows), pa.string())
            yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    result = encode_and_decode(text_or_empty())
    return documents.withColumns({"ids": result["ids"], "decoded": result["decoded"]})
