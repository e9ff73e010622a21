"""Decode nested encodings in a text, tracking the source offsets of each decoded byte."""

from __future__ import annotations

import binascii
import bz2
import hashlib
import html
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import zstandard

from starsift.session import pickle_module_by_value

pickle_module_by_value(__name__)

Span = tuple[int, int]

_ESCAPE = re.compile(
    rb"%[0-9A-Fa-f]{2}"
    rb"|%u[0-9A-Fa-f]{4}"
    rb"""|\\(?:x[0-9A-Fa-f]{2}|u[0-9A-Fa-f]{4}|U000[0-9A-Fa-f]{5}|u\{[0-9A-Fa-f]{1,5}\}|[\\/"'nrt])"""
    rb"|&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|[a-z]{2,8});"
    # NUL, which UTF-16 puts between ASCII characters, followed by the UTF-8 sequences for the no-break space,
    # soft hyphen, typographic and zero-width spaces, byte order mark, full-width ASCII and mathematical letters.
    rb"|\x00|\xC2[\xA0\xAD]|\xE2(?:\x80[\x80-\x8F]|\x81\xA0)|\xEF(?:\xBB\xBF|[\xBC\xBD][\x80-\xBF])"
    rb"|\xF0\x9D[\x90-\x9F][\x80-\xBF]"
)
_CONTROL_ESCAPES = {b"n": b"\n", b"r": b"\r", b"t": b"\t"}

# 22 characters encode 16 bytes, the shortest secret. Lines of 60 or more may be one wrapped value (MIME or PEM).
_BASE64_CHAR = rb"[A-Za-z0-9+/_-]"
_BASE64 = re.compile(
    rb"(?<!%b)%b{22}(?:%b{38,}+\r?\n(?:%b{60,}+\r?\n)*+)?%b*+" % ((_BASE64_CHAR,) * 5)
)
_BASE64_LINE = re.compile(_BASE64_CHAR + b"+")
_FROM_URL_SAFE = bytes.maketrans(b"-_", b"+/")


def _inflate(data: memoryview, limit: int) -> bytes:
    return zlib.decompressobj(zlib.MAX_WBITS | 32).decompress(data, limit)


def _inflate_raw(data: memoryview, limit: int) -> bytes:
    """Decompress raw DEFLATE, as in SSO URLs. To reject noise, the stream must end with the data or hit ``limit``."""
    inflater = zlib.decompressobj(-zlib.MAX_WBITS)
    inflated = inflater.decompress(data, limit)
    return (
        inflated
        if len(inflated) == limit or (inflater.eof and not inflater.unused_data)
        else b""
    )


def _unzip(data: memoryview, limit: int) -> bytes:
    """Decompress a deflated ZIP entry, skipping its 30-byte header and variable-length name and extra fields."""
    header_size = (
        30
        + int.from_bytes(data[26:28], "little")
        + int.from_bytes(data[28:30], "little")
    )
    is_deflated = int.from_bytes(data[8:10], "little") == zlib.DEFLATED
    return (
        zlib.decompressobj(-zlib.MAX_WBITS).decompress(data[header_size:], limit)
        if is_deflated
        else b""
    )


# Size-limited decompressors keyed by magic bytes: gzip, zlib at its four levels, ZIP, bzip2, xz and Zstandard.
_DECOMPRESSORS: dict[bytes, Callable[[memoryview, int], bytes]] = {
    **dict.fromkeys(
        [b"\x1f\x8b\x08", b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda"], _inflate
    ),
    b"PK\x03\x04": _unzip,
    b"BZh": lambda data, limit: bz2.BZ2Decompressor().decompress(data, limit),
    b"\xfd7zXZ\x00": lambda data, limit: lzma.LZMADecompressor(
        memlimit=1 << 27
    ).decompress(data, limit),
    b"\x28\xb5\x2f\xfd": lambda data, limit: zstandard.ZstdDecompressor()
    .stream_reader(data)
    .read(limit),
}
_MAGIC = re.compile(b"|".join(map(re.escape, _DECOMPRESSORS)))


@dataclass(frozen=True)
class Layer:
    """Bytes decoded from part of ``parent``; ``origin`` maps a span in this layer to its span in the parent."""

    data: bytes
    encoding: str = ""
    parent: Layer | None = None
    origin: Callable[[int, int], Span] | None = None
    is_cut_short: bool = False

    def trace(self, start: int, end: int) -> tuple[Span, list[str]]:
        """Return the corresponding byte span in the original text and its encodings, outermost first."""
        layer, encodings = self, []
        while layer.parent:
            start, end = layer.origin(start, end)
            encodings.append(layer.encoding)
            layer = layer.parent
        return (start, end), encodings[::-1]


def _decode_escape(escape: bytes) -> bytes:
    if escape[:2] in (b"%u", b"\\u", b"\\U"):
        return chr(int(escape[2:].strip(b"{}"), 16)).encode(errors="replace")
    if escape[:1] == b"%" or escape[:2] == b"\\x":
        return binascii.a2b_hex(escape[-2:])
    if escape[:1] == b"\\":
        return _CONTROL_ESCAPES.get(escape[1:], escape[1:])
    if escape[:1] == b"&":
        return html.unescape(escape.decode()).encode()
    is_invisible = unicodedata.category(escape.decode()) in ("Cc", "Cf")
    return (
        b"" if is_invisible else unicodedata.normalize("NFKC", escape.decode()).encode()
    )


def _unescape_line(layer: Layer, line_start: int, line_end: int) -> Layer:
    """Decode one level of URL and Unicode escapes. Handling both in one pass avoids trying every ordering."""
    data = bytearray()
    cursor = line_start
    encodings = set()
    # For each output segment: its start offset, its source span, and whether it was copied verbatim.
    starts, sources = [], []
    for escape in _ESCAPE.finditer(layer.data, line_start, line_end):
        starts += [len(data), len(data) + escape.start() - cursor]
        sources += [(cursor, escape.start(), True), (*escape.span(), False)]
        data += layer.data[cursor : escape.start()] + _decode_escape(escape[0])
        encodings.add("url" if escape[0][:1] == b"%" else "unicode")
        cursor = escape.end()
    starts.append(len(data))
    sources.append((cursor, line_end, True))

    def get_source_span(position: int) -> Span:
        segment_index = bisect_right(starts, position) - 1
        start, end, is_verbatim = sources[segment_index]
        source_offset = start + position - starts[segment_index]
        return (source_offset, source_offset + 1) if is_verbatim else (start, end)

    def map_to_parent(start: int, end: int) -> Span:
        return get_source_span(start)[0], get_source_span(end - 1)[1]

    return Layer(
        bytes(data) + layer.data[cursor:line_end],
        "+".join(sorted(encodings)),
        layer,
        map_to_parent,
    )


def _escape_layers(layer: Layer) -> Iterator[Layer]:
    """Yield a layer per line with escapes. Lines are kept whole so a plain key stays with its escaped value."""
    line_end = 0
    while escape := _ESCAPE.search(layer.data, line_end):
        line_start = layer.data.rfind(b"\n", 0, escape.start()) + 1
        line_end = layer.data.find(b"\n", escape.end())
        line_end = len(layer.data) if line_end < 0 else line_end
        yield _unescape_line(layer, line_start, line_end)


def _base64_layer(layer: Layer, lines: list[re.Match], offset: int) -> Layer:
    encoded = b"".join(line[0] for line in lines)[offset:].translate(_FROM_URL_SAFE)
    line_starts = [-offset]
    for line in lines[:-1]:
        line_starts.append(line_starts[-1] + len(line[0]))

    def get_source_offset(char_index: int) -> int:
        line_index = bisect_right(line_starts, char_index) - 1
        return lines[line_index].start() + char_index - line_starts[line_index]

    def map_to_parent(start: int, end: int) -> Span:
        return (
            get_source_offset(start * 8 // 6),
            get_source_offset((end * 8 - 1) // 6) + 1,
        )

    decodable = encoded[:-1] if len(encoded) % 4 == 1 else encoded
    return Layer(binascii.a2b_base64(decodable + b"=="), "base64", layer, map_to_parent)


def _base64_layers(layer: Layer) -> Iterator[Layer]:
    """Decode each base64 match at all four alignments, since it may start with part of a path or word."""
    for match in _BASE64.finditer(layer.data):
        lines = list(_BASE64_LINE.finditer(layer.data, *match.span()))
        yield from (_base64_layer(layer, lines, offset) for offset in range(4))


def _compressed_layers(layer: Layer, limit: int) -> Iterator[Layer]:
    """Decompress each stream. Any input byte can affect any output byte, so every span maps to the whole stream."""
    candidates = (
        (magic.start(), _DECOMPRESSORS[magic[0]])
        for magic in _MAGIC.finditer(layer.data)
    )
    for start, decompress in chain([(0, _inflate_raw)], candidates):
        try:
            data = decompress(memoryview(layer.data)[start:], limit)
        except (OSError, zlib.error, lzma.LZMAError, zstandard.ZstdError):
            continue
        stream_span = (start, len(layer.data))
        yield Layer(
            data,
            "compressed",
            layer,
            lambda *_, span=stream_span: span,
            len(data) == limit,
        )


def _inner_layers(layer: Layer, limit: int) -> Iterator[Layer]:
    yield from _escape_layers(layer)
    yield from _base64_layers(layer)
    if layer.parent:
        yield from _compressed_layers(layer, limit)


def decode_layers(text: bytes, byte_budget: int) -> Iterator[tuple[Layer, bool]]:
    """Yield the text and its nested layers breadth-first, until decoding produces no new layers.

    Layers are deduplicated by source span and content, which breaks cycles such as an archive containing itself.
    Decoded layers are limited to ``byte_budget`` bytes in total, which bounds the cost of a decompression bomb.
    A layer is paired with False if it exceeded the size limit and was not decoded further.
    """
    queue = deque([Layer(text)])
    seen = set()
    max_layer_bytes = byte_budget
    while queue:
        layer = queue.popleft()
        yield layer, True
        for child in _inner_layers(layer, min(max_layer_bytes, byte_budget) + 1):
            if not child.data:
                continue
            dedup_key = (
                child.trace(0, len(child.data))[0],
                hashlib.sha256(child.data).digest(),
            )
            if dedup_key in seen:
                continue
            seen.add(dedup_key)
            if child.is_cut_short or len(child.data) > byte_budget:
                # Halve the limit: rejected layers still cost work, and a text may contain many decompression bombs.
                max_layer_bytes //= 2
                yield child, False
            else:
                byte_budget -= len(child.data)
                queue.append(child)
