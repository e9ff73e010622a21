"""Detects and redacts credentials, including those in nested URL, Unicode, base64 and compressed encodings.

Scanning is map-only, so there is no shuffle and no extra overhead from duplicates or skewed sources.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from starsift.llm.staging import text_or_empty
from starsift.llm.unwrapping import decode_layers
from starsift.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Secret kind -> (regex whose capture group is the secret, minimum secret length).
PATTERNS = {
    "assign": (
        re.compile(
            rb"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
        ),
        12,
    ),
    "access": (re.compile(rb"(AKIA[A-Z0-9]+)"), 18),
    "hex": (re.compile(rb"([0-9a-f]{16,})"), 16),
}
# Content that exceeds the decoded size limit is reported as unscanned rather than treated as clean.
UNSCANNED = "unscanned"
KINDS = (*PATTERNS, UNSCANNED)

# The decoded layers of a text are limited to MAX_DECODED_BYTES plus MAX_EXPANSION_RATIO times its size.
MAX_DECODED_BYTES = 16 << 20
MAX_EXPANSION_RATIO = 16
PLACEHOLDER = "[REDACTED]"

SECRETS_SQL_TYPE = (
    "array<struct<kind: string, start: int, end: int, encodings: array<string>>>"
)
_SECRETS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "encodings": pa.list_(pa.string()),
        }
    )
)

Secret = tuple[str, int, int, list[str]]


def _iter_matches(data: bytes, include_names: bool) -> Iterator[tuple[str, int, int]]:
    group = 0 if include_names else 1
    for kind, (pattern, min_length) in PATTERNS.items():
        yield from (
            (kind, *match.span(group))
            for match in pattern.finditer(data)
            if len(match[1]) >= min_length
        )


def scan_text(
    text: str, max_decoded_bytes: int = MAX_DECODED_BYTES, include_names: bool = False
) -> list[Secret]:
    """Return (kind, start, end, encodings) per secret, sorted by start, kind and end. Offsets are in code points."""
    data, findings = text.encode(), {}
    for layer, is_decoded in decode_layers(
        data, max_decoded_bytes + MAX_EXPANSION_RATIO * len(data)
    ):
        for kind, start, end in (
            _iter_matches(layer.data, include_names)
            if is_decoded
            else [(UNSCANNED, 0, len(layer.data))]
        ):
            (start, end), encodings = layer.trace(start, end)
            findings.setdefault((start, KINDS.index(kind), end), encodings)
    if not findings:
        return []
    cumulative_chars = np.cumsum(
        np.frombuffer(data, np.uint8) & 0xC0 != 0x80, dtype=np.int32
    )
    return [
        (
            KINDS[kind],
            int(cumulative_chars[start]) - 1,
            int(cumulative_chars[end - 1]),
            encodings,
        )
        for (start, kind, end), encodings in sorted(findings.items())
    ]


def _redact_text(text: str, placeholder: str, max_decoded_bytes: int) -> str:
    parts, cursor = [], 0
    for _, start, end, _ in scan_text(text, max_decoded_bytes):
        if start >= cursor:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def find_secrets(
    documents: DataFrame,
    max_decoded_bytes: int = MAX_DECODED_BYTES,
    include_names: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column with each secret's ``kind``, code point span and enclosing ``encodings``.

    For an assignment, the span covers the value, or starts at the name if ``include_names`` is set. For an
    encoded secret, it covers the encoded characters.

    Spans may overlap. Null or empty texts have no secrets, and long texts are not truncated. All rows, including
    duplicates, and all other columns are preserved. An existing ``secrets`` column is overwritten.
    """

    @arrow_udf(SECRETS_SQL_TYPE)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                scan_text(text.as_py(), max_decoded_bytes, include_names)
                for text in texts
            ],
            _SECRETS_ARROW_TYPE,
        )

    return documents.withColumn("secrets", scan(text_or_empty()))


def redact_secrets(
    documents: DataFrame,
    placeholder: str = PLACEHOLDER,
    max_decoded_bytes: int = MAX_DECODED_BYTES,
) -> DataFrame:
    """Replace each secret in ``text`` with ``placeholder``, merging overlapping spans.

    Null texts remain null. All rows, including duplicates, and all other columns are preserved.
    """

    @arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        py_texts = (text.as_py() for text in texts)
        return pa.array(
            [
                text and _redact_text(text, placeholder, max_decoded_bytes)
                for text in py_texts
            ],
            pa.string(),
        )

    return documents.withColumn("text", redact(make_valid_utf8("text")))
