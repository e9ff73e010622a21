"""Shallow JSON parsing that keeps top-level member values as raw JSON text.

This covers two cases Spark's parser does not support: reading objects that exceed its limits, and updating some
members of an object without knowing its full schema.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterable, Mapping

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    octet_length,
    regexp_count,
    when,
)

from starsift.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Spark's parser is limited to 1,000 digits per number, 1,000 levels of nesting and 50,000 characters per key.
SAFE_DIGITS = 300
SAFE_DEPTH = 900
SAFE_NAME_LENGTH = 40_000

_SPACE = " \t\n\r"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_SCALAR = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null"
_TOKEN = re.compile(f"(?P<string>{_STRING})|(?P<scalar>{_SCALAR})|[^{_SPACE}]")
_VALUE_START_TOKENS = {"string", "scalar", "{", "["}
_ALLOWED_NEXT_TOKENS = {
    "{": {"name", "}"},
    "[": _VALUE_START_TOKENS | {"]"},
    "name": {":"},
    ":": _VALUE_START_TOKENS,
}


def _parse_children(text: str, open_bracket: str) -> dict[str | int, str] | None:
    """Return raw child values by key or index, or None unless ``text`` is one strict JSON value opened by ``open_bracket``."""
    children = {}
    bracket_stack = []
    expected = {open_bracket}
    for token in _TOKEN.finditer(text):
        kind = (
            "name"
            if token.lastgroup == "string" and "name" in expected
            else token.lastgroup or token[0]
        )
        if kind not in expected:
            return None
        if kind in _VALUE_START_TOKENS and len(bracket_stack) == 1:
            start = token.start()
        if kind in ("{", "["):
            bracket_stack.append("}" if kind == "{" else "]")
        elif kind in ("}", "]"):
            bracket_stack.pop()

        if kind in _ALLOWED_NEXT_TOKENS:
            expected = _ALLOWED_NEXT_TOKENS[kind]
            if kind == "name" and len(bracket_stack) == 1:
                key = json.loads(token[0])
        elif kind == ",":
            expected = {"name"} if bracket_stack[-1] == "}" else _VALUE_START_TOKENS
        else:
            expected = {",", bracket_stack[-1]} if bracket_stack else set()
            if len(bracket_stack) == 1:
                children[key if open_bracket == "{" else len(children)] = text[
                    start : token.end()
                ]
    return None if expected else children


def members(text: str) -> dict[str, str] | None:
    """Return raw values by key, keeping the last duplicate, or None unless ``text`` is one strict JSON object."""
    return _parse_children(text, "{")


def _serialize_object(fields: Mapping[str, str]) -> str:
    return (
        "{"
        + ",".join(f"{json.dumps(key)}:{value}" for key, value in fields.items())
        + "}"
    )


def _flatten_object(text: str) -> str:
    def shorten_key(key: str) -> str:
        return (
            key
            if len(key) < SAFE_DIGITS
            else hashlib.sha256(ascii(key).encode()).hexdigest()
        )

    def flatten_value(value: str) -> str:
        if value[0] in "{[":
            return "[]"
        return (
            value
            if value[0] == '"' or len(value) < SAFE_DIGITS
            else repr(float(value)).replace("inf", "1e999")
        )

    fields = members(text)
    return (
        ""
        if fields is None
        else _serialize_object(
            {shorten_key(key): flatten_value(value) for key, value in fields.items()}
        )
    )


def _flatten_array(text: str) -> str:
    elements = _parse_children(text, "[")
    objects = [_flatten_object(element) for element in (elements or {}).values()]
    return "" if elements is None or not all(objects) else f"[{','.join(objects)}]"


def _may_exceed_limits(text: Column) -> Column:
    return (octet_length(text) > SAFE_DEPTH) & (
        (octet_length(text) > SAFE_NAME_LENGTH)
        | text.rlike(f"(?<![0-9])[0-9]{{{SAFE_DIGITS}}}")
        | (regexp_count(text, lit(r"[\[{]")) > SAFE_DEPTH)
    )


def _apply_row_udf(
    function: Callable[..., object],
    sql_type: str,
    arrow_type: pa.DataType,
    *columns: Column,
) -> Column:
    """Apply ``function`` row by row in an Arrow UDF, returning null where the first column is null."""

    def apply(*arrays: pa.Array) -> pa.Array:
        if arrays[0].null_count == len(arrays[0]):
            return pa.nulls(len(arrays[0]), arrow_type)
        rows = zip(*(array.to_pylist() for array in arrays))
        return pa.array(
            [None if row[0] is None else function(*row) for row in rows], arrow_type
        )

    return arrow_udf(apply, sql_type)(*columns)


def normalize_for_parser(text: Column, field_names: Iterable[str] = ()) -> Column:
    """Simplify JSON that Spark's parser might reject, preserving its validity and top-level scalar members.

    The parser fails on input beyond its limits and on duplicate keys nested within any of ``field_names``. Only
    these rare rows are sent to Python; all others pass through unchanged.
    """
    key_pattern = "|".join(
        [*(f'"{re.escape(name)}' for name in field_names), r"\\u00\w+"]
    )
    has_nested_field = text.rlike(r"\A[^{]*+\{[^{]*+\{") & text.rlike(
        rf'(?:{key_pattern})"\s*:\s*(?:\{{|\[[\d\s,]*+[^\]])'
    )
    needs_flattening = _may_exceed_limits(text) | has_nested_field
    return coalesce(
        _apply_row_udf(
            _flatten_object, "string", pa.string(), when(needs_flattening, text)
        ),
        text,
    )


def normalize_array_for_parser(rejected_text: Column) -> Column:
    """Flatten the objects in an array the parser rejected, preserving validity. Returns null unless near a limit."""
    return _apply_row_udf(
        _flatten_array,
        "string",
        pa.string(),
        when(_may_exceed_limits(rejected_text), rejected_text),
    )


def merge_json_objects(document: Column, updates: Column) -> Column:
    """Shallow-merge the JSON object ``updates`` into ``document``, adding or overwriting members."""
    return _apply_row_udf(
        lambda old, new: _serialize_object(members(old) | members(new)),
        "string",
        pa.string(),
        document,
        updates,
    )


def top_level_keys(document: Column) -> Column:
    """Return the distinct top-level keys of a JSON object, sorted by code point."""

    def extract_keys(text: str) -> list[str]:
        return [key.encode(errors="replace").decode() for key in sorted(members(text))]

    return _apply_row_udf(
        extract_keys, "array<string>", pa.list_(pa.string()), document
    )
