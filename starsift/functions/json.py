"""Strict JSON parsing with Spark's built-in parser.

By default, ``from_json`` accepts single quotes, ignores trailing content, continues after an error inside a field,
and coerces numbers to strings. This module disables the lenient options, requires exactly one value between two
sentinels, captures parse errors, and reads fields as variants to preserve their JSON types.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat,
    forall,
    from_json,
    get,
    json_array_length,
    json_object_keys,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    transform,
    trim,
    when,
    xxhash64,
)

from starsift.functions.json_documents import normalize_for_parser

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
    "maxStringLen": str(2**31 - 1),
}
SENTINEL_FIELD = "_end"

# Variant types accepted for each target SQL type.
VARIANT_TYPES = {
    "string": "^STRING",
    "bigint": "^BIGINT",
    "double": "^(BIGINT|DECIMAL|DOUBLE)",
}


def _object_type(field_names: Iterable[str]) -> str:
    return (
        "struct<"
        + ", ".join(f"`{name}`: variant" for name in (*field_names, SENTINEL_FIELD))
        + ">"
    )


def _parse(
    text: Column,
    sql_type: str,
    sentinel: Column,
    is_valid: Callable[[Column, Column], Column],
) -> Column:
    """Parse ``text`` as ``sql_type``, returning null unless ``is_valid`` accepts the frame and the parse error."""
    framed = concat(
        lit('{"frame":['), sentinel, lit(","), text, lit(","), sentinel, lit("]}")
    )
    parsed = from_json(
        framed, f"frame array<{sql_type}>, error string", STRICT_JSON_OPTIONS
    )

    def extract_if_valid(result: Column) -> Column:
        return when(is_valid(result["frame"], result["error"]), get(result["frame"], 1))

    return transform(array(parsed), extract_if_valid)[0]


def _build_sentinel(text: Column) -> Column:
    """Build a sentinel object from the hash of ``text``, so that it cannot occur in the text itself."""
    return concat(
        lit(f'{{"{SENTINEL_FIELD}":'), xxhash64(text).cast("string"), lit("}")
    )


def _sentinels_match(leading: Column, trailing: Column, text: Column) -> Column:
    leading_hash, trailing_hash = (
        sentinel[SENTINEL_FIELD].try_cast("bigint") for sentinel in (leading, trailing)
    )
    return (leading_hash == trailing_hash) & (trailing_hash == xxhash64(text))


def parse_object(text: Column, field_names: Iterable[str]) -> Column:
    """Parse the given fields into a struct of variants, or null unless ``text`` is exactly one JSON object.

    A missing field becomes SQL null, but a JSON ``null`` does not. For duplicate keys, the last value is used.
    ``text`` should be a column containing the output of :func:`normalize_for_parser`.
    """

    def is_valid(frame: Column, error: Column) -> Column:
        # Well-formed JSON only fails on duplicate keys nested within a field, which variants do not support.
        is_well_formed = error.isNull() | json_object_keys(text).isNotNull()
        return _sentinels_match(get(frame, 0), get(frame, 2), text) & is_well_formed

    return _parse(text, _object_type(field_names), _build_sentinel(text), is_valid)


def parse_object_array(text: Column, field_names: Iterable[str]) -> Column:
    """Parse each element like :func:`parse_object`. Returns null unless ``text`` is exactly one array of objects."""

    def is_valid(frame: Column, error: Column) -> Column:
        leading, objects, trailing = (get(frame, index) for index in range(3))
        is_well_formed = error.isNull() | json_array_length(text).isNotNull()
        has_only_objects = forall(objects, lambda item: item.isNotNull())
        return (
            _sentinels_match(get(leading, 0), get(trailing, 0), text)
            & is_well_formed
            & has_only_objects
        )

    return _parse(
        text,
        f"array<{_object_type(field_names)}>",
        concat(lit("["), _build_sentinel(text), lit("]")),
        is_valid,
    )


def cast_variant(field: Column, sql_type: str) -> Column:
    """Cast a variant to ``string``, ``bigint`` or ``double``, returning null if its JSON type does not match."""
    return when(
        schema_of_variant(field).rlike(VARIANT_TYPES[sql_type]),
        field.try_cast(sql_type),
    )


def to_single_line(valid_json: Column) -> Column:
    """Collapse JSON to a single line. This is safe because valid JSON only has raw line breaks between tokens."""
    return trim(regexp_replace(valid_json, r"[\t\n\r]", " "))


def field_count(json_object: Column) -> Column:
    """Count the distinct top-level keys of a JSON object."""
    return size(array_distinct(json_object_keys(normalize_for_parser(json_object))))
