"""Strict parsing, schema validation and canonical serialisation of single JSON values."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator, Mapping
from decimal import Decimal
from fractions import Fraction
from urllib.parse import unquote

from starsift.session import pickle_module_by_value

pickle_module_by_value(__name__)

Schema = Mapping | bool

_TYPES = {
    type(None): "null",
    bool: "boolean",
    int: "number",
    float: "number",
    str: "string",
    list: "array",
}
# Maps each JSON Schema constraint keyword to the type it applies to and its validation predicate.
_BOUNDS = {
    "minimum": ("number", lambda value, bound: value >= bound),
    "maximum": ("number", lambda value, bound: value <= bound),
    "exclusiveMinimum": ("number", lambda value, bound: value > bound),
    "exclusiveMaximum": ("number", lambda value, bound: value < bound),
    "multipleOf": (
        "number",
        lambda value, divisor: Fraction(str(value)) % Fraction(str(divisor)) == 0,
    ),
    "minLength": ("string", lambda value, bound: len(value) >= bound),
    "maxLength": ("string", lambda value, bound: len(value) <= bound),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "minItems": ("array", lambda value, bound: len(value) >= bound),
    "maxItems": ("array", lambda value, bound: len(value) <= bound),
    "uniqueItems": (
        "array",
        lambda value, unique: not unique or len({*map(canonical, value)}) == len(value),
    ),
    "minProperties": ("object", lambda value, bound: len(value) >= bound),
    "maxProperties": ("object", lambda value, bound: len(value) <= bound),
    "required": ("object", lambda value, names: all(name in value for name in names)),
}
_STRUCTURAL_KEYWORDS = {
    "type",
    "enum",
    "const",
    "items",
    "properties",
    "additionalProperties",
}
_COMPOSITION_KEYWORDS = {
    "allOf",
    "anyOf",
    "oneOf",
    "not",
    "$ref",
    "$defs",
    "definitions",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "$comment",
    "title",
    "description",
    "default",
    "examples",
    "format",
    "deprecated",
}


def _format_number(value: float) -> str:
    if not math.isfinite(value):
        raise ValueError(f"{value} is not a JSON number")
    normalized = Decimal(repr(value + 0.0)).normalize()
    return format(normalized, "f" if value == 0 or 1e-6 <= abs(value) < 1e21 else "e")


def canonical(value: object) -> str:
    """Serialise a value as RFC 8785 canonical JSON, except that integers beyond 53 bits keep full precision."""
    if isinstance(value, dict):
        keys = sorted(value, key=lambda key: key.encode("utf-16-be"))
        return (
            "{"
            + ",".join(f"{canonical(key)}:{canonical(value[key])}" for key in keys)
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(canonical, value)) + "]"
    return (
        _format_number(value)
        if isinstance(value, float)
        else json.dumps(value, ensure_ascii=False)
    )


def parse_object(text: str) -> dict | None:
    """Parse ``text`` as a JSON object. Return None if it is not one or has no canonical form (e.g. contains NaN)."""
    try:
        value = json.loads(text)
        # The extra nesting reserves recursion depth so the value can later be embedded in a message.
        canonical([[[[[[[[[[value]]]]]]]]]]).encode()
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def _resolve_ref(reference: str, root: Schema) -> Schema:
    """Resolve a local reference such as ``#/$defs/point`` against the ``root`` schema."""
    prefix, *segments = unquote(reference).split("/")
    target = root if prefix == "#" else None
    for segment in segments:
        target = (
            target.get(segment.replace("~1", "/").replace("~0", "~"))
            if isinstance(target, Mapping)
            else None
        )
    if not isinstance(target, Schema):
        raise ValueError(f"The reference {reference} names no part of its own schema")
    return target


def _required_subschemas(schema: Mapping, root: Schema) -> list[Schema]:
    return [
        *schema.get("allOf", []),
        *([_resolve_ref(schema["$ref"], root)] if "$ref" in schema else []),
    ]


def check_schema(root: Schema) -> None:
    """Raise ValueError if the schema has keywords or references that :func:`find_violations` cannot handle."""
    visited, pending = set(), [root]

    def check_subschema(schema: Schema, ancestors: frozenset[int]) -> None:
        """Check the subschemas that apply to the same value, and queue those for its items and properties."""
        if id(schema) in ancestors:
            raise ValueError("The schema's references go round in a circle")
        if isinstance(schema, bool) or id(schema) in visited:
            return
        visited.add(id(schema))
        if (
            unknown := schema.keys()
            - _BOUNDS.keys()
            - _STRUCTURAL_KEYWORDS
            - _COMPOSITION_KEYWORDS
            - _ANNOTATION_KEYWORDS
        ):
            raise ValueError(
                f"Unsupported schema keywords: {', '.join(sorted(unknown))}"
            )
        branches = [
            *schema.get("anyOf", []),
            *schema.get("oneOf", []),
            schema.get("not", False),
        ]
        for subschema in [*_required_subschemas(schema, root), *branches]:
            check_subschema(subschema, ancestors | {id(schema)})
        pending.extend(
            [schema.get("items", True), schema.get("additionalProperties", True)]
        )
        pending.extend(schema.get("properties", {}).values())

    while pending:
        check_subschema(pending.pop(), frozenset())


def _iter_violations(
    value: object, schema: Schema, root: Schema, path: str
) -> Iterator[str]:
    if isinstance(schema, bool):
        yield from [] if schema else [f"{path} forbidden"]
        return

    def matches(subschema: Schema) -> bool:
        return not any(_iter_violations(value, subschema, root, path))

    json_type = _TYPES.get(type(value), "object")
    allowed = schema.get("type", json_type)
    allowed = [allowed] if isinstance(allowed, str) else allowed
    results = {
        "type": json_type in allowed
        or (json_type == "number" and "integer" in allowed and value == int(value)),
        "enum": "enum" not in schema
        or canonical(value) in map(canonical, schema["enum"]),
        "const": "const" not in schema
        or canonical(value) == canonical(schema["const"]),
        **{
            key: check(value, schema[key])
            for key, (type_, check) in _BOUNDS.items()
            if type_ == json_type and key in schema
        },
        "anyOf": "anyOf" not in schema or any(map(matches, schema["anyOf"])),
        "oneOf": "oneOf" not in schema or sum(map(matches, schema["oneOf"])) == 1,
        "not": "not" not in schema or not matches(schema["not"]),
    }
    yield from (
        f"{path} {keyword}" for keyword, passed in results.items() if not passed
    )
    for subschema in _required_subschemas(schema, root):
        yield from _iter_violations(value, subschema, root, path)
    for index, item in enumerate(value if json_type == "array" else []):
        yield from _iter_violations(
            item, schema.get("items", True), root, f"{path}[{index}]"
        )
    for name, item in (value if json_type == "object" else {}).items():
        property_schema = schema.get("properties", {}).get(
            name, schema.get("additionalProperties", True)
        )
        yield from _iter_violations(item, property_schema, root, f"{path}.{name}")


def find_violations(value: object, schema: Schema) -> list[str]:
    """Validate ``value`` against a JSON Schema and return the path and keyword of each violation.

    A value nested too deeply to validate against a recursive schema has the single violation ``$ depth``.
    """
    try:
        return list(_iter_violations(value, schema, schema, "$"))
    except RecursionError:
        return ["$ depth"]
