"""Column expressions for arrays and MLlib vectors."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_position,
    coalesce,
    explode_outer,
    from_json,
    lit,
    sequence,
    size,
    sort_array,
    unwrap_udt,
)


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in one call; ``lit`` makes several calls per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def array_sum(values: Column) -> Column:
    """Sum an array of doubles from left to right, returning 0 for an empty array."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def argmax(values: Column) -> Column:
    """Return the zero-based index of the first occurrence of the maximum value."""
    return (array_position(values, array_max(values)) - 1).cast("int")


def count_below(values: Column, threshold: Column) -> Column:
    """Count the ``values`` below ``threshold``. Supports codegen, unlike ``filter``, which is interpreted."""
    return (
        array_position(sort_array(array_append(values, threshold)), threshold) - 1
    ).cast("int")


def sequence_from_one(count: Column) -> Column:
    """Return the integers from 1 to ``count``, or an empty array if ``count`` is 0."""
    return F.slice(sequence(lit(0), count), 2, count)


def evaluated_once(value: Column) -> Column:
    """Wrap an expensive expression in a generator so downstream filters and explodes do not recompute it.

    Spark inlines a projected expression into each downstream filter and re-evaluates it for every row produced
    by a later ``explode``. Neither applies to generator output.
    """
    return explode_outer(array(value))


def vector_values(vector: Column) -> Column:
    """Return a vector's stored values without densifying sparse vectors."""
    return unwrap_udt(vector)["values"]


def vector_indices(vector: Column) -> Column:
    """Return the indices corresponding to :func:`vector_values`, in ascending order."""
    dense_indices = sequence(lit(0), size(vector_values(vector)) - 1)
    return coalesce(unwrap_udt(vector)["indices"], dense_indices)
