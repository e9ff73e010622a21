"""Helpers for the steps that run in Python workers."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sized
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from starsift.session import pickle_module_by_value

pickle_module_by_value(__name__)

Value = TypeVar("Value")

SLICE_BYTES = 2 << 20


def slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return slices of consecutive rows whose ``sizes`` sum to about ``target_size``. Rows are never split."""
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // target_size)) + 1
    )
    bounds = [0, *split_points.tolist(), len(sizes)]
    return (
        slice(start, stop) for start, stop in zip(bounds, bounds[1:]) if start < stop
    )


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split a batch of texts into chunks to limit the memory used by arrays with one entry per byte."""
    return (
        texts[rows] for rows in slices(pc.binary_length(texts).to_numpy(), target_bytes)
    )


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert the ``sizes`` of contiguous items to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def once_per_worker(
    spark: SparkSession, factory: Callable[[], Value]
) -> Callable[[], Value]:
    """Return a getter that calls ``factory`` once per worker and reuses the value and its caches across tasks."""
    broadcast_state = spark.sparkContext.broadcast(
        {"recipe": cloudpickle.dumps(factory)}
    )

    def get_or_create() -> Value:
        if "value" not in broadcast_state.value:
            broadcast_state.value["value"] = pickle.loads(
                broadcast_state.value["recipe"]
            )()
        return broadcast_state.value["value"]

    return get_or_create


class BoundedCache(dict):
    """Memoization cache for ``compute`` that is cleared when the total length of its keys exceeds ``limit``."""

    def __init__(self, compute: Callable[[Sized], object], limit: int) -> None:
        super().__init__()
        self._compute = compute
        self._limit = limit
        self._used = 0

    def __missing__(self, key: Sized) -> object:
        self._used += len(key)
        if self._used > self._limit:
            self.clear()
            self._used = len(key)
        self[key] = value = self._compute(key)
        return value
