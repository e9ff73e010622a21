"""Deduplicate streams with at-least-once delivery."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_within_partitions(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key`` within each Arrow batch of a partition, without keeping state.

    On a stream, ``dropDuplicates`` shuffles every duplicate to the task that owns its key. Deduplicating map-side
    first limits the skew from a heavily redelivered message.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key], return_index=True)[1])

    return stream.mapInArrow(deduplicate_batches, stream.schema)


def deduplicate_stream(stream: DataFrame, key: str = "message_id") -> DataFrame:
    """Deduplicate by ``key``. Catches arbitrarily late duplicates, at the cost of keeping every key in state."""
    return deduplicate_within_partitions(stream, key).dropDuplicates([key])
