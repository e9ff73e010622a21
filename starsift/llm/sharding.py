"""Deals records out to weighted shards by rendezvous hashing, with built-in functions only.

Every shard draws a number for every key, from the key and its own number alone, and the best draw wins. So a new
shard takes records only into itself, a retired one gives up only its own, and no other record ever moves.
(Schindelhauer and Schomaker, "Weighted Distributed Hash Tables", 2005.)
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    log,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from starsift.functions.arrays import argmax, array_literal

# Slots are counted off in about this many pieces over all shards, which bounds the table of their offsets.
MAX_PIECES = 1 << 16
_FRACTION_BITS = 52


def shard_for_key(key: Column, weights: Sequence[float]) -> Column:
    """The index in ``weights`` of the shard that ``key`` belongs to. A null key is a key like any other.

    Shards get keys in proportion to their weights. To retire a shard without renumbering the rest, give it 0.
    """
    if (
        not any(weights)
        or len(weights) > MAX_PIECES
        or not all(0 <= weight < math.inf for weight in weights)
    ):
        raise ValueError(
            f"Give 1 to {MAX_PIECES} finite weights, none negative and at least one positive"
        )
    # As text, a key hashes the same whether a table stores it as an int, a long or a string.
    name = key.cast("string")

    def draw(weight: Column, shard: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(name, shard), 64 - _FRACTION_BITS) + 0.5
        ) / 2.0**_FRACTION_BITS
        return -weight / log(uniform)

    return argmax(transform(array_literal(map(float, weights), "double"), draw))


def assign_shards(
    records: DataFrame,
    weights: Sequence[float],
    key: str = "doc_id",
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Add the ``shard`` of each record, and its ``slot`` in there: gapless from 0, in a repeatable random order.

    Records with equal keys share a shard and get a slot each. ``tie_breakers`` name columns that order them,
    and spread them over tasks if there are many. No task sorts a whole shard: slots are counted within small
    pieces of the hash range, and shifted by the sizes of the pieces before. ``records`` is read twice.
    A null key is a key like any other. Input columns named ``shard`` or ``slot`` are replaced, and all others
    stay. No records give no rows.
    """
    order = [key, *tie_breakers]
    piece_bits = max((MAX_PIECES // max(len(weights), 1)).bit_length() - 1, 1)
    placed = records.drop("shard", "slot").select(
        struct("*").alias("record"),
        shard_for_key(col(key), weights).alias("shard"),
        xxhash64(*order).alias("draw"),
        shiftright(xxhash64(*order), 64 - piece_bits).alias("piece"),
    )
    pieces_so_far = Window.partitionBy("shard").orderBy("piece")
    offsets = placed.groupBy("shard", "piece").count()
    offsets = offsets.select(
        "shard",
        "piece",
        (F.sum("count").over(pieces_so_far) - col("count")).alias("offset"),
    )

    within = Window.partitionBy("shard", "piece").orderBy(
        "draw", *[col("record")[name] for name in order]
    )
    numbered = placed.withColumn("number", row_number().over(within)).join(
        broadcast(offsets), ["shard", "piece"]
    )
    return numbered.select(
        "record.*", "shard", (col("offset") + col("number") - 1).alias("slot")
    )


def plan_rebalance(
    records: DataFrame,
    before: Sequence[float],
    after: Sequence[float],
    key: str = "doc_id",
) -> DataFrame:
    """The records that change shards when the weights change, with ``from_shard`` and ``to_shard``."""
    shards = {
        "from_shard": shard_for_key(col(key), before),
        "to_shard": shard_for_key(col(key), after),
    }
    return records.withColumns(shards).where(col("from_shard") != col("to_shard"))


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write a new folder of ``shard=N`` folders, whose Parquet files in name order hold the records by slot."""
    assigned.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
