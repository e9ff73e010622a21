"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField

MAX_BROADCAST_BYTES = 32 << 20
# Keys with at least this fraction of the rows are salted, so there are at most 1 / HOT_KEY_FRACTION hot keys.
HOT_KEY_FRACTION = 0.001
SLOT_BYTES = 8


def _field_bytes(field: StructField) -> Column:
    value = col(field.name)
    if isinstance(field.dataType, ArrayType):
        value = value.cast("string")
    elif not isinstance(field.dataType, (StringType, BinaryType)):
        return lit(SLOT_BYTES)
    return coalesce(octet_length(value), lit(0)).cast("bigint") + SLOT_BYTES


def measure_size_bytes(df: DataFrame) -> int:
    """Measure the in-memory size of ``df`` by scanning it instead of relying on optimizer estimates."""
    row_bytes = sum(map(_field_bytes, df.schema.fields), lit(SLOT_BYTES))
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, join_key: str, how: str, salt_by: Column
) -> DataFrame:
    """Run a shuffle join, salting hot keys with a hash of ``salt_by`` to distribute their fact rows across tasks.

    Only lookup rows with hot keys are replicated. ``how`` must be an inner join or any type of left join.
    """
    num_salts = fact_df.sparkSession.sparkContext.defaultParallelism
    key_hash = xxhash64(join_key)
    hot_hashes = (
        fact_df.select(key_hash.alias("key_hash"))
        .freqItems(["key_hash"], HOT_KEY_FRACTION)
        .first()[0]
    )
    salts_per_key = when(key_hash.isin(hot_hashes), num_salts).otherwise(1)
    salted_fact_df = fact_df.withColumn("_salt", pmod(F.hash(salt_by), salts_per_key))
    salted_lookup_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), salts_per_key - 1))
    )
    return salted_fact_df.join(
        salted_lookup_df.hint("merge"), [join_key, "_salt"], how
    ).drop("_salt")


def join_lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str,
    salt_by: Column,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join ``fact_df`` to a lookup table with few rows per key. Broadcast it if small, otherwise use a salted join.

    Either side may be read twice, so both should be plain scans or materialized.
    """
    if measure_size_bytes(lookup_df) <= max_broadcast_bytes:
        return fact_df.join(broadcast(lookup_df), join_key, how)
    return salted_join(fact_df, lookup_df, join_key, how, salt_by)
