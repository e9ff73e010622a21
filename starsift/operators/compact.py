"""Store intermediate results as Parquet, where term counts take about a third of the space of a checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, shiftright

from starsift.session import materialize, eager_shuffle_cleanup

POSITION = "_position"
# ``monotonically_increasing_id`` stores the row number in this many low bits and the partition ID in the upper bits.
ROW_BITS = 33


def compact_to_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet table at ``path`` and read it back with each row's original ``POSITION``."""
    indexed_df = df.withColumn(POSITION, monotonically_increasing_id())
    indexed_df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(indexed_df.schema).parquet(path)


def restore_original_order(df: DataFrame) -> DataFrame:
    """Materialize :func:`compact_to_table` rows in their original partitions and order. Other inputs are unchanged.

    A scan assigns files to partitions by size. This shuffles the rows back for steps that sample by row position.
    """
    if POSITION not in df.columns:
        return df
    partition_id = shiftright(POSITION, ROW_BITS).cast("int")
    max_id = df.agg(F.max(partition_id)).first()[0] or 0
    with eager_shuffle_cleanup(df.sparkSession):
        return materialize(
            df.repartitionById(max_id + 1, partition_id)
            .sortWithinPartitions(POSITION)
            .drop(POSITION)
        )
