"""Top-N, row numbering and pagination without sorting a whole table in a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
)

from starsift.functions.arrays import array_literal
from starsift.session import materialize

Order = Sequence[Column | str]

MAX_ID = 2**63 - 1
# The largest offset served directly by a top-N query; larger offsets seek first.
MAX_SKIPPED_ROWS = 1_000
# Each step of a seek counts the rows in about 2 ** RANGE_BITS key ranges.
RANGE_BITS = 12


def top_n(
    df: DataFrame, order: Order, count: int, output_col: str = "place"
) -> DataFrame:
    """Return the first ``count`` rows in ``order``, numbered from 1. Each task emits only its local top ``count``."""
    top_rows = df.orderBy(*order).limit(count)
    return top_rows.select(
        row_number().over(Window.orderBy(*order)).alias(output_col), "*"
    )


def with_row_number(
    df: DataFrame,
    order: Order,
    output_col: str = "place",
    total: str | None = None,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add a global 1-based row number in ``order`` and, if ``total`` is given, the row count under that name.

    The order should end in a unique column, which also lets the sort spread a hot key across range partitions.
    Rows are numbered within each partition, then offset by the row count of the preceding partitions. List
    sort-only columns in ``drop`` to avoid materializing them.
    """
    helper_cols = {
        "_range": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order).withColumns(helper_cols).drop(*drop))
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )

    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    cumulative_rows = 0
    for partition_id, first_serial, row_count in partition_stats:
        offsets[partition_id] = cumulative_rows + 1 - first_serial
        cumulative_rows += row_count

    new_cols = {
        output_col: col("_serial") + get(array_literal(offsets, "bigint"), "_range")
    }
    if total:
        new_cols[total] = lit(cumulative_rows).cast("bigint")
    return sorted_df.withColumns(new_cols).drop(*helper_cols)


def with_ids_after(
    df: DataFrame, last_id: int, key: str, key_range: Sequence[int], output_col: str
) -> DataFrame:
    """Assign IDs greater than ``last_id``, ordered by a unique integer ``key`` that lies within ``key_range``.

    Offsetting the key avoids a shuffle. Falls back to row numbering if the key range is wide enough to risk overflow.
    """
    min_key, max_key = key_range
    if max_key - min_key < (MAX_ID - max(last_id, 0)) // 2:
        return df.withColumn(output_col, col(key) - min_key + (last_id + 1))
    return with_row_number(df, [key], output_col).withColumn(
        output_col, col(output_col) + last_id
    )


def _seek_to_offset(df: DataFrame, key: str, offset: int) -> tuple[int, int] | None:
    """Return a start key at or shortly before the row at ``offset``, and the remaining offset from that key.

    Each step counts rows per key range and narrows to the range containing the row. Only the key column is read,
    and after the first step only from files that overlap the range. Returns None if the offset is out of bounds.
    """
    low, high, row_count = df.agg(F.min(key), F.max(key), F.count("*")).first()
    if offset >= row_count:
        return None
    while offset > MAX_SKIPPED_ROWS and low < high:
        shift = max((high - low).bit_length() - RANGE_BITS, 0)
        in_range = df.where(col(key).between(low, high))
        for prefix, row_count in sorted(
            in_range.groupBy(shiftright(key, shift)).count().collect()
        ):
            if offset < row_count:
                low = prefix << shift
                high = ((prefix + 1) << shift) - 1
                break
            offset -= row_count
    return low, offset


def slice_rows(
    df: DataFrame, key: str, offset: int, count: int, output_col: str = "slot"
) -> DataFrame:
    """Return ``count`` rows starting at ``offset``, ordered by a unique integer key and numbered from 1.

    A plain ``OFFSET`` would pull all skipped rows into one task, so large offsets seek to a start key first.
    """
    if offset > MAX_SKIPPED_ROWS:
        start = _seek_to_offset(df, key, offset)
        if start is None:
            return top_n(df, [key], 0, output_col)
        start_key, offset = start
        df = df.where(col(key) >= start_key)
    return (
        top_n(df, [key], offset + count, output_col)
        .withColumn(output_col, col(output_col) - offset)
        .where(col(output_col) > 0)
    )
