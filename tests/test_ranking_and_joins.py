"""Tests for the ranking, join and pagination operators that keep large or skewed inputs distributed."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, desc, expr, lit, spark_partition_id

from starsift.operators import dashboards
from starsift.operators.joins import join_lookup
from starsift.operators.ranking import with_row_number, slice_rows
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture
def many_partitions(setting):
    setting("spark.sql.shuffle.partitions", "12")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")


def _get_max_partition_size(df) -> int:
    return max(size for _, size in df.groupBy(spark_partition_id()).count().collect())


def _create_skewed_df(spark):
    """Return a DataFrame where half of the rows have key 0 and a few have a null key."""
    return spark.range(6_000).select(
        "id", expr("if(id % 2 = 0, 0, nullif(id % 500, 7))").alias("key")
    )


def test_row_numbering_distributes_hot_key_across_partitions(spark, many_partitions):
    numbered_df = with_row_number(
        _create_skewed_df(spark), [desc("key"), "id"], total="rows"
    )
    rows = sorted(
        numbered_df.collect(),
        key=lambda row: (row.key is None, -(row.key or 0), row.id),
    )
    assert [(row.place, row.rows) for row in rows] == [
        (row_number, 6_000) for row_number in range(1, 6_001)
    ]
    assert _get_max_partition_size(numbered_df) < 1_000


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_join_is_salted_above_broadcast_threshold(spark, many_partitions, how):
    lookup_df = spark.range(300).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )
    joined_df = join_lookup(
        _create_skewed_df(spark),
        lookup_df,
        "key",
        how,
        col("id"),
        max_broadcast_bytes=100,
    )
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, _create_skewed_df(spark).join(lookup_df, "key", how))
    assert _get_max_partition_size(joined_df) < 2_500


@pytest.mark.parametrize("skip", [0, 30, 1_001, 4_321, 7_995, 8_000])
def test_slice_rows_returns_expected_rows_at_any_offset(spark, skip):
    rng = random.Random(5)
    ids = sorted({*range(5_000), *(rng.getrandbits(64) - 2**63 for _ in range(3_000))})
    df = spark.createDataFrame([(key,) for key in rng.sample(ids, len(ids))], "id long")
    assert sorted(slice_rows(df, "id", skip, 10).collect()) == list(
        enumerate(ids[skip : skip + 10], start=1)
    )


@pytest.mark.parametrize(
    ("stored", "polls"),
    [(3, 2), (3, 100), (25, 27), (25, 50), (3_000, 3_004), (3_000, 0)],
)
def test_feed_wraps_around(spark, stored, polls):
    reviews_df = spark.range(stored).select((col("id") * 3).alias("review_id"))
    recent_polls = range(polls, max(polls - 10, 0), -1)
    expected = [
        (slot, poll, (poll - 1) % stored * 3)
        for slot, poll in enumerate(recent_polls, start=1)
    ]
    assert sorted(dashboards.feed(reviews_df, polls, visible=10).collect()) == expected


def test_pagination_is_one_based_and_empty_after_last_page(spark):
    reviews_df = spark.range(23).select(
        col("id").alias("review_id"), lit("neutral").alias("predicted_sentiment")
    )
    last_page_df = dashboards.history_page(reviews_df, 3, 10).select(
        "review_id", "total_pages", "page_range"
    )
    assert last_page_df.collect() == [(key, 3, [1, 2, 3]) for key in (20, 21, 22)]
    assert dashboards.history_page(reviews_df, 4, 10).isEmpty()
    with pytest.raises(ValueError, match="start at 1"):
        dashboards.history_page(reviews_df, 0, 10)
