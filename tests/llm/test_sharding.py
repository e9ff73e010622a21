"""Tests for rendezvous hashing: shard balance, minimal data movement and contiguous slots."""

from __future__ import annotations

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from starsift.llm import sharding
from starsift.llm.sharding import assign_shards, plan_rebalance, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

NUM_KEYS = 20_000


def _assert_contiguous_slots(rows: list[dict]) -> None:
    for shard, size in Counter(row["shard"] for row in rows).items():
        assert sorted(row["slot"] for row in rows if row["shard"] == shard) == list(
            range(size)
        )


def test_shard_sizes_match_weights_regardless_of_partitioning_and_max_pieces(
    spark, monkeypatch
):
    records_df = spark.range(NUM_KEYS).toDF("doc_id")
    rows = collect_rows(assign_shards(records_df, [1, 2, 0, 5]))
    _assert_contiguous_slots(rows)
    shares = {
        shard: size / NUM_KEYS
        for shard, size in Counter(row["shard"] for row in rows).items()
    }
    assert shares == pytest.approx({0: 1 / 8, 1: 2 / 8, 3: 5 / 8}, abs=0.01)

    monkeypatch.setattr(sharding, "MAX_PIECES", 16)
    assert_same_rows(assign_shards(records_df.repartition(3), [1, 2, 0, 5]), rows)


@pytest.mark.parametrize(
    ("after", "side", "shard", "share"),
    [
        ([1] * 5, "to_shard", 4, 0.2),
        ([1, 0, 1, 1], "from_shard", 1, 0.25),
        ([1, 1, 3, 1], "to_shard", 2, 0.25),
    ],
    ids=["added", "retired", "enlarged"],
)
def test_rebalance_moves_records_only_to_or_from_changed_shard(
    spark, after, side, shard, share
):
    move_counts = (
        plan_rebalance(spark.range(NUM_KEYS), [1, 1, 1, 1], after, key="id")
        .groupBy(side)
        .count()
        .collect()
    )
    assert move_counts == [(shard, pytest.approx(NUM_KEYS * share, rel=0.05))]


def test_null_and_duplicate_keys_get_unique_slots_and_files_preserve_order(
    spark, tmp_path
):
    rows = [
        (doc_id, text)
        for doc_id in (None, 7, 7, *range(30))
        for text in EDGE_CASE_TEXTS
    ] + [(1, generate_text(50_000, 1))]
    corpus_df = with_conflicting_columns(documents(spark, rows))
    assigned_df = assign_shards(corpus_df, [1, 1, 1], tie_breakers=["text"])

    _assert_contiguous_slots(collect_rows(assigned_df))
    assert_same_rows(assigned_df.drop("shard", "slot"), corpus_df.drop("shard", "slot"))
    assert assigned_df.select("doc_id", "shard").distinct().count() == 31

    write_shards(assigned_df, str(tmp_path / "shards"))
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        slots = [
            slot
            for file in sorted(shard_dir.glob("*.parquet"))
            for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))
    assert assign_shards(documents(spark, []), [1]).isEmpty()


@pytest.mark.parametrize("weights", [[], [0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        assign_shards(documents(spark, []), weights)
