"""Tests for the review store and the jobs that update its scores."""

from __future__ import annotations

import logging

import pytest
from pyspark.sql.functions import raise_error

from starsift.operators.scoring import ModelNotFoundError
from starsift.plans import reports, scoring, streams, upkeep
from starsift.schema import SCORE_COLUMNS, SCORE_SCHEMA
from starsift.session import run_concurrently
from starsift.sources import store as store_module
from starsift.sources.folders import Folder
from starsift.sources.manifest import GENERATED_ID_RANGE
from starsift.sources.store import ReviewStore
from starsift.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    collect_by_key,
    get_physical_plan,
    collect_rows,
)


@pytest.fixture
def store(spark, tmp_path) -> ReviewStore:
    return ReviewStore(Folder(spark, str(tmp_path / "store")))


def _reviews(spark, *rows):
    return spark.createDataFrame(
        [(*row, 0.0) for row in rows], f"review_id long, {SCORE_SCHEMA}"
    )


def _read_predictions(store: ReviewStore) -> list[tuple]:
    return sorted(store.read().select("review_id", "predicted_sentiment").collect())


def test_last_write_wins_and_duplicate_write_labels_are_skipped(spark, store):
    store.replace(_reviews(spark, (1, "old"), (2, "old")))
    store.insert(_reviews(spark, (3, None)), "load")
    store.set_scores(
        _reviews(spark, (1, "first"), (3, "first"), (9, "unstored")), "one"
    )
    store.set_scores(_reviews(spark, (1, "second")))

    reopened = ReviewStore(store.folder)
    reopened.insert(_reviews(spark, (3, None)), "load")
    reopened.set_scores(_reviews(spark, (1, "first")), "one")
    reopened.insert(_reviews(spark, (9, None)), "later")

    assert _read_predictions(reopened) == [
        (1, "second"),
        (2, "old"),
        (3, "first"),
        (9, None),
    ]


def test_compaction_preserves_data_and_removes_join_on_read(spark, tables, store):
    store.replace(_reviews(spark, (1, "old"), (2, "old")))
    store.set_scores(_reviews(spark, (1, "new")))
    assert upkeep.compact_store(spark, tables.path, store.folder.path).count() == 2
    assert _read_predictions(store) == [(1, "new"), (2, "old")]
    assert "Join" not in get_physical_plan(store.read())


@pytest.mark.parametrize("compacted_between", [False, True])
def test_completing_an_insert_stores_each_review_once(spark, store, compacted_between):
    store.insert(_reviews(spark, (1, None)), "batch")
    if compacted_between:
        store.compact()
    for _ in range(2):
        store.complete(_reviews(spark, (1, "scored")), "batch")
        assert _read_predictions(store) == [(1, "scored")]


def test_compaction_preserves_concurrent_writes(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "PARTS_PER_FOLD", 2)
    other_writer = ReviewStore(store.folder)
    other_writer.insert(_reviews(spark, (1, "old"), (2, None)), "stream:0")
    snapshot_df = store.claim()

    other_writer.complete(_reviews(spark, (2, "scored")), "stream:0")
    other_writer.set_scores(_reviews(spark, (1, "changed")))
    for batch in (3, 4):
        other_writer.insert(_reviews(spark, (batch, "new")), f"stream:{batch}")
    other_writer.fold()
    store.replace(snapshot_df)

    assert _read_predictions(store) == [
        (1, "changed"),
        (2, "scored"),
        (3, "new"),
        (4, "new"),
    ]


def test_second_concurrent_rewrite_fails(spark, store):
    store.replace(_reviews(spark, (1, "old")))
    snapshot_df = store.claim()
    ReviewStore(store.folder).compact()
    with pytest.raises(RuntimeError, match="Another job"):
        store.replace(snapshot_df)
    assert _read_predictions(store) == [(1, "old")]


def test_load_conflicts_only_with_concurrent_loads(spark, store):
    other_writer = ReviewStore(store.folder)
    store.start_load()
    other_writer.start_load()
    store.insert(_reviews(spark, (1, "streamed")), "stream:0")
    store.compact()

    other_writer.finish_load(_reviews(spark, (2, "first")))
    with pytest.raises(RuntimeError, match="Another load"):
        store.finish_load(_reviews(spark, (2, "second")))

    store.start_load()
    store.finish_load(_reviews(spark, (3, "again")))
    assert _read_predictions(store) == [(1, "streamed"), (2, "first"), (3, "again")]


def test_incremental_compaction_limits_part_count(spark, store, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "PARTS_PER_FOLD", 3)
    monkeypatch.setattr(store_module, "RETENTION_SECONDS", 0)
    for batch in range(10):
        store.insert(
            spark.range(batch, batch + 1, numPartitions=1).toDF("review_id"),
            f"stream:{batch}",
        )
        store.fold()
    assert _read_predictions(store) == [(batch, None) for batch in range(10)]
    assert (
        len(store.parts()) == len(list((tmp_path / "store" / "parts").iterdir())) == 2
    )


def test_concurrent_writers_generate_unique_ids(spark, store):
    existing_ids = [GENERATED_ID_RANGE[0] + 1, GENERATED_ID_RANGE[1], 2**63 - 1]
    store.replace(_reviews(spark, *[(key, None) for key in existing_ids]))

    def generate_ids(keys: list[int]) -> list[int]:
        df = spark.createDataFrame(
            [(key, None) for key in keys], "key long, review_id long"
        )
        return [
            row.review_id
            for row in sorted(
                ReviewStore(store.folder).with_fresh_ids(df, "key").collect()
            )
        ]

    ids_per_writer = run_concurrently(
        spark, generate_ids, [[5, 6, 9], [-(2**63), 0, 2**63 - 1]] * 2
    )
    assert all(ids == sorted(ids) for ids in ids_per_writer)
    assert len({key for ids in [existing_ids, *ids_per_writer] for key in ids}) == 15


@pytest.mark.parametrize("clock", [1_719_792_000, 5, 1_719_792_000_000])
def test_time_filter_prunes_month_partitions(spark, awkward_dir, store, clock):
    Tables(spark, awkward_dir).started_store(store.folder.path)
    shift_df = reports.product_sentiment_shift(
        spark, awkward_dir, store.folder.path, clock
    )
    assert (
        "review_month"
        in get_physical_plan(shift_df)
        .partition("PartitionFilters: [")[2]
        .partition("]")[0]
    )
    assert_same_rows(
        shift_df, reports.product_sentiment_shift(spark, awkward_dir, clock=clock)
    )


def test_replayed_updates_do_not_overwrite_rescored_reviews(spark, tables, store):
    tables.write("review_store", [{"review_id": 1, "review_text": "great cable"}])
    tables.write("score_updates", [(7, 1, "negative", -1.0)])
    for job in (
        scoring.apply_score_updates,
        scoring.rescore_store_changes,
        scoring.apply_score_updates,
    ):
        job(spark, tables.path, store.folder.path)
    assert _read_predictions(store) == [(1, "positive")]


def test_failed_write_leaves_store_unchanged(spark, store):
    store.replace(_reviews(spark, (1, "old"), (2, "old")))
    with pytest.raises(Exception, match="disk on fire"):
        store.replace(
            store.read().withColumn("asin", raise_error("disk on fire").cast("string"))
        )
    assert _read_predictions(store) == [(1, "old"), (2, "old")]
    store.replace(_reviews(spark, (3, "new")))
    assert _read_predictions(store) == [(3, "new")]


@pytest.mark.parametrize(
    "job",
    [
        scoring.apply_score_updates,
        scoring.backfill_unscored_reviews,
        scoring.rescore_store_changes,
        streams.stream_score_updates,
    ],
)
def test_score_updates_are_idempotent_and_preserve_other_columns(
    spark, awkward_dir, store, job
):
    non_score_df = Tables(spark, awkward_dir).read("review_store").drop(*SCORE_COLUMNS)
    job(spark, awkward_dir, store=store.folder.path)
    after_first_run = collect_rows(store.read())
    job(spark, awkward_dir, store=store.folder.path)
    assert_same_rows(store.read(), after_first_run)
    assert_same_rows(store.read().select(*non_score_df.columns), non_score_df)


def test_stale_update_does_not_overwrite_newer_update(spark, tables, store, caplog):
    caplog.set_level(logging.INFO, "starsift")
    tables.write("review_store", [{"review_id": 1}, {"review_id": 2}])
    for updates in (
        [(5, 1, "newer", 0.0)],
        [(4, 1, "older", 0.0), (6, 2, "only", 0.0), *[(7, 99, "lost", 0.0)] * 2],
    ):
        tables.write("score_updates", updates)
        scoring.apply_score_updates(spark, tables.path, store.folder.path)
    assert _read_predictions(store) == [(1, "newer"), (2, "only")]
    assert "Updates that match no review: 1" in caplog.text


def test_reading_missing_store_raises(spark, tables, store):
    with pytest.raises(FileNotFoundError, match="no review store"):
        Tables(spark, tables.path).stored_reviews(store.folder.path)


@pytest.mark.parametrize(
    "job",
    [
        scoring.score_reviews,
        scoring.check_saved_model,
        scoring.backfill_unscored_reviews,
        streams.consume_score_store,
    ],
)
def test_scoring_without_model_raises(spark, tables, tmp_path, job):
    tables.write("serving_model", [])
    for data_dir in (tables.path, str(tmp_path / "nowhere")):
        with pytest.raises(ModelNotFoundError):
            job(spark, data_dir)


def test_prepares_serving_features_from_text_list_without_polarity(spark, tables):
    features_df = scoring.prepare_serving_features(
        spark, tables.path, texts=["A GREAT cable!", ""], polarity=False
    )
    assert [
        list(row.values()) for row in collect_by_key(features_df, "review_id").values()
    ] == [
        [0, "a great cable", "great cable", [133], [2.0]],
        [1, "", "", [], []],
    ]
