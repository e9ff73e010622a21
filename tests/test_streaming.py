"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

from __future__ import annotations

import json
import random
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from starsift.functions.dates import DAY
from starsift.operators.word_tables import WordTable
from starsift.plans import ingest_sql, streams, streams_sql
from starsift.schema import TABLE_SCHEMAS
from starsift.sources import tables as table_sources
from starsift.sources.folders import Folder
from starsift.sources.prediction_log import PredictionLog
from starsift.sources.store import ReviewStore
from starsift.streaming import relay
from starsift.streaming.consumer import Consumer
from starsift.streaming.updates import apply_update_stream
from tests.awkward import REFERENCE_TIME
from tests.support import Topic, assert_same_rows, read_rows, run_sql


@pytest.fixture
def topic(tmp_path) -> Topic:
    return Topic(tmp_path / "topic")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture(autouse=True)
def one_file_per_batch(monkeypatch):
    monkeypatch.setattr(table_sources, "BATCH_BYTES_PER_CORE", 1)


@pytest.mark.parametrize(
    "job",
    [
        streams.consume_score_store,
        streams.stream_quarantine,
        streams.stream_sentiment_totals,
        streams.stream_top_products,
        streams.stream_latest_reviews,
        streams.stream_product_windows,
        streams.stream_model_accuracy,
    ],
)
def test_results_are_unaffected_by_reordering_redelivery_and_restarts(
    spark, awkward_dir, topic, output, job
):
    messages = read_rows(awkward_dir, "review_messages")
    random.Random(3).shuffle(messages)
    topic.deliver(messages[:30])
    topic.deliver(messages[20:60])
    job(spark, awkward_dir, topic=topic.path, output=output)

    topic.deliver([*messages[:10], *messages[50:]])
    result = job(spark, awkward_dir, topic=topic.path, output=output)

    assert_same_rows(
        result, run_sql(awkward_dir, getattr(streams_sql, job.__name__.upper()))
    )


@pytest.mark.parametrize(
    ("owner", "step"), [(ReviewStore, "complete"), (PredictionLog, "append")]
)
def test_crash_after_store_write_causes_no_data_loss_or_duplicates(
    spark, awkward_dir, topic, output, monkeypatch, owner, step
):
    messages = read_rows(awkward_dir, "review_messages")
    consumer = Consumer(Folder(spark, output))
    topic.deliver(messages[:40])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="ZeroDivisionError"
    ):
        patch.setattr(owner, step, lambda *_: 1 / 0)
        streams.consume_score_store(spark, awkward_dir, topic=topic.path, output=output)
    assert consumer.store.read().count() == 40

    topic.deliver(messages)
    stored_df = streams.consume_score_store(
        spark, awkward_dir, topic=topic.path, output=output
    )

    assert_same_rows(stored_df, run_sql(awkward_dir, streams_sql.CONSUME_SCORE_STORE))
    assert consumer.store.read().where("stored_in_run = 1").count() == 40
    expected_log = [
        row
        for row in run_sql(awkward_dir, ingest_sql.EXTEND_PREDICTION_LOG)
        if row["origin"] == "message"
    ]
    assert_same_rows(consumer.log.read(), expected_log)


def test_restart_fails_when_checkpoint_is_missing(spark, tables, topic, output):
    Path(output, "_runs", "run=1").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="progress of earlier runs"):
        streams.stream_quarantine(spark, tables.path, topic=topic.path, output=output)


def test_end_to_end_pipeline_is_idempotent(spark, awkward_dir, output):
    streams.lines_to_dashboard(spark, awkward_dir, output=output)
    rerun_df = streams.lines_to_dashboard(spark, awkward_dir, output=output)
    assert_same_rows(rerun_df, run_sql(awkward_dir, streams_sql.LINES_TO_DASHBOARD))


def test_closed_daily_windows_drop_late_reviews_and_evict_state(
    spark, tables, topic, output
):
    def make_message(message_id: int, day: float) -> tuple:
        review = {
            "asin": "A",
            "reviewText": "great cable",
            "unixReviewTime": int(REFERENCE_TIME + (day - 1) * DAY),
        }
        return message_id, datetime(2024, 7, 20), json.dumps(review)

    topic.deliver([make_message(1, 1), make_message(2, 10.5), make_message(3, 500)])
    streams.stream_daily_with_lateness(
        spark, tables.path, topic=topic.path, output=output
    )
    topic.deliver(
        [
            make_message(4, 1),
            make_message(5, 8.6),
            make_message(2, 10.5),
            make_message(6, 10.7),
        ]
    )
    daily_df = streams.stream_daily_with_lateness(
        spark, tables.path, topic=topic.path, output=output
    )

    counts = {row.review_date: row.positive for row in daily_df.collect()}
    assert counts == {date(2024, 7, 1): 1, date(2024, 7, 8): 1, date(2024, 7, 10): 2}
    assert spark.read.format("statestore").load(f"{output}/_progress").count() == 2


def test_backlog_is_processed_in_order_with_bounded_state(
    spark, tables, topic, output, monkeypatch
):
    monkeypatch.setattr(
        relay, "MESSAGES_PER_CORE", 10 / spark.sparkContext.defaultParallelism
    )
    messages = [
        (
            day,
            datetime(2024, 9, 1),
            json.dumps({"unixReviewTime": REFERENCE_TIME + day * DAY}),
        )
        for day in range(30)
    ]
    topic.deliver(messages[15:])
    topic.deliver(messages[:15])

    daily_df = streams.stream_daily_with_lateness(
        spark, tables.path, topic=topic.path, output=output
    )

    assert [row.total_reviews for row in daily_df.collect()] == [1] * 30
    batch_ids = [
        int(path.name) for path in Path(output, "_progress", "commits").glob("[0-9]*")
    ]
    state_reader = spark.read.format("statestore")
    assert (
        max(
            state_reader.load(f"{output}/_progress", batchId=batch_id).count()
            for batch_id in batch_ids
        )
        < 15
    )


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_sentiment_totals,
        streams.stream_product_windows,
        streams.stream_daily_with_lateness,
        streams.stream_model_accuracy,
    ],
)
def test_monitors_work_with_word_tables_too_large_to_broadcast(
    spark, awkward_dir, monkeypatch, job
):
    monkeypatch.setattr(table_sources, "WordTable", partial(WordTable, max_words=1))
    assert_same_rows(
        job(spark, awkward_dir),
        run_sql(awkward_dir, getattr(streams_sql, job.__name__.upper())),
    )


def test_update_stream_keeps_highest_update_id_regardless_of_arrival_order(
    spark, tmp_path
):
    store = ReviewStore(Folder(spark, str(tmp_path / "store")))
    existing_rows = [(1, "kept", None), (2, "kept", None), (3, "merged", 50)]
    store.replace(
        spark.createDataFrame(
            existing_rows, "review_id long, predicted_sentiment string, update_id long"
        )
    )
    updates = Topic(tmp_path / "updates", "score_updates")
    latest_update = (9, 1, "newest", 0.5)
    for batch in (
        [latest_update, (3, 77, "unstored", 0.0)],
        [(2, 1, "stale", 0.0), latest_update, (4, 3, "stale", 0.0)],
    ):
        updates.deliver(batch)
        apply_update_stream(
            table_sources.stream_parquet(
                Folder(spark, updates.path), TABLE_SCHEMAS["score_updates"]
            ),
            store,
        )

    rows = (
        store.read()
        .select("review_id", "predicted_sentiment", "update_id", "updates_seen")
        .collect()
    )
    assert sorted(rows) == [
        (1, "newest", 9, 2),
        (2, "kept", None, None),
        (3, "merged", 50, None),
    ]
