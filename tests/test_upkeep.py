"""Tests for the loader, consumer, updates, compaction and export on a shared store. All reviews are synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest

from starsift.plans import ingest, scoring, scoring_sql, streams, upkeep
from starsift.schema import REVIEW_COLUMNS
from tests.support import (
    Topic,
    assert_same_rows,
    collect_by_key,
    read_rows,
    collect_rows,
    run_sql,
    write_files,
)

NOW = datetime(2024, 7, 1)
DOCUMENTS = [
    '{"asin": "A", "reviewText": "great cable", "overall": 5, "unixReviewTime": 0}',
    '{"reviewText": "not good", "style": {"Size:": ["L", null, {"é": 1.50}]}, "helpful": [2, 3], "summary": null}',
    '{"asin": "A", "asin": 7, "_id": "theirs", "timestamp": "kept", "polarity": "", "overall": 12345678901234567891}',
    '{"reviewText": "half \\ud83d", "unixReviewTime": 1719792000000}',
    "{}",
]


def test_loader_and_consumer_share_store_without_id_collisions(spark, tables, tmp_path):
    topic = Topic(tmp_path / "topic")
    store = str(tmp_path / "store")
    messages = [
        (key, NOW, json.dumps({"_id": key, "reviewText": "great cable"}))
        for key in (1, 2, 3, 4)
    ]
    lines = ['{"reviewText": "not good"}'] * 2 + [
        '{"_id": 1, "reviewText": "not good"}'
    ]
    tables.write("review_lines", [(key, 1, line) for key, line in enumerate(lines)])

    topic.deliver(messages[:2])
    streams.consume_score_store(spark, tables.path, topic.path, store=store)
    topic.deliver(messages)
    stored_reviews = collect_by_key(
        upkeep.catch_up_store(spark, tables.path, topic=topic.path, store=store),
        "review_id",
    )

    columns = ("origin", "origin_id", "predicted_sentiment", "backfilled")
    assert [
        tuple(stored_reviews[key][name] for name in columns)
        for key in sorted(stored_reviews)
    ] == [
        ("file", 2, "negative", True),
        *(("message", key, "positive", False) for key in (1, 2)),
        *(("file", key, "negative", True) for key in (0, 1)),
        *(("message", key, "positive", False) for key in (3, 4)),
    ]
    assert min(stored_reviews) == 1


@pytest.mark.parametrize("job", [ingest.bulk_load_store, streams.lines_to_dashboard])
def test_rerun_ingests_only_new_files(spark, tables, tmp_path, job):
    line = '{"asin": "A"}\n'
    source = write_files(tmp_path / "lines", {"b.jsonl": line * 3})
    destination = str(tmp_path / "out")
    options = (
        {"store": destination}
        if job is ingest.bulk_load_store
        else {"output": destination}
    )
    job(spark, tables.path, source, **options)

    (tmp_path / "lines" / "a.jsonl").write_text(line)

    assert (
        sum(
            row.get("total_reviews", 1)
            for row in collect_rows(job(spark, tables.path, source, **options))
        )
        == 4
    )


def test_compacted_store_preserves_data_and_ignores_replays(
    spark, awkward_dir, tmp_path
):
    store = str(tmp_path / "store")
    compacted = collect_rows(upkeep.compact_store(spark, awkward_dir))
    for _ in range(2):
        scoring.apply_score_updates(spark, awkward_dir, store)
        ingest.bulk_load_store(spark, awkward_dir, store=store)
        assert_same_rows(upkeep.compact_store(spark, awkward_dir, store), compacted)

    existing_reviews = {
        row["review_id"]: row for row in compacted if row["origin"] == "store"
    }
    assert 0 < len(existing_reviews) < len(compacted)
    for updated in run_sql(awkward_dir, scoring_sql.APPLY_SCORE_UPDATES):
        assert_same_rows(
            [{name: existing_reviews[updated["review_id"]][name] for name in updated}],
            [updated],
        )
    for review in read_rows(awkward_dir, "review_store"):
        row, recorded_at = existing_reviews[review["review_id"]], review["recorded_at"]
        assert row["recorded_micros"] == (
            recorded_at
            and (recorded_at - datetime(1970, 1, 1)) // timedelta(microseconds=1)
        )
        assert repr([row[name] for name in REVIEW_COLUMNS]) == repr(
            [review[name] for name in REVIEW_COLUMNS]
        )


def test_store_round_trip_preserves_all_document_fields(spark, tables, tmp_path):
    tables.write("review_lines", [(key, 1, text) for key, text in enumerate(DOCUMENTS)])
    tables.write(
        "review_messages",
        [(key, NOW, text.replace(", ", ",\n")) for key, text in enumerate(DOCUMENTS)],
    )
    scores = {
        row["message_id"]: row
        for row in collect_rows(streams.consume_score_store(spark, tables.path))
    }
    store = str(tmp_path / "store")

    exported = collect_by_key(
        upkeep.export_whole_documents(spark, tables.path, store=store), "export_id"
    )

    assert len(exported) == 2 * len(DOCUMENTS)
    for export_id, row in exported.items():
        added_fields = {
            "_id": export_id,
            "timestamp": "1970-01-01T00:00:00+00:00" if row["origin_id"] == 0 else None,
        }
        for name in ("predicted_sentiment", "polarity"):
            added_fields[name] = (
                scores[row["origin_id"]][name] if row["origin"] == "message" else None
            )
            assert row[name] == added_fields[name]
        expected = json.loads(DOCUMENTS[row["origin_id"]]) | {
            k: v for k, v in added_fields.items() if v is not None
        }
        assert (json.loads(row["document"]), row["field_names"]) == (
            expected,
            sorted(expected),
        )
        assert row["iso_timestamp"] == added_fields["timestamp"]

    assert ingest.export_store_json(
        spark, tables.path, store, str(tmp_path / "export")
    ).count() == len(exported)
    lines = [
        line
        for path in (tmp_path / "export").rglob("part-*")
        for line in path.read_text().splitlines()
    ]
    assert [json.loads(line).get("style") for line in lines].count(
        {"Size:": ["L", None, {"é": 1.5}]}
    ) == 2
