"""Tests for raw file ingestion, publishing, bulk loading and export. All file contents are synthetic."""

from __future__ import annotations

import csv
import io
import json
import logging
import random
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pytest

from starsift.functions.json_documents import members
from starsift.operators.ranking import MAX_ID
from starsift.plans import ingest, reports
from starsift.sources.topics import KafkaTopic, from_kafka_records, open_topic
from tests.awkward import BAD_JSON
from tests.support import (
    assert_same_rows,
    collect_by_key,
    read_rows,
    collect_rows,
    write_files,
)


def _lines_by_file(data_dir: str) -> dict[str, str]:
    files = {}
    for line in sorted(
        read_rows(data_dir, "review_lines"), key=lambda line: line["line_id"]
    ):
        name = f"{line['file_id']}.jsonl"
        files[name] = files.get(name, "") + line["line_text"] + "\n"
    return files


def test_csv_file_source_matches_table_source(spark, awkward_dir, tmp_path):
    texts = {
        f"{row['file_id']}.csv": row["file_text"]
        for row in read_rows(awkward_dir, "csv_files")
    }
    files_df = ingest.read_review_csv(
        spark, awkward_dir, source=write_files(tmp_path / "csv", texts)
    )
    assert_same_rows(
        files_df.drop("file_id"),
        ingest.read_review_csv(spark, awkward_dir).drop("file_id"),
    )


@pytest.mark.parametrize("job", [ingest.read_review_lines, ingest.validate_line_files])
def test_jsonl_file_source_matches_table_source(spark, awkward_dir, tmp_path, job):
    files_df = job(
        spark,
        awkward_dir,
        source=write_files(tmp_path / "lines", _lines_by_file(awkward_dir)),
    )
    assert_same_rows(
        files_df.drop("file_id", "line_id"),
        job(spark, awkward_dir).drop("file_id", "line_id"),
    )


def test_line_order_is_preserved_across_input_splits(spark, tables, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", "2048")
    source = write_files(
        tmp_path / "lines",
        {"a": "".join(f'{{"unixReviewTime": {n}}}\n' for n in range(1, 900))},
    )
    rows = ingest.read_review_lines(spark, tables.path, source=source).collect()
    assert sorted((row.line_id, row.unix_review_time) for row in rows) == [
        (n, n) for n in range(1, 900)
    ]


def _parse_json_object(text: str) -> dict | None:
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_json_parsing_matches_stdlib_on_fuzzed_lines(spark, tables):
    rng = random.Random(1)
    valid_line = json.dumps(
        {
            "asin": 'A"b',
            "extra": {"list": [1, 2.5, None]},
            "overall": 4.0,
            "summary": True,
        }
    )

    def corrupt(text: str) -> str:
        start = rng.randrange(len(text))
        return (
            text[:start]
            + rng.choice('",{}[]: \\0-e.\t')
            + text[start + rng.randrange(3) :]
        )

    lines = [corrupt(valid_line) for _ in range(5_000)]
    lines += map(corrupt, lines[:])
    tables.write(
        "review_lines", [(line_id, 0, line) for line_id, line in enumerate(lines)]
    )

    valid_ids = {
        line_id
        for line_id, line in enumerate(lines)
        if _parse_json_object(line) is not None
    }
    assert (
        collect_by_key(ingest.read_review_lines(spark, tables.path), "line_id").keys()
        == valid_ids
    )
    for line in lines:
        fields = members(line)
        assert (
            fields and {name: json.loads(value) for name, value in fields.items()}
        ) == _parse_json_object(line)


def test_lines_exceeding_parser_limits_are_strictly_validated(spark, tables):
    nested = "[" * 50_000 + "]" * 50_000
    edge_cases = [
        '"x": ' + "9" * 1_001,
        f'"x": {nested}',
        f'"{"x" * 50_001}": 1',
        f'"overall": 4.{"0" * 2_000}',
    ]
    valid_lines = [f'{{{member}, "asin": "A"}}' for member in edge_cases]
    invalid_lines = [
        *(f'{{{member}, "asin": "A",}}' for member in edge_cases),
        f'{{"x": [{nested}}}',
    ]
    tables.write(
        "review_lines",
        [
            (line_id, 0, line)
            for line_id, line in enumerate(valid_lines + invalid_lines)
        ],
    )

    parsed_df = ingest.read_review_lines(spark, tables.path).select(
        "line_id", "asin", "overall"
    )
    assert sorted(parsed_df.collect()) == [
        (0, "A", None),
        (1, "A", None),
        (2, "A", None),
        (3, "A", 4.0),
    ]
    assert [
        row.field_count
        for row in ingest.publish_review_lines(spark, tables.path).collect()
    ] == [2] * 4


def test_random_csv_fields_round_trip(spark, tables):
    rng = random.Random(1)
    tokens = ['"', ",", "\n", "\r\n", " ", "\\", "a", "é", "#", "\0", "\uffff"]
    records = [
        ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(5)]
        for _ in range(1_000)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([["header"], *records])
    tables.write("csv_files", [(1, buffer.getvalue())])

    actual = Counter(
        row[1:6] for row in ingest.read_review_csv(spark, tables.path).collect()
    )
    assert actual == Counter(
        tuple(field or None for field in record) for record in records
    )


def test_duplicate_json_keys_use_last_value(spark, tables):
    lines = [
        '{"asin": "A", "asin": "B"}',
        '{"asin": "A", "asin": 5}',
        '{"helpful": {"x": 1, "x": 2}, "asin": "C"}',
    ]
    lines += [
        '{"asin": "A", "asin": {"a": 1, "a": 2}}',
        '{"asin": "A", "\\u0061sin": [1, {"a": 1, "a": 2}]}',
    ]
    tables.write(
        "review_lines", [(line_id, 1, line) for line_id, line in enumerate(lines)]
    )
    parsed_df = ingest.read_review_lines(spark, tables.path).select(
        "line_id", "asin", "helpful"
    )
    assert sorted(parsed_df.collect()) == [
        (key, asin, None) for key, asin in enumerate(["B", None, "C", None, None])
    ]


def test_strict_mode_fails_on_malformed_line(spark, tables):
    tables.write("review_lines", [(1, 1, "{}"), (2, 1, "{broken")])
    with pytest.raises(Exception, match="Not a JSON object.*broken"):
        ingest.read_review_lines(spark, tables.path, strict=True).collect()


def test_valid_lines_are_published_once_with_values_preserved(
    spark, awkward_dir, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "starsift")
    lines = read_rows(awkward_dir, "review_lines")
    expected = {
        line["line_id"]: json.loads(line["line_text"])
        for line in lines
        if line["line_text"] not in BAD_JSON
    }
    topic = str(tmp_path / "topic")

    messages = collect_by_key(
        ingest.publish_review_lines(spark, awkward_dir, topic=topic), "line_id"
    )

    assert {
        line_id: json.loads(message["payload"]) for line_id, message in messages.items()
    } == expected
    for line_id, document in expected.items():
        assert messages[line_id]["field_count"] == len(document)
        assert messages[line_id]["asin"] == (
            document["asin"] if isinstance(document.get("asin"), str) else None
        )
    assert f"Published {len(expected)} lines and skipped {len(BAD_JSON)}" in caplog.text

    ingest.publish_review_lines(spark, awkward_dir, topic=topic)
    assert open_topic(spark, topic).read().count() == len(expected)


def test_message_ids_increase_across_batches(spark, tables, tmp_path):
    topic = str(tmp_path / "topic")
    for batch, line_ids in (("first", (-MAX_ID, 9, MAX_ID)), ("second", (4, 9))):
        tables.write(
            "review_lines",
            [(line_id, 1, json.dumps({"asin": batch})) for line_id in line_ids],
        )
        ingest.publish_review_lines(spark, tables.path, topic=topic)
    messages = collect_by_key(open_topic(spark, topic).read(), "message_id")
    assert [
        json.loads(messages[key]["payload"])["asin"] for key in sorted(messages)
    ] == ["first"] * 3 + ["second"] * 2


def test_kafka_records_get_stable_ids(spark):
    ts = datetime(2024, 7, 1, 12, tzinfo=UTC)
    records = [(0, 1, ts, "é".encode()), (1, 1, ts, None), (0, 2, ts, b"{}")]
    df = spark.createDataFrame(
        records, "partition int, offset bigint, timestamp timestamp, value binary"
    )
    messages = sorted(from_kafka_records(df).collect())
    assert len({message.message_id for message in messages}) == 3
    assert [message[1:] for message in messages] == [
        (ts.replace(tzinfo=None), text) for text in ("é", None, "{}")
    ]
    assert isinstance(
        open_topic(spark, "kafka://broker.invalid:9092/reviews"), KafkaTopic
    )
    with pytest.raises(ValueError, match="servers/name"):
        open_topic(spark, "kafka://broker.invalid:9092")


@pytest.mark.parametrize("highest_id", [20, MAX_ID])
def test_bulk_load_inserts_new_records_and_rejects_malformed_files(
    spark, tables, tmp_path, caplog, highest_id
):
    caplog.set_level(logging.INFO, "starsift")
    existing_rows = [
        {"review_id": key, "asin": "old", "predicted_sentiment": "neutral"}
        for key in (10, highest_id)
    ]
    tables.write("review_store", existing_rows)
    lines = [
        (1, 1, '{"_id": 10, "asin": "taken"}'),
        (2, 2, '{"_id": 21, "asin": "refused"}'),
        (3, 2, " "),
        (5, 3, '{"_id": 21, "asin": "second"}'),
        (4, 1, '{"_id": 21, "asin": "first", "predicted_sentiment": "positive"}'),
        (6, 3, '{"asin": "twin"}'),
        (7, 3, '{"asin": "twin"}'),
        (8, 3, '{"_id": "22", "asin": "text id"}'),
        (9, 3, '{"_id": 22.0, "asin": "decimal id"}'),
    ]
    tables.write("review_lines", lines)
    store = str(tmp_path / "store")

    loaded = collect_by_key(
        ingest.bulk_load_store(spark, tables.path, store=store), "review_id"
    )

    columns = ("origin", "origin_id", "given_id", "asin", "predicted_sentiment")
    assert sorted(tuple(row[name] for name in columns) for row in loaded.values()) == [
        ("file", 4, 21, "first", None),
        ("file", 6, None, "twin", None),
        ("file", 7, None, "twin", None),
        ("file", 8, None, "text id", None),
        ("file", 9, None, "decimal id", None),
        ("store", 10, 10, "old", "neutral"),
        ("store", highest_id, highest_id, "old", "neutral"),
    ]
    assert all(
        key is not None and row["given_id"] in (None, key)
        for key, row in loaded.items()
    )
    assert "Inserted 5 lines, skipped 2, refused 2" in caplog.text
    assert (
        collect_by_key(
            ingest.bulk_load_store(spark, tables.path, store=store), "review_id"
        )
        == loaded
    )
    assert reports.top_products(spark, tables.path, store=store, count=2).collect() == [
        (1, "old", 2),
        (2, "twin", 2),
    ]


@pytest.mark.parametrize("job", [ingest.bulk_load_store, ingest.publish_review_lines])
def test_empty_input_returns_no_rows(spark, tables, job):
    assert job(spark, tables.path).count() == 0


def test_prediction_log_reads_files_without_duplicating_entries(
    spark, awkward_dir, tmp_path
):
    texts = {
        f"{row['log_id']}.json": row["file_text"]
        for row in read_rows(awkward_dir, "log_files")
    }
    output = str(tmp_path / "log")

    initial_df = ingest.extend_prediction_log(
        spark, awkward_dir, source=str(tmp_path / "missing"), output=output
    )
    assert {row["origin"] for row in collect_rows(initial_df)} == {"message"}

    extended_df = ingest.extend_prediction_log(
        spark, awkward_dir, write_files(tmp_path / "old", texts), output
    )
    assert_same_rows(
        extended_df.drop("origin_id"),
        ingest.extend_prediction_log(spark, awkward_dir).drop("origin_id"),
    )


def test_logs_exceeding_parser_limits_are_strictly_validated(spark, tables):
    edge_cases = [
        '"x": ' + "9" * 1_001,
        f'"x": {"[" * 5_000}{"]" * 5_000}',
        f'"{"x" * 50_001}": 1',
    ]
    prefixes = [
        f'[{{"asin": "A"}}, {{{member}, "asin": "B", "polarity": 0.5}}'
        for member in edge_cases
    ]
    logs = [
        prefix + suffix
        for suffix in ("]", "", ",]", ", 1]", "] []")
        for prefix in prefixes
    ]
    tables.write("log_files", list(enumerate(logs)))

    log_df = ingest.extend_prediction_log(spark, tables.path).select(
        "origin_id", "entry_no", "asin", "polarity"
    )
    assert sorted(log_df.collect()) == [
        (log, *entry) for log in range(3) for entry in ((1, "A", None), (2, "B", 0.5))
    ]


def test_export_round_trip_preserves_scores(spark, tables, tmp_path):
    reviews = [
        {
            "review_id": 7,
            "review_text": 'two\n"lines"',
            "predicted_sentiment": "negative",
            "polarity": -0.5,
        },
        {
            "review_id": 9,
            "review_text": None,
            "predicted_sentiment": None,
            "polarity": None,
        },
    ]
    tables.write("review_store", reviews)
    ingest.export_store_json(spark, tables.path, output=f"{tmp_path}/export")
    tables.write("review_store", [])

    store = f"{tmp_path}/store"
    ingest.bulk_load_store(
        spark, tables.path, f"{tmp_path}/export/version=1", store, keep_scores=True
    )

    page_df = reports.offline_dashboard(spark, tables.path, store, page=1).orderBy(
        "slot"
    )
    assert page_df.select(
        "review_text", "predicted_sentiment", "polarity"
    ).collect() == [
        ('two\n"lines"', "negative", -0.5),
        (None, None, None),
    ]


def test_export_uses_source_field_names_and_replaces_previous_export(
    spark, tables, tmp_path
):
    output = tmp_path / "export"
    for review_id in (1, 2):
        tables.write(
            "review_store",
            [{"review_id": review_id, "review_text": 'a\n"b"', "unix_review_time": 0}],
        )
        exported_df = ingest.export_store_json(spark, tables.path, output=str(output))
    assert [row.export_id for row in exported_df.collect()] == ["2"]

    (document,) = [
        json.loads(path.read_text())
        for path in Path(output, "version=2").glob("*.json")
    ]
    assert (
        document.items()
        >= {
            "_id": "2",
            "reviewText": 'a\n"b"',
            "timestamp": "1970-01-01T00:00:00+00:00",
        }.items()
    )
