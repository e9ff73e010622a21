"""Edge-case input tables. All texts are synthetic, and many are intentionally malformed."""

from __future__ import annotations

import json
from datetime import datetime
from itertools import cycle

from tests.support import InputTablesFixture

REFERENCE_TIME = 1_719_792_000
NAN = float("nan")

TEXTS = [
    None,
    "",
    " \t 　",
    "ok",
    "The cables: great cable, GREAT cable!",
    "It is not very good. Never bad, no plain",
    "not not good",
    "Nice [ad] <b>amp</b> www.x.io http:// WWW.Y.ORG/a b",
    "open [ bracket\n] and < angle\n> <<tag>>> [a[b]c]",
    "good\nsound\r\nbad\x1fsound\x85here",
    "MP3 café2 well-made x٣ ２ x² é1",
    "It’s “great” — … 👍 € ★",
    "— …",
    "I don't like it; it was better",
    "ÉTUDE ЗВУК Größe 音",
    "great cable " * 3_000,
    "great cable",
    "great cable",
]
RATINGS = [5.0, None, 3.9, NAN, 2.99, 0.0, 10.0, 4.0, 3.0, 1.0, 5.0]
PRODUCTS = [None, "A", "", None, "a", "A", " A"]
LABELS = [
    "positive",
    "Positive",
    None,
    "negative",
    "",
    "unknown",
    "neutral",
    None,
    "negative",
]
POLARITIES = [0.125, -0.0, None, -0.001, NAN, 0.0, 1.0, -0.375, 0.994, 0.25]
SUMMARIES = [None, "", "Fine", " bad"]
DATES = ["09 5, 2013", None, "", "junk", " 1  2,  2014 ,x", ",", "2013-09-05"]
TIMES = [
    REFERENCE_TIME,
    REFERENCE_TIME - 86_400,
    REFERENCE_TIME + 1,
    None,
    0,
    -1,
    REFERENCE_TIME * 1_000,
    REFERENCE_TIME - 90 * 86_400,
    REFERENCE_TIME - 180 * 86_400,
]
# The second value falls in New York's daylight saving time gap.
RECORDED_AT = [
    None,
    datetime(2024, 3, 10, 2, 30),
    None,
    datetime(2023, 1, 1, 0, 0, 1, 50_000),
    None,
]

BAD_JSON = [
    "",
    "   ",
    "null",
    "5",
    '"text"',
    "not json",
    '{"asin": "A"',
    "{'asin': 'A'}",
    '{"asin": "A",}',
    '[{"asin": "A"}]',
    '{"asin": "A"} trailing',
    '{"asin": "A"}{"asin": "B"}',
    '{"asin": "A"},{"asin": "B"}',
    '{"asin": "A"}]',
    '{"overall": NaN}',
    '{"overall": 01}',
    '{"extra": [1,], "asin": "A"}',
    '{"extra": "raw\ttab"}',
    '{"reviewText": "bad \\q escape"}',
    '{"reviewText": "unclosed \\q, "overall": 4}',
    '{"asin": "unclosed\t, "overall": 4}',
    '{}], "frame": [{}, {"asin": "A"}',
]
GOOD_JSON = [
    "{}",
    ' {"asin": "A", "reviewText": "not good", "overall": 1}\t',
    '{"asin": 5, "reviewerID": null, "reviewText": "great cable", "overall": "5.0", "unixReviewTime": 1.5}',
    '{"ASIN": "A", "reviewtext": "x", "style": {"asin": "inner"}, "helpful": [2, 3]}',
    '{"reviewText": 5, "overall": 4e0, "unixReviewTime": "7"}',
    '{"reviewText": "\\u00e9\\ud83d\\udc4d \\"q\\"\\n", "unixReviewTime": 9223372036854775808}',
    '{"reviewText": null, "summary": true, "_end": 1}',
    '{"reviewText": {"twice": 1, "twice": 2}, "asin": "A"}',
]
CSV_HEADER = "reviewerID,asin,reviewerName,helpful,reviewText,overall,summary,unixReviewTime,reviewTime"
CSV_RECORDS = [
    'r1,A,"Ann ""A"", B.","[1, 2]","two\nlines, one \\ backslash\\",5.0, padded ,1,"09 5, 2013"',
    "r2,B",
    "",
    'r3,"",,,,five,,yesterday,x,surplus,"more"',
    'r5,C,"a \x00 in quotes"',
    '#r4,C,,,a 12" cable 👍,3,,12.5,',
    "r2,B",
]


def _reviews() -> list[dict]:
    columns = {
        "review_text": TEXTS * 3,
        "overall": cycle(RATINGS),
        "asin": cycle(PRODUCTS),
        "summary": cycle(SUMMARIES),
        "review_time": cycle(DATES),
        "unix_review_time": cycle(TIMES),
        "reviewer_id": cycle(["r1", "", None, "r2", "R1"]),
        "helpful": cycle(["[0, 0]", "", None]),
    }
    return [dict(zip(columns, values)) for values in zip(*columns.values())]


def write_edge_cases(tables: InputTablesFixture) -> str:
    """Write the edge cases to every review table and return the directory path."""
    reviews = _reviews()
    ids = [(index * 37) % 101 - 20 for index in range(len(reviews))]
    tables.write(
        "training_reviews",
        [{"row_id": row_id, **review} for row_id, review in zip(ids, reviews)],
    )
    store_rows = zip(ids, reviews, cycle(LABELS), cycle(POLARITIES), cycle(RECORDED_AT))
    tables.write(
        "review_store",
        [
            {
                "review_id": review_id,
                **review,
                "predicted_sentiment": label,
                "polarity": polarity,
                "recorded_at": ts,
            }
            for review_id, review, label, polarity, ts in store_rows
        ],
    )
    updates = [
        (9, ids[0], "neutral", 0.5),
        (2, ids[0], "negative", -1.0),
        (3, 999, "positive", 1.0),
    ]
    tables.write("score_updates", [*updates, updates[0], (4, ids[2], "unknown", 0.0)])

    json_fields = {
        "review_text": "reviewText",
        "asin": "asin",
        "unix_review_time": "unixReviewTime",
    }
    documents = [
        json.dumps(
            {
                **{field: review[column] for column, field in json_fields.items()},
                "overall": index % 5 + 1,
            }
        )
        for index, review in enumerate(reviews)
    ]
    texts = [*documents, *GOOD_JSON, *BAD_JSON]
    tables.write(
        "review_lines",
        [(1_000 - 3 * index, index // 16, text) for index, text in enumerate(texts)],
    )
    messages = [
        (5 * index, datetime(2024, 7, 1 + index // 6, 1), text)
        for index, text in enumerate([*texts, None])
    ]
    tables.write("review_messages", [*messages, *messages[::4]])

    csv_files = [
        "\n".join([CSV_HEADER, *CSV_RECORDS]),
        "\r\n".join([CSV_HEADER, *CSV_RECORDS, ""]),
        CSV_HEADER,
        CSV_HEADER + "\n",
    ]
    tables.write("csv_files", enumerate(csv_files))
    entry = {
        "reviewerID": "N/A",
        "asin": None,
        "reviewText": "x",
        "predicted_sentiment": "neutral",
        "polarity": 1,
    }
    log = json.dumps([entry, entry, {"asin": 5, "polarity": "0.5"}], indent=2)
    malformed_logs = [
        log[:-9],
        "",
        log + "x",
        "[{}, 5]",
        "[{}, null]",
        "{}",
        '[{"asin": "unclosed \\q}]',
    ]
    tables.write("log_files", enumerate([log, "[]", *malformed_logs]))
    return tables.path
