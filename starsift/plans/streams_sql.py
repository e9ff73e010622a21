"""Batch reference queries in DuckDB SQL for each streaming job's result after it has processed its backlog."""

from starsift.plans.ingest_sql import (
    DECODED_LINES,
    DECODED_MESSAGES,
    REVIEW_COLUMNS_SQL,
    SCORED_MESSAGES,
)
from starsift.plans.reports_sql import RANK_BY_VOLUME, SENTIMENT_COUNTS
from starsift.plans.scoring_sql import LATEST_UPDATES, SCORES
from starsift.plans.text_sql import LABEL

CONSUME_SCORE_STORE = f"""
WITH {SCORED_MESSAGES}
SELECT message_id, {REVIEW_COLUMNS_SQL}, predicted_sentiment, polarity FROM scored"""

STREAM_QUARANTINE = f"""
WITH {DECODED_MESSAGES}
SELECT message_id,
       CASE WHEN NOT is_good THEN 'bad_json' WHEN review_text IS NULL THEN 'no_text' ELSE 'empty_text'
       END AS reason,
       raw AS payload
FROM decoded WHERE coalesce(review_text, '') = ''"""

LINES_TO_DASHBOARD = f"""
WITH {DECODED_LINES},
texts AS (SELECT line_id AS id, review_text AS text, asin FROM decoded WHERE is_good), {SCORES}
SELECT asin, {SENTIMENT_COUNTS}, avg(polarity) AS mean_polarity, {RANK_BY_VOLUME} AS place
FROM texts JOIN scores USING (id) GROUP BY asin"""

STREAM_SENTIMENT_TOTALS = (
    f"WITH {SCORED_MESSAGES} SELECT {SENTIMENT_COUNTS} FROM scored"
)

STREAM_TOP_PRODUCTS = f"""
WITH {DECODED_MESSAGES}
SELECT (row_number() OVER (ORDER BY count(*) DESC, min(message_id)))::INT AS place, asin,
       count(*) AS reviews, min(message_id) AS first_message_id
FROM decoded WHERE asin <> '' GROUP BY asin QUALIFY place <= 10"""

STREAM_LATEST_REVIEWS = f"""
WITH {SCORED_MESSAGES}
SELECT (row_number() OVER (ORDER BY message_id DESC))::INT AS slot, message_id, asin, reviewer_id,
       review_text, unix_review_time, predicted_sentiment
FROM scored QUALIFY slot <= 10"""

STREAM_PRODUCT_WINDOWS = f"""
WITH {SCORED_MESSAGES}
SELECT asin, (unix_review_time // 21600 - back) * 21600 AS window_start, {SENTIMENT_COUNTS}
FROM (SELECT *, unnest(range(4)) AS back FROM scored WHERE unix_review_time BETWEEN 0 AND 253402300799)
GROUP BY asin, window_start"""

# A replayed table is processed as a single backlog, so no review is treated as late.
STREAM_DAILY_WITH_LATENESS = f"""
WITH {SCORED_MESSAGES}
SELECT asin, make_timestamp(unix_review_time * 1000000)::DATE AS review_date, {SENTIMENT_COUNTS}
FROM scored WHERE unix_review_time BETWEEN 0 AND epoch(received_at) GROUP BY asin, review_date"""

STREAM_MODEL_ACCURACY = f"""
WITH {SCORED_MESSAGES},
judged AS (
    SELECT received_at::DATE AS received_date, lower({LABEL}) AS actual, predicted_sentiment
    FROM scored WHERE overall IS NOT NULL AND review_text IS NOT NULL
),
classes AS (
    SELECT received_date, actual, count(*) AS support, count(*) FILTER (predicted_sentiment = actual) AS hits
    FROM judged GROUP BY ALL
),
guessed AS (SELECT received_date, predicted_sentiment AS actual, count(*) AS guesses FROM judged GROUP BY ALL)
SELECT received_date, sum(support)::BIGINT AS reviews, sum(hits)::BIGINT AS correct,
       correct / reviews AS accuracy,
       sum(support * 2 * hits / (support + coalesce(guesses, 0))) / reviews AS weighted_f1
FROM classes LEFT JOIN guessed USING (received_date, actual) GROUP BY received_date"""

STREAM_SCORE_UPDATES = f"""
WITH {LATEST_UPDATES}
SELECT review_id, coalesce(new_sentiment, predicted_sentiment) AS predicted_sentiment,
       coalesce(new_polarity, polarity) AS polarity, update_id, coalesce(updates, 0) AS updates_seen
FROM review_store LEFT JOIN latest USING (review_id)"""
