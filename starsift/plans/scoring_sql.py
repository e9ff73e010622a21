"""DuckDB reference queries for the scoring jobs. Tests compare each job's output with its query result."""

from starsift.plans.features_sql import BUCKET_COUNTS, LEMMA_BIGRAMS, BIGRAMS
from starsift.plans.text_sql import (
    REVIEW_BODIES,
    LABEL,
    LEMMA_OCCURRENCES,
    POLARITIES,
    TOKENIZED,
)

# Apply the serving model to the "terms" relation for each row of "texts".
PROBABILITIES = f"""{BUCKET_COUNTS},
margins AS (
    SELECT id, [coalesce(sum(amount * w_positive), 0), coalesce(sum(amount * w_neutral), 0),
                coalesce(sum(amount * w_negative), 0)] AS margin
    FROM (
        SELECT *, if(bucket = -1, 1, term_count * idf) AS amount
        FROM (SELECT id, bucket, term_count FROM bucket_counts UNION ALL SELECT id, -1, 1 FROM texts)
        LEFT JOIN serving_model USING (bucket)
    )
    GROUP BY id
),
probabilities AS (
    SELECT id, list_position(margin, list_max(margin)) - 1 AS prediction,
           [exp(one - list_max(margin)) FOR one IN margin] AS odds, [one / list_sum(odds) FOR one IN odds] AS p
    FROM margins
)"""

WORD_BIGRAMS = (
    f"{TOKENIZED}, {POLARITIES}, terms AS ({BIGRAMS.format(uses='word_uses')})"
)

# Compute scores for each row of "texts".
SCORES = f"""{WORD_BIGRAMS}, {PROBABILITIES},
scores AS (
    SELECT id,
           CASE WHEN text = '' THEN 'unknown'
                WHEN text <> '' THEN ['positive', 'neutral', 'negative'][prediction + 1]
           END AS predicted_sentiment,
           CASE WHEN text <> '' THEN list_max(p) END AS probability,
           CASE WHEN text IS NOT NULL THEN polarities.polarity END AS polarity
    FROM texts JOIN probabilities USING (id) JOIN polarities USING (id)
)"""

STORED_TEXTS = (
    "texts AS (SELECT review_id AS id, review_text AS text FROM review_store)"
)

LATEST_UPDATES = """
latest AS (
    SELECT review_id, arg_max(predicted_sentiment, update_id) AS new_sentiment,
           arg_max(polarity, update_id) AS new_polarity, max(update_id) AS update_id,
           count(DISTINCT update_id) AS updates
    FROM score_updates GROUP BY review_id
)"""

SCORE_REVIEWS = f"""
WITH {REVIEW_BODIES}, {SCORES}
SELECT id AS row_id, predicted_sentiment, probability, polarity FROM scores"""

PREPARE_SERVING_FEATURES = f"""
WITH {STORED_TEXTS}, {WORD_BIGRAMS}, {BUCKET_COUNTS},
vectors AS (
    SELECT id, list(bucket::INT ORDER BY bucket) AS hit,
           list(term_count * coalesce(idf, 0) ORDER BY bucket) AS weights
    FROM bucket_counts LEFT JOIN serving_model USING (bucket) GROUP BY id
)
SELECT id AS review_id, cleaned_text, processed_text, polarity,
       coalesce(hit, []) AS buckets, coalesce(weights, []) AS tfidf
FROM worded JOIN polarities USING (id) LEFT JOIN vectors USING (id)"""

CHECK_SAVED_MODEL = rf"""
WITH {REVIEW_BODIES},
word_uses AS (
    SELECT id, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS position
    FROM (SELECT id, regexp_extract_all(lower(text), '[^ \t-\r]+') AS tokens FROM texts)
),
{LEMMA_OCCURRENCES}, terms AS ({LEMMA_BIGRAMS}), {PROBABILITIES}
SELECT row_id, nullif(lower({LABEL}), 'unknown') AS expected_label, prediction,
       ['Positive', 'Neutral', 'Negative'][prediction + 1] AS sentiment,
       p[1] AS p_positive, p[2] AS p_neutral, p[3] AS p_negative
FROM texts JOIN probabilities USING (id)"""

APPLY_SCORE_UPDATES = f"""
WITH {LATEST_UPDATES}
SELECT review_id, asin, review_text, coalesce(new_sentiment, predicted_sentiment) AS predicted_sentiment,
       coalesce(new_polarity, polarity) AS polarity, update_id
FROM review_store LEFT JOIN latest USING (review_id)"""

BACKFILL_UNSCORED_REVIEWS = f"""
WITH texts AS (
    SELECT review_id AS id, review_text AS text FROM review_store
    WHERE predicted_sentiment IS NULL AND review_text IS NOT NULL
), {SCORES}
SELECT review_id, coalesce(scores.predicted_sentiment, stored.predicted_sentiment) AS predicted_sentiment,
       coalesce(scores.polarity, stored.polarity) AS polarity, id IS NOT NULL AS backfilled
FROM review_store AS stored LEFT JOIN scores ON id = review_id"""

RESCORE_STORE_CHANGES = f"""
WITH {STORED_TEXTS}, {SCORES}
SELECT lower(stored.predicted_sentiment) AS old_sentiment, scores.predicted_sentiment AS new_sentiment,
       count(*) AS reviews, avg(scores.polarity) AS mean_new_polarity
FROM review_store AS stored JOIN scores ON id = review_id
GROUP BY ALL"""
