"""DuckDB reference queries for the reports with default parameters. Tests compare each report with its query."""

from starsift.plans.text_sql import LABEL

SENTIMENT_COUNTS = """count(*) AS total_reviews,
    count(*) FILTER (predicted_sentiment = 'positive') AS positive,
    count(*) FILTER (predicted_sentiment = 'negative') AS negative,
    count(*) FILTER (predicted_sentiment = 'neutral') AS neutral"""
RANK_BY_VOLUME = "row_number() OVER (ORDER BY count(*) DESC, asin NULLS FIRST)"

RANKED_PRODUCTS = f"""
leaders AS (
    SELECT ({RANK_BY_VOLUME})::INT AS place, asin, {SENTIMENT_COUNTS},
           avg(polarity) FILTER (NOT isnan(polarity)) AS mean_polarity
    FROM review_store GROUP BY asin QUALIFY place <= 3
),
leading_reviews AS (
    SELECT review_store.*, place
    FROM review_store JOIN leaders ON review_store.asin IS NOT DISTINCT FROM leaders.asin
)"""

PAGED = """
paged AS (
    SELECT *, (position + 9) // 10 AS page_no, ((position - 1) % 10 + 1)::INT AS slot,
           (stored + 9) // 10 AS total_pages,
           generate_series(greatest(page_no - 2, 1), least(page_no + 2, total_pages)) AS page_range
    FROM (
        SELECT *, row_number() OVER (ORDER BY review_id) AS position, count(*) OVER () AS stored
        FROM review_store
    )
)"""

ACTUAL_VS_PREDICTED = f"""
judged AS (
    SELECT lower({LABEL}) AS actual, lower(predicted_sentiment) AS predicted
    FROM review_store WHERE predicted_sentiment IS NOT NULL AND NOT isnan(overall)
)"""

OFFLINE_DASHBOARD = f"""
WITH {PAGED}
SELECT slot, review_id, reviewer_id, asin, review_text, predicted_sentiment, polarity,
       positive, negative, neutral, total_pages, page_range
FROM paged, (SELECT {SENTIMENT_COUNTS} FROM review_store) WHERE page_no = 4"""

LIVE_DASHBOARD = """
SELECT 'sentiment' AS section, place, name,
       (SELECT count(*) FROM review_store WHERE name = 'total' OR lower(predicted_sentiment) = name) AS reviews
FROM (VALUES (1, 'positive'), (2, 'negative'), (3, 'neutral'), (4, 'total')) AS lines(place, name)
UNION ALL
SELECT 'product', (row_number() OVER (ORDER BY count(*) DESC, min(review_id)))::INT AS place, asin, count(*)
FROM review_store WHERE asin <> '' GROUP BY asin QUALIFY place <= 10"""

STORE_OVERVIEW = """
SELECT 'sentiment' AS section, predicted_sentiment, NULL::BIGINT AS review_id, count(*) AS reviews,
       NULL::VARCHAR AS review_text
FROM review_store GROUP BY predicted_sentiment
UNION ALL SELECT 'total', NULL, NULL, count(*), NULL FROM review_store
UNION ALL (
    SELECT 'first', predicted_sentiment, review_id, 1, review_text FROM review_store ORDER BY review_id LIMIT 3
)"""

PAGINATE_STORE = (
    f"WITH {PAGED} SELECT review_id, page_no, slot, total_pages, page_range FROM paged"
)

SORT_REVIEWS = """
SELECT review_id,
       row_number() OVER (ORDER BY reviewer_id NULLS FIRST, review_id) AS by_reviewer,
       row_number() OVER (ORDER BY asin NULLS FIRST, review_id) AS by_product,
       row_number() OVER (ORDER BY review_text NULLS FIRST, review_id) AS by_text,
       row_number() OVER (ORDER BY predicted_sentiment NULLS FIRST, review_id) AS by_sentiment,
       row_number() OVER (ORDER BY polarity NULLS FIRST, review_id) AS by_polarity
FROM review_store"""

REVIEW_FEED = f"""
WITH {PAGED}
SELECT (1000006 - poll_no)::INT AS slot, poll_no, review_id, asin, reviewer_id, predicted_sentiment
FROM generate_series(999996, 1000005) AS polls(poll_no) JOIN paged ON position = (poll_no - 1) % stored + 1"""

REVIEW_DISPLAY_ROWS = """
SELECT review_id, coalesce(nullif(asin, ''), 'N/A') AS product,
       coalesce(nullif(reviewer_id, ''), 'N/A') AS reviewer,
       coalesce(left(nullif(review_text, ''), 100) || '...', 'N/A') AS preview,
       coalesce(nullif(predicted_sentiment, ''), 'neutral') AS sentiment,
       CASE WHEN polarity > 0 AND NOT isnan(polarity) THEN 'positive' WHEN polarity < 0 THEN 'negative'
            ELSE 'neutral' END AS polarity_band,
       CASE WHEN isfinite(polarity) THEN if(polarity < 0, '-', '') || printf('%.2f', round(abs(polarity), 2))
            ELSE 'N/A' END AS polarity_text
FROM review_store"""

RECENT_PRODUCT_SENTIMENT = f"""
SELECT asin, {SENTIMENT_COUNTS}, {RANK_BY_VOLUME} AS place
FROM review_store WHERE unix_review_time BETWEEN 1719792000 - 86400 AND 1719792000 GROUP BY asin"""

PRODUCT_SENTIMENT_SHIFT = """
SELECT asin, count(*) FILTER (NOT recent) AS earlier_reviews, count(*) FILTER (recent) AS recent_reviews,
       avg(negative) FILTER (NOT recent) AS earlier_negative_share,
       avg(negative) FILTER (recent) AS recent_negative_share,
       recent_negative_share - earlier_negative_share AS shift
FROM (
    SELECT asin, unix_review_time > 1719792000 - 90 * 86400 AS recent,
           if(predicted_sentiment = 'negative', 1, 0) AS negative
    FROM review_store WHERE unix_review_time > 1719792000 - 180 * 86400 AND unix_review_time <= 1719792000
)
GROUP BY asin"""

PRODUCT_SENTIMENT_HISTOGRAM = """
SELECT asin, sum(reviews)::BIGINT AS total_reviews,
       list({'sentiment': sentiment, 'reviews': reviews} ORDER BY sentiment NULLS FIRST) AS sentiments
FROM (SELECT asin, predicted_sentiment AS sentiment, count(*) AS reviews FROM review_store GROUP BY ALL)
GROUP BY asin"""

TOP_PRODUCTS = f"WITH {RANKED_PRODUCTS} SELECT place, asin, total_reviews FROM leaders"

TOP_PRODUCT_DETAILS = f"""
WITH {RANKED_PRODUCTS}
SELECT place, asin, total_reviews, positive, negative, neutral,
       round(1000 * positive / total_reviews) / 10 AS positive_pct,
       round(1000 * negative / total_reviews) / 10 AS negative_pct,
       round(1000 * neutral / total_reviews) / 10 AS neutral_pct
FROM leaders"""

TOP_PRODUCT_SCORECARD = f"""
WITH {RANKED_PRODUCTS}
SELECT place, asin, total_reviews, total_reviews / (SELECT count(*) FROM review_store) AS volume_share,
       (positive - negative) / total_reviews AS net_score, mean_polarity
FROM leaders"""

TOP_PRODUCT_REVIEWS = f"""
WITH {RANKED_PRODUCTS}
SELECT review_id, place AS product_place, asin, reviewer_id, review_text, predicted_sentiment, polarity
FROM leading_reviews"""

TOP_PRODUCT_TREND = f"""
WITH {RANKED_PRODUCTS}
SELECT asin, date_trunc('month', make_timestamp(unix_review_time * 1000000))::DATE AS month_start,
       {SENTIMENT_COUNTS}
FROM leading_reviews WHERE unix_review_time BETWEEN 0 AND 253402300799 GROUP BY asin, month_start"""

PREDICTION_METRICS = f"""
WITH {ACTUAL_VS_PREDICTED},
classes AS (
    SELECT count(*) AS support, count(*) FILTER (predicted = actual) AS hits,
           (SELECT count(*) FROM judged AS other WHERE other.predicted = judged.actual) AS guesses
    FROM judged GROUP BY actual
)
SELECT coalesce(sum(support), 0)::BIGINT AS reviews, sum(hits) / sum(support) AS accuracy,
       sum(support * hits / greatest(guesses, 1)) / sum(support) AS weighted_precision,
       sum(support * hits / support) / sum(support) AS weighted_recall,
       sum(support * 2 * hits / (support + guesses)) / sum(support) AS weighted_f1
FROM classes"""

PREDICTION_CONFUSION = f"""
WITH {ACTUAL_VS_PREDICTED}
SELECT actual, predicted, count(*) AS reviews,
       count(*) / sum(count(*)) OVER (PARTITION BY actual) AS share_of_actual,
       count(*) / sum(count(*)) OVER (PARTITION BY predicted) AS share_of_predicted
FROM judged GROUP BY actual, predicted"""
