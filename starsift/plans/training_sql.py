"""Reference query in DuckDB SQL for Naive Bayes, the only closed-form model. Tests compare the job against it."""

from starsift.plans.features_sql import BIGRAM_TERMS, TFIDF_WEIGHTS

FIT_NAIVE_BAYES_WEIGHTS = f"""
WITH {BIGRAM_TERMS}, {TFIDF_WEIGHTS},
classes AS (SELECT sentiment, count(*) AS n FROM texts WHERE sentiment <> 'Unknown' GROUP BY sentiment),
sums AS (
    SELECT sentiment, bucket, coalesce(total, 0) AS total
    FROM (SELECT sentiment, unnest(range(5000))::INT AS bucket FROM classes)
    LEFT JOIN (SELECT sentiment, bucket, sum(tfidf) AS total FROM weighted JOIN texts USING (id) GROUP BY ALL)
    USING (sentiment, bucket)
)
SELECT sentiment, -1 AS bucket, ln((n + 1) / (sum(n) OVER () + count(*) OVER ())) AS log_probability
FROM classes
UNION ALL
SELECT sentiment, bucket, ln((total + 1) / (sum(total) OVER (PARTITION BY sentiment) + 5000)) FROM sums"""
