"""DuckDB reference query for class counts. Randomized jobs have no query; tests check their properties instead."""

from starsift.plans.text_sql import LABEL

CLASS_COUNTS_AND_INDEX = f"""
SELECT sentiment, count(*) AS reviews,
       (row_number() OVER (ORDER BY count(*) DESC, sentiment) - 1)::INT AS class_index
FROM (SELECT {LABEL} AS sentiment FROM training_reviews)
GROUP BY sentiment"""
