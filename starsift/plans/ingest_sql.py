"""DuckDB reference queries for the ingestion jobs. Tests compare each job's output with its query result."""

from starsift.plans.scoring_sql import SCORES
from starsift.plans.text_sql import COMBINED_TEXT, LABEL, LEMMATIZED, TOKENIZED
from starsift.schema import REVIEW_COLUMNS, REVIEW_FIELDS, SCORE_FIELDS

REVIEW_COLUMNS_SQL = ", ".join(REVIEW_COLUMNS)

# Extract each field of the JSON object "doc" as a column, returning null on a JSON type mismatch.
JSON_TYPES = {
    "string": "'VARCHAR'",
    "bigint": "'BIGINT', 'UBIGINT'",
    "double": "'BIGINT', 'UBIGINT', 'DOUBLE'",
}
JSON_FIELD = {
    column: f"""CASE WHEN json_type(doc, '$.{name}') IN ({JSON_TYPES[sql_type]})
                     THEN try_cast(json_extract_string(doc, '$.{name}') AS {sql_type}) END AS {column}"""
    for column, name, sql_type in (*REVIEW_FIELDS, *SCORE_FIELDS)
}

# Return "raw" only if it is strictly valid JSON. DuckDB otherwise accepts trailing commas, NaN and Infinity.
STRICT_JSON = r"""
    CASE WHEN json_valid(raw)
          AND NOT regexp_matches(regexp_replace(raw, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
         THEN raw END"""

# Parse the "raw" column of the "inputs" relation.
DECODED = f"""
decoded AS (
    SELECT *, coalesce(json_type(doc) = 'OBJECT', false) AS is_good,
           {", ".join(JSON_FIELD[name] for name in REVIEW_COLUMNS)}
    FROM (SELECT *, {STRICT_JSON} AS doc FROM inputs)
)"""

DECODED_LINES = f"inputs AS (SELECT line_id, file_id, line_text AS raw FROM review_lines), {DECODED}"
DECODED_MESSAGES = f"""
inputs AS (SELECT DISTINCT message_id, received_at, payload AS raw FROM review_messages), {DECODED}"""
SCORED_MESSAGES = f"""{DECODED_MESSAGES},
texts AS (SELECT message_id AS id, review_text AS text FROM decoded WHERE is_good), {SCORES},
scored AS (SELECT * FROM decoded JOIN scores ON id = message_id)"""

CSV_REVIEWS = r"""
csv_fields AS (
    SELECT file_id, unnest(fields) AS field, generate_subscripts(fields, 1) AS position
    FROM (
        SELECT file_id, regexp_extract_all(file_text || chr(10), '("([^"]|"")*")?[^,\n]*[,\n]') AS fields
        FROM csv_files
    )
),
csv_values AS (
    SELECT file_id, position, regexp_replace(field, '(,|\r?\n)$', '') AS bare,
           if(starts_with(bare, '"'), replace(bare[2:-2], '""', '"'), bare) AS value,
           count(*) FILTER (ends_with(field, chr(10))) OVER (
               PARTITION BY file_id ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS record_no
    FROM csv_fields
),
csv_reviews AS (
    SELECT file_id, f[1] AS reviewer_id, f[2] AS asin, f[3] AS reviewer_name, f[4] AS helpful,
           f[5] AS review_text, try_cast(f[6] AS DOUBLE) AS overall, f[7] AS summary,
           CASE WHEN regexp_full_match(f[8], '[+-]?\d+') THEN try_cast(f[8] AS BIGINT) END AS unix_review_time,
           f[9] AS review_time
    FROM (
        SELECT file_id, list(nullif(value, '') ORDER BY position) AS f
        FROM csv_values WHERE record_no > 0
        GROUP BY file_id, record_no HAVING count(*) > 1 OR max(bare) <> ''
    )
)"""

READ_REVIEW_CSV = f"WITH {CSV_REVIEWS} SELECT * FROM csv_reviews"

CSV_TO_LABELLED_TABLE = f"""
WITH {CSV_REVIEWS},
texts AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id, {COMBINED_TEXT} AS text, {LABEL} AS sentiment FROM csv_reviews
), {TOKENIZED}, {LEMMATIZED}
SELECT file_id, reviewer_id, asin, sentiment, processed_text, lemmas FROM lemmatized"""

READ_REVIEW_LINES = f"WITH {DECODED_LINES} SELECT line_id, file_id, {REVIEW_COLUMNS_SQL} FROM decoded WHERE is_good"

VALIDATE_LINE_FILES = f"""
WITH {DECODED_LINES}
SELECT file_id, count(*) AS line_count, count(*) FILTER (NOT is_good) AS bad_lines,
       min(position) FILTER (NOT is_good) AS first_bad_line,
       count(*) FILTER (is_good AND coalesce(review_text, '') = '') AS lines_without_text,
       bool_and(is_good) AS loadable
FROM (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_id) AS position FROM decoded)
GROUP BY file_id"""

EXTEND_PREDICTION_LOG = f"""
WITH {SCORED_MESSAGES},
logs AS (
    SELECT log_id, json_extract(doc, '$[*]') AS entries
    FROM (SELECT log_id, {STRICT_JSON} AS doc FROM (SELECT log_id, file_text AS raw FROM log_files))
    WHERE json_type(doc) = 'ARRAY' AND list_bool_and([json_type(entry) = 'OBJECT' FOR entry IN entries])
)
SELECT 'log' AS origin, log_id AS origin_id, entry_no::INT AS entry_no,
       {JSON_FIELD["reviewer_id"]}, {JSON_FIELD["asin"]}, {JSON_FIELD["review_text"]},
       {JSON_FIELD["predicted_sentiment"]}, {JSON_FIELD["polarity"]}
FROM (SELECT log_id, unnest(entries) AS doc, generate_subscripts(entries, 1) AS entry_no FROM logs)
UNION ALL
SELECT 'message', message_id, 1, if(json_exists(doc, '$.reviewerID'), reviewer_id, 'N/A'),
       if(json_exists(doc, '$.asin'), asin, 'N/A'), review_text, predicted_sentiment, polarity
FROM scored WHERE review_text IS NOT NULL"""

EXPORT_STORE_JSON = f"""
SELECT review_id::VARCHAR AS export_id, {REVIEW_COLUMNS_SQL}, predicted_sentiment, polarity,
       CASE WHEN year(recorded_at) BETWEEN 1 AND 9999
            THEN replace(strftime(recorded_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
            WHEN recorded_at IS NULL AND unix_review_time BETWEEN -62135596800 AND 253402300799
            THEN strftime(make_timestamp(unix_review_time * 1000000), '%Y-%m-%dT%H:%M:%S+00:00')
       END AS iso_timestamp
FROM review_store"""
