"""Reference queries in DuckDB SQL for the text jobs. Tests compare each job's output with its query's result.

The fragments at the top are CTEs for a ``WITH`` clause. They read from a ``texts`` relation with
``id`` and ``text`` columns, and pass all its other columns through.
"""

LABEL = """CASE WHEN overall IS NULL OR isnan(overall) THEN 'Unknown' WHEN overall >= 4 THEN 'Positive'
                WHEN overall >= 3 THEN 'Neutral' ELSE 'Negative' END"""
COMBINED_TEXT = "coalesce(review_text, 'Missing') || coalesce(summary, '')"
SPACE = r"\p{Z}\t-\r\x1c-\x1f\x85"

REVIEW_BODIES = (
    "texts AS (SELECT *, row_id AS id, review_text AS text FROM training_reviews)"
)
TRAINING_TEXTS = f"""
texts AS (SELECT *, row_id AS id, {COMBINED_TEXT} AS text, {LABEL} AS sentiment FROM training_reviews)"""

TOKENIZED = rf"""
cleaned AS (
    SELECT *, CASE WHEN regexp_matches(text, '[^{SPACE}]') THEN
        lower(text)
            .regexp_replace('\[.*?\]', '', 'g')
            .regexp_replace('(https?://|www\.)[^{SPACE}]+', '', 'g')
            .regexp_replace('<.*?>+', '', 'g')
            .regexp_replace('[[:punct:]\n]', '', 'g')
            .regexp_replace('[\pL\pN]*\p{{Nd}}[\pL\pN]*', '', 'g')
        ELSE '' END AS cleaned_text
    FROM texts
),
stop_list AS (SELECT coalesce(list(word), []) AS listed FROM stop_words),
worded AS (
    SELECT cleaned.*,
           regexp_extract_all(cleaned_text, '[^{SPACE}]+') AS pieces,
           list_filter(pieces, lambda piece: NOT list_contains(listed, piece)) AS words,
           coalesce(array_to_string(words, ' '), '') AS processed_text,
           length(processed_text)::INT AS review_len,
           greatest(len(words), 1)::INT AS word_count
    FROM cleaned, stop_list
),
word_uses AS (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM worded)"""

LEMMA_OCCURRENCES = r"""
lemma_uses AS (
    SELECT id, position, coalesce(lemma, word) AS word
    FROM word_uses LEFT JOIN lemma_forms ON word = token
    WHERE regexp_matches(word_uses.word, '\PP')
)"""

LEMMATIZED = f"""{LEMMA_OCCURRENCES},
lemmatized AS (
    SELECT worded.*, string_split(processed_text, ' ') AS tokens, coalesce(found, []) AS lemmas
    FROM worded
    LEFT JOIN (SELECT id, list(word ORDER BY position) AS found FROM lemma_uses GROUP BY id) USING (id)
)"""

POLARITIES = """
signed_words AS (
    SELECT id, word, lag(word) OVER (PARTITION BY id ORDER BY position) IN ('not', 'no', 'never') AS negated
    FROM word_uses
),
polarities AS (
    SELECT id, count(score)::INT AS matches, coalesce(avg(if(negated, -score, score)), 0) AS polarity
    FROM texts LEFT JOIN signed_words USING (id) LEFT JOIN polarity_words ON word = token
    GROUP BY id
)"""

UNKNOWN_WORDS = """
unknown_words AS (
    SELECT DISTINCT id, word FROM word_uses ANTI JOIN dictionary_words USING (word) WHERE length(word) >= 2
)"""

TRAINING_WORDS = f"{TRAINING_TEXTS}, {TOKENIZED}"
TRAINING_LEMMAS = f"{TRAINING_WORDS}, {LEMMATIZED}"

LABEL_REVIEWS = (
    f"WITH {TRAINING_TEXTS} SELECT row_id, text AS combined_text, sentiment FROM texts"
)

CLEAN_REVIEW_TEXT = (
    f"WITH {REVIEW_BODIES}, {TOKENIZED} SELECT row_id, cleaned_text FROM cleaned"
)

REMOVE_STOP_WORDS = f"""
WITH {REVIEW_BODIES}, {TOKENIZED}
SELECT row_id, processed_text, (len(pieces) - len(words))::INT AS removed FROM worded"""

LEMMATIZE_REVIEWS = f"""
WITH {TRAINING_LEMMAS}
SELECT row_id, tokens, lemmas, len(tokens)::INT AS words_count, len(lemmas)::INT AS lemmatized_count
FROM lemmatized"""

REVIEW_BIGRAMS = f"""
WITH {TRAINING_LEMMAS}
SELECT row_id, [lemmas[i] || ' ' || lemmas[i + 1] FOR i IN range(1, len(lemmas))] AS bigrams
FROM lemmatized"""

REVIEW_POLARITY = f"""
WITH {TRAINING_WORDS}, {POLARITIES}
SELECT id AS row_id, matches, polarity FROM polarities"""

REVIEW_TEXT_STATS = (
    f"WITH {TRAINING_WORDS} SELECT row_id, review_len, word_count FROM worded"
)

REVIEW_DATE_PARTS = """
SELECT row_id,
       string_split(string_split(review_time, ',')[1], ' ')[1] AS date_month,
       string_split(string_split(review_time, ',')[1], ' ')[2] AS date_day,
       trim(string_split(review_time, ',')[2], ' ') AS date_year
FROM training_reviews"""

MISSPELLED_WORDS = f"""
WITH {TRAINING_WORDS}, {UNKNOWN_WORDS}
SELECT row_id, coalesce(found, []) AS misspelled, len(misspelled)::INT AS misspelled_count
FROM texts LEFT JOIN (SELECT id, list(word ORDER BY word) AS found FROM unknown_words GROUP BY id) USING (id)"""

MISSPELLING_TOTALS = f"""
WITH {TRAINING_WORDS}, {UNKNOWN_WORDS}
SELECT word, count(*) AS reviews, (sum(count(*)) OVER ())::BIGINT AS all_misspellings,
       row_number() OVER (ORDER BY count(*) DESC, word) AS place
FROM unknown_words GROUP BY word"""

LEMMA_COVERAGE = f"""
WITH {TRAINING_LEMMAS}
SELECT count(*) AS total_rows, count(lemmas) AS non_null_rows,
       count(*) FILTER (len(lemmas) > 0) AS non_empty_rows
FROM lemmatized"""

EMPTY_LEMMA_REVIEWS = f"""
WITH {TRAINING_LEMMAS}
SELECT row_id, reviewer_id, review_text, summary, tokens FROM lemmatized WHERE len(lemmas) = 0"""

COMPLETE_REVIEWS_BY_CLASS = f"""
WITH {TRAINING_WORDS}
SELECT row_id, sentiment, reviewer_id, asin, processed_text
FROM worded
WHERE sentiment <> 'Unknown'
  AND reviewer_id IS NOT NULL AND asin IS NOT NULL AND helpful IS NOT NULL AND review_time IS NOT NULL"""

CLASS_TEXT_PROFILE = f"""
WITH {TRAINING_WORDS}, {POLARITIES}
SELECT trim(string_split(review_time, ',')[2], ' ') AS date_year, sentiment, count(*) AS reviews,
       avg(review_len) AS mean_review_len, avg(word_count) AS mean_word_count, avg(polarity) AS mean_polarity
FROM worded JOIN polarities USING (id)
GROUP BY date_year, sentiment"""
