"""DuckDB reference queries for the feature jobs. Tests compare each job's output with its query result."""

from starsift.plans.sampling_sql import CLASS_COUNTS_AND_INDEX
from starsift.plans.text_sql import POLARITIES, TRAINING_LEMMAS

# Turn a relation of tokens into one row per term occurrence, with the size of the term's hash space.
UNIGRAMS = "SELECT id, word AS term, 10000 AS buckets FROM {uses}"
BIGRAMS = """
    SELECT id, word || ' ' || lead(word) OVER (PARTITION BY id ORDER BY position) AS term, 5000 AS buckets
    FROM {uses} QUALIFY term IS NOT NULL"""
LEMMA_UNIGRAMS = UNIGRAMS.format(uses="lemma_uses")
LEMMA_BIGRAMS = BIGRAMS.format(uses="lemma_uses")

# Count the "terms" relation per bucket, using the 32-bit MurmurHash3 (x86, seed 42) of each term's UTF-8 bytes.
BUCKET_COUNTS = """
term_blocks AS (
    SELECT term, strlen(term) AS bytes, hex(encode(term)) || '00000000' AS digits,
           [('0x' || digits[8*i + 7:8*i + 8] || digits[8*i + 5:8*i + 6]
                  || digits[8*i + 3:8*i + 4] || digits[8*i + 1:8*i + 2])::UBIGINT::HUGEINT
            FOR i IN range(bytes // 4 + 1)]
               .list_transform(lambda k: k * 3432918353 % 4294967296)
               .list_transform(lambda k: ((k << 15) | (k >> 17)) * 461845907 % 4294967296) AS mixed
    FROM (SELECT DISTINCT term FROM terms)
),
term_hashes AS (
    SELECT term,
           list_reduce(
               [42::HUGEINT] || mixed[1:bytes // 4],
               lambda h, k: (((xor(h, k) << 13) | (xor(h, k) >> 19)) * 5 + 3864292196) % 4294967296
           ).xor(mixed[-1]).xor(bytes) AS h1,
           xor(h1, h1 >> 16) * 2246822507 % 4294967296 AS h2,
           xor(h2, h2 >> 13) * 3266489909 % 4294967296 AS h3,
           (xor(h3, h3 >> 16) + 2147483648) % 4294967296 - 2147483648 AS signed_hash
    FROM term_blocks
),
bucket_counts AS (
    SELECT id, buckets, ((signed_hash % buckets + buckets) % buckets)::INT AS bucket,
           count(*)::INT AS term_count
    FROM terms JOIN term_hashes USING (term)
    GROUP BY ALL
)"""

REVIEW_COUNT = "(SELECT count(*) FROM training_reviews)"
TFIDF_WEIGHTS = f"""{BUCKET_COUNTS},
weighted AS (
    SELECT *, term_count * ln(({REVIEW_COUNT} + 1) / (count(*) OVER (PARTITION BY buckets, bucket) + 1)) AS tfidf
    FROM bucket_counts
)"""

BIGRAM_TERMS = f"{TRAINING_LEMMAS}, terms AS ({LEMMA_BIGRAMS})"
ALL_TERMS = f"{TRAINING_LEMMAS}, terms AS ({LEMMA_UNIGRAMS} UNION ALL {LEMMA_BIGRAMS})"

HASHED_BIGRAM_COUNTS = f"""
WITH {BIGRAM_TERMS}, {BUCKET_COUNTS}
SELECT id AS row_id, bucket, term_count FROM bucket_counts"""

FIT_BIGRAM_IDF = f"""
WITH {BIGRAM_TERMS}, {BUCKET_COUNTS}
SELECT number::INT AS bucket, count(id) AS doc_freq, ln(({REVIEW_COUNT} + 1) / (count(id) + 1)) AS idf
FROM range(5000) AS every(number) LEFT JOIN bucket_counts ON bucket = number
GROUP BY number"""

BIGRAM_TFIDF = f"""
WITH {BIGRAM_TERMS}, {TFIDF_WEIGHTS}
SELECT row_id, bucket, class_index, tfidf
FROM weighted JOIN texts USING (id) JOIN ({CLASS_COUNTS_AND_INDEX}) USING (sentiment)"""

UNIGRAM_TFIDF = f"""
WITH {TRAINING_LEMMAS}, terms AS ({LEMMA_UNIGRAMS}), {TFIDF_WEIGHTS}
SELECT id AS row_id, bucket, term_count, tfidf FROM weighted"""

COMBINED_FEATURES = f"""
WITH {ALL_TERMS}, {TFIDF_WEIGHTS}, {POLARITIES},
entries AS (
    SELECT id, bucket + if(buckets = 5000, 10000, 0) AS feature, tfidf AS raw_value FROM weighted
    UNION ALL SELECT id, 15000, polarity FROM polarities
    UNION ALL SELECT id, 15001, review_len FROM worded
    UNION ALL SELECT id, 15002, word_count FROM worded
),
deviations AS (
    SELECT feature, count(*) AS n, total,
           sqrt(n * (var_pop(raw_value) + avg(raw_value) ^ 2 * (total - n) / total) / (total - 1)) AS deviation
    FROM entries, {REVIEW_COUNT} AS reviews(total) GROUP BY feature, total
)
SELECT id AS row_id, feature, raw_value,
       if(total > 1 AND deviation > 0, raw_value / deviation, 0) AS scaled_value
FROM entries JOIN deviations USING (feature)
WHERE raw_value <> 0"""

SELECT_FREQUENT_TERMS = f"""
WITH {ALL_TERMS}
SELECT term, (row_number() OVER (ORDER BY count(*) DESC, term) - 1)::INT AS term_index,
       count(*) AS occurrences, count(DISTINCT id) AS doc_freq
FROM terms GROUP BY term HAVING doc_freq >= 5 QUALIFY term_index < 5000"""

TOP_BIGRAMS_BY_CLASS = f"""
WITH {BIGRAM_TERMS},
weights AS (
    SELECT sentiment, term, count(*) AS occurrences, doc_freq,
           count(*) * ln(({REVIEW_COUNT} + 1) / (doc_freq + 1)) AS weight
    FROM terms JOIN texts USING (id)
    JOIN (SELECT term, count(DISTINCT id) AS doc_freq FROM terms GROUP BY term) USING (term)
    WHERE sentiment <> 'Unknown'
    GROUP BY sentiment, term, doc_freq
)
SELECT sentiment, (row_number() OVER (PARTITION BY sentiment ORDER BY weight DESC, term))::INT AS place,
       term AS bigram, occurrences, doc_freq, weight
FROM weights QUALIFY place <= 50"""
