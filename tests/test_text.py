"""Tests for text cleaning, tokenization and word table lookups."""

from __future__ import annotations

import random
import string
import time
import unicodedata
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml import PipelineModel
from pyspark.sql.functions import array, col

from starsift.functions.dates import date_parts
from starsift.functions.display import polarity_text
from starsift.functions.labels import STORED_LABELS, class_name, training_label
from starsift.functions.text import clean_text
from starsift.operators.features import BIGRAMS, UNIGRAMS, TermSpace, explode_vectors
from starsift.operators.preparation import (
    LEMMAS,
    TextPreprocessor,
    lemma_ngrams,
    word_polarity,
)
from starsift.operators.vocabulary import term_frequencies
from starsift.operators.word_batches import WordBatch
from starsift.operators.word_tables import WordTable
from starsift.sources.tables import Tables
from tests.support import apply_column_function

TEXT_FRAGMENTS = [
    *"aZé ßЖ_-.'’[]<>\n\r\t\x1c\x85\xa0 　​7٣²½́👍",
    "www.",
    "http://",
    "HTTPS://",
    "ab",
]


def _remove_delimited_spans(
    line: str, open_delim: str, close_delim: str, strip_repeated_close: bool
) -> str:
    result = ""
    while open_delim in line and close_delim in line.partition(open_delim)[2]:
        before, _, rest = line.partition(open_delim)
        result = result + before
        line = rest.partition(close_delim)[2].lstrip(
            close_delim if strip_repeated_close else ""
        )
    return result + line


def _strip_url(piece: str) -> str:
    starts = [piece[:-1].find(prefix) for prefix in ("http://", "https://", "www.")]
    return piece[: min((start for start in starts if start >= 0), default=None)]


def _runs(text: str, key_func) -> list[str]:
    return ["".join(run) for _, run in groupby(text, key_func)]


def _clean_without_regex(text: str) -> str:
    """Apply the cleaning rules without regular expressions, as a reference for ``clean_text``."""
    cleaned = ""
    for line in text.lower().split("\n") if text.strip() else []:
        without_urls = "".join(
            map(
                _strip_url,
                _runs(_remove_delimited_spans(line, "[", "]", False), str.isspace),
            )
        )
        cleaned += "".join(
            char
            for char in _remove_delimited_spans(without_urls, "<", ">", True)
            if char not in string.punctuation
        )
    runs = _runs(cleaned, lambda char: unicodedata.category(char)[0] in "LN")
    return "".join(run for run in runs if not any(map(str.isdecimal, run)))


def test_cleaning_examples(spark):
    expected = {
        None: "",
        " \xa0\t": "",
        "Nice [ad] <b>amp</b> www.x.io": "nice  amp ",
        "good\nsound": "goodsound",
        "MP3 café2 well-made": "  wellmade",
        "It’s": "it’s",
    }
    assert apply_column_function(spark, clean_text, list(expected)) == list(
        expected.values()
    )


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(st.randoms(use_true_random=True))
def test_cleaning_and_tokenization_match_reference_implementation(spark, rng):
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))) for _ in range(400)
    ]
    expected = [_clean_without_regex(text) for text in texts]
    assert apply_column_function(spark, clean_text, texts) == expected
    assert WordBatch.of(pa.array(expected)).lists().to_pylist() == [
        text.split() for text in expected
    ]


def test_tokenization_splits_on_the_same_whitespace_as_str_split():
    texts = [f"a{chr(code_point)}b" for code_point in range(0x3100)]
    assert WordBatch.of(pa.array(texts)).lists().to_pylist() == [
        text.split() for text in texts
    ]


def test_long_unclosed_markup_is_cleaned_quickly_without_truncation(spark):
    texts = [f"{filler * 400_000} 7 end" for filler in "[<a"]
    start_time = time.monotonic()
    assert apply_column_function(spark, clean_text, texts) == [
        "  end",
        "  end",
        "a" * 400_000 + "  end",
    ]
    assert time.monotonic() - start_time < 30


def test_training_label_uses_truncated_rating(spark):
    ratings = [5.0, 3.9, 2.0, None, float("nan")]
    assert apply_column_function(spark, training_label, ratings) == [
        "Positive",
        "Neutral",
        "Negative",
        "Unknown",
        "Unknown",
    ]


def test_invalid_class_index_maps_to_unknown(spark):
    labels = apply_column_function(
        spark,
        lambda index: class_name(index, STORED_LABELS),
        [0.0, 2.0, 3.0, -1.0, None],
    )
    assert labels == ["positive", "negative", "unknown", "unknown", "unknown"]


def test_dates_are_split_without_validation(spark):
    parts = apply_column_function(
        spark,
        lambda text: array(*date_parts(text).values()),
        ["09 5, 2013", "junk", None],
    )
    assert parts == [["09", "5", "2013"], ["junk", None, None], [None, None, None]]


def test_polarity_is_formatted_with_two_decimals(spark):
    formatted = apply_column_function(
        spark, polarity_text, [0.125, -0.001, -0.0, None, float("inf")]
    )
    assert formatted == ["0.13", "-0.00", "0.00", "N/A", "N/A"]


def test_bigram_hash_buckets_are_compatible_with_saved_models(spark):
    lemmas_df = spark.createDataFrame(
        [(["great", "cable"],), (["not", "good"],), (["alone"],)],
        "lemmas array<string>",
    )
    counts_df = TextPreprocessor().add(lemmas_df, col("lemmas"), BIGRAMS.term_counts())
    entries_df = explode_vectors(counts_df, [], "bucket", uses=BIGRAMS.counts)
    assert sorted(entries_df.collect()) == [(133, 1.0), (4426, 1.0)]


@pytest.mark.parametrize(
    "space",
    [UNIGRAMS, BIGRAMS, TermSpace("trigram", 3, 7)],
    ids=lambda space: space.name,
)
def test_term_counts_match_mllib(spark, setting, space):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = random.Random(1)
    words = [
        "".join(rng.choices("abéЖ語👍", k=length)) for length in (*range(12), 3_000)
    ]
    texts = [(rng.choices(words, k=rng.randrange(9)),) for _ in range(200)]
    df = spark.createDataFrame(
        [*[([],)] * 40, *texts], "lemmas array<string>"
    ).coalesce(2)

    actual_df = TextPreprocessor().add(df, col("lemmas"), space.term_counts())
    expected_df = PipelineModel(space.hashing()).transform(df)

    assert (
        actual_df.select(space.counts).collect()
        == expected_df.select(space.counts).collect()
    )


def test_ngrams_do_not_span_rows_and_are_counted_by_string_value(spark):
    df = spark.createDataFrame(
        [(["a", "b", "a b"],), (["c"],), (None,)], "words array<string>"
    ).coalesce(1)
    rows = (
        TextPreprocessor()
        .add(df, col("words"), lemma_ngrams(2, "pairs"), term_frequencies(1, 2))
        .collect()
    )

    assert [row.pairs for row in rows] == [["a b", "b a b"], [], []]
    assert [dict(zip(row.terms, row.uses)) for row in rows] == [
        {"a": 1, "b": 1, "a b": 2, "b a b": 1},
        {"c": 1},
        {},
    ]


@pytest.mark.parametrize("max_words", [100, 2, 0], ids=["broadcast", "mixed", "joined"])
def test_broadcast_and_join_lookups_return_same_results(spark, max_words):
    def make_word_table(rows: list[tuple], *columns: str) -> WordTable:
        return WordTable(
            spark.createDataFrame(rows, columns).coalesce(1),
            *columns,
            max_words=max_words,
        )

    stop_words = make_word_table([("the",), ("the",)], "word")
    lemma_forms = make_word_table(
        [("was", "be"), ("cables", "cable"), ("be", "the")], "token", "lemma"
    )
    scores = make_word_table(
        [("good", 0.5), ("plain", 0.0), ("bad", -1.0)], "token", "score"
    )
    texts = [
        "the cables was not",
        "good … plain",
        "",
        "not the good",
        None,
        "was " * 500,
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string").coalesce(
        1
    )

    preprocessed_df = TextPreprocessor(stop_words, lemma_forms).add(
        df, col("text"), LEMMAS, word_polarity(scores)
    )

    assert [row[2:] for row in sorted(preprocessed_df.collect())] == [
        (["cable", "be", "not"], 0, 0.0),
        (["good", "plain"], 2, 0.25),
        ([], 0, 0.0),
        (["not", "good"], 1, -0.5),
        ([], 0, 0.0),
        (["be"] * 500, 0, 0.0),
    ]


def test_duplicate_words_do_not_count_toward_broadcast_limit(spark):
    word_table = WordTable(
        spark.createDataFrame([("the",)] * 9, "word string"), "word", max_words=1
    )
    assert word_table.broadcast.value[0].to_pylist() == ["the"]


def test_stream_rejects_word_table_too_large_to_broadcast(spark, tables):
    source_tables = Tables(spark, tables.path)
    oversized_table = WordTable(source_tables.read("stop_words"), "word", max_words=1)
    with pytest.raises(ValueError, match="too large to broadcast"):
        TextPreprocessor(oversized_table).add(
            source_tables.stream("review_messages"), col("payload"), LEMMAS
        )
