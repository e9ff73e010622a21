"""Text preprocessing shared by training and scoring: tokenization, lemmatization, polarity and length statistics.

A job selects the :class:`TextMeasure` objects it needs, and a :class:`TextPreprocessor` computes them all in
one pass. Word lists can dominate the cost of preprocessing, so they are only built when a measure requires them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_if,
    greatest,
    lit,
    regexp_extract_all,
    size,
    split,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from starsift.functions.arrays import evaluated_once
from starsift.functions.labels import CLASSES, training_label
from starsift.functions.text import WHITE_SPACE, combined_text
from starsift.operators.word_batches import WordBatch
from starsift.operators.word_classes import WORD_CLASSES, Tagger
from starsift.operators.word_tables import WordTable, with_word_columns
from starsift.session import pickle_module_by_value

pickle_module_by_value(__name__)

NEGATORS = ("not", "no", "never")

# Fields that a review retains after preprocessing, in addition to its text and rating.
REQUIRED_FIELDS = ("reviewer_id", "asin", "helpful", "review_time")

WORD_LIST = ArrayType(StringType())


class PreparedBatch(NamedTuple):
    """A batch of texts at each stage: all ``tokens``, the ``words`` after stop word removal, and their ``lemmas``.

    When a tagger is used, ``classes`` holds each lemma's part-of-speech index.
    """

    tokens: WordBatch
    words: WordBatch
    lemmas: WordBatch
    classes: np.ndarray | None = None


class TextMeasure(NamedTuple):
    """Output ``columns`` that ``compute`` derives from a :class:`PreparedBatch` and an optional lookup ``table``."""

    columns: Mapping[str, DataType]
    compute: Callable[..., Sequence[pa.Array | np.ndarray]]
    table: WordTable | None = None


def _remove_punctuation(words: WordBatch) -> WordBatch:
    """Drop words that consist only of Unicode punctuation. Symbols and emoji are kept."""
    return words.where(pc.match_substring_regex(words.distinct, r"\P{P}"))


@dataclass(frozen=True)
class TextPreprocessor:
    """Removes stop words, then punctuation, and lemmatizes by ``lemma_forms`` lookup or a context-aware ``tagger``.

    A step is skipped if its table is not provided.
    """

    stop_words: WordTable | None = None
    lemma_forms: WordTable | None = None
    tagger: Tagger | None = None

    @property
    def tables(self) -> list[WordTable | None]:
        """The lookup tables for stop word removal and lemmatization, in that order."""
        return [self.stop_words, self.tagger.words if self.tagger else self.lemma_forms]

    def add(self, df: DataFrame, text: Column, *measures: TextMeasure) -> DataFrame:
        """Add the output columns of ``measures`` for ``text``, which is either cleaned text or an array of tokens."""
        tables = [*self.tables, *(measure.table for measure in measures)]
        tag = self.tagger and self.tagger.reader()
        has_table = [table is not None for table in tables]
        compute_fns = [measure.compute for measure in measures]

        def process_batch(tokens: WordBatch, *lookups: pa.Array) -> list[pa.Array]:
            lookup_iter = iter(lookups)
            is_stop, base_forms, *measure_lookups = (
                next(lookup_iter) if present else None for present in has_table
            )
            lemmas = words = (
                tokens if is_stop is None else tokens.where(is_stop.is_null())
            )
            classes = None
            if tag:
                classes, lemmas = tag(_remove_punctuation(words), base_forms)
            elif base_forms is not None:
                lemmas = _remove_punctuation(words).respelled(
                    pc.coalesce(base_forms, words.distinct)
                )
            batch = PreparedBatch(tokens, words, lemmas, classes)
            columns = []
            for compute, values in zip(compute_fns, measure_lookups):
                columns += compute(batch) if values is None else compute(batch, values)
            return columns

        schema = StructType(
            [
                StructField(*column)
                for measure in measures
                for column in measure.columns.items()
            ]
        )
        return with_word_columns(
            df, text, [table for table in tables if table], process_batch, schema
        )


def _processed_text(text: PreparedBatch) -> list[pa.Array]:
    return [pc.binary_join(text.words.lists(), " ")]


def _tagged_words(text: PreparedBatch) -> list[pa.Array]:
    return [
        _remove_punctuation(text.words).lists(),
        text.lemmas.lists(pa.array(WORD_CLASSES).take(text.classes)),
    ]


def _text_stats(text: PreparedBatch) -> list[np.ndarray]:
    word_count = np.maximum(text.words.sums(), 1)
    char_count = text.words.sums(
        text.words.per_use(pc.utf8_length(text.words.distinct))
    )
    return [char_count.astype(np.int64) + word_count - 1, word_count]


# The remaining words joined by single spaces, and the number of stop words removed.
PROCESSED_TEXT = TextMeasure({"processed_text": StringType()}, _processed_text)
STOP_WORD_COUNT = TextMeasure(
    {"removed": IntegerType()}, lambda text: [text.tokens.sums() - text.words.sums()]
)

# The length and the word count of the processed text. An empty text counts as one word.
TEXT_STATS = TextMeasure(
    {"review_len": IntegerType(), "word_count": IntegerType()}, _text_stats
)

LEMMAS = TextMeasure({"lemmas": WORD_LIST}, lambda text: [text.lemmas.lists()])
LEMMA_COUNT = TextMeasure(
    {"lemma_count": IntegerType()}, lambda text: [text.lemmas.sums()]
)

# The tagger's input words and their part-of-speech tags.
TAGGED_WORDS = TextMeasure(
    {"tokens": WORD_LIST, "word_classes": WORD_LIST}, _tagged_words
)


def filter_stop_words(df: DataFrame, text: Column, stop_words: WordTable) -> DataFrame:
    """Remove stop words and add the :data:`PROCESSED_TEXT`, :data:`STOP_WORD_COUNT` and :data:`TEXT_STATS` columns.

    Avoids a Python UDF when the stop word table is broadcast.
    """
    if stop_words.broadcast is None:
        return TextPreprocessor(stop_words).add(
            df, text, PROCESSED_TEXT, STOP_WORD_COUNT, TEXT_STATS
        )
    stop_word_list = stop_words.broadcast.value[0].to_pylist()
    tokenized = df.withColumn(
        "_tokens", regexp_extract_all(text, lit(f"[^{WHITE_SPACE}]+"), 0)
    )
    remover = StopWordsRemover(
        inputCol="_tokens",
        outputCol="_words",
        stopWords=stop_word_list,
        caseSensitive=True,
    )
    processed_text = array_join("_words", " ")
    output_cols = {
        "processed_text": processed_text,
        "removed": size("_tokens") - size("_words"),
        "review_len": F.length(processed_text),
        "word_count": greatest(size("_words"), lit(1)),
    }
    return (
        remover.transform(tokenized).withColumns(output_cols).drop("_tokens", "_words")
    )


def lemma_ngrams(length: int, output_col: str) -> TextMeasure:
    """Return a measure for space-joined n-grams of ``length`` lemmas. Shorter texts yield no n-grams."""
    if length < 1:
        raise ValueError(f"A term has at least one lemma, not {length}")
    return TextMeasure(
        {output_col: WORD_LIST}, lambda text: [text.lemmas.runs(length).lists()]
    )


def word_polarity(polarity_words: WordTable) -> TextMeasure:
    """Return a measure for the number of ``matches`` in ``polarity_words`` and their mean score as ``polarity``.

    A score's sign is flipped directly after a negator. The polarity is 0 if there are no matches.
    """

    def compute(text: PreparedBatch, scores: pa.Array) -> list[np.ndarray]:
        words = text.words
        is_negated = words.beside(
            pc.is_in(words.distinct, pa.array(NEGATORS)), -1, False
        )
        signed_scores = words.per_use(scores.fill_null(0.0)) * np.where(
            is_negated, -1.0, 1.0
        )
        matches = words.where(scores.is_valid()).sums()
        return [matches, words.sums(signed_scores) / np.maximum(matches, 1)]

    return TextMeasure(
        {"matches": IntegerType(), "polarity": DoubleType()}, compute, polarity_words
    )


def with_labels(reviews: DataFrame, separator: str = "") -> DataFrame:
    """Add ``sentiment`` from the star rating, and ``combined_text`` from body and summary."""
    text = combined_text(col("review_text"), col("summary"), separator)
    return reviews.withColumns(
        {"combined_text": text, "sentiment": training_label(col("overall"))}
    )


def with_tokens(df: DataFrame) -> DataFrame:
    """Add ``tokens`` by splitting ``processed_text`` on spaces. Empty text yields one empty token."""
    return df.withColumn("tokens", split("processed_text", " "))


def lemma_coverage(df: DataFrame) -> DataFrame:
    """Return one row counting all reviews, those with a non-null ``lemma_count``, and those with any lemmas."""
    return df.agg(
        count("*").alias("total_rows"),
        count("lemma_count").alias("non_null_rows"),
        count_if(col("lemma_count") > 0).alias("non_empty_rows"),
    )


def without_lemmas(df: DataFrame) -> DataFrame:
    """Return the rows whose ``lemma_count`` is 0."""
    return df.withColumn("lemma_count", evaluated_once(col("lemma_count"))).where(
        col("lemma_count") == 0
    )


def filter_complete_reviews(labelled: DataFrame) -> DataFrame:
    """Keep rated reviews with no nulls in the required fields."""
    return labelled.where(col("sentiment").isin(*CLASSES)).dropna(
        subset=REQUIRED_FIELDS
    )


def split_complete_reviews_by_class(labelled: DataFrame) -> dict[str, DataFrame]:
    """Return one DataFrame of complete reviews per sentiment class."""
    complete_reviews = filter_complete_reviews(labelled)
    return {
        label: complete_reviews.where(col("sentiment") == label) for label in CLASSES
    }
