"""Review scoring with a saved model, shared by batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, exp, greatest, lit, when
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from starsift.functions.arrays import argmax
from starsift.functions.labels import CLASSES, STORED_LABELS, UNSCORABLE, class_name
from starsift.functions.text import clean_text, combined_text
from starsift.operators import opinions
from starsift.operators.features import BIGRAMS
from starsift.operators.preparation import (
    PROCESSED_TEXT,
    TextMeasure,
    PreparedBatch,
    TextPreprocessor,
    word_polarity,
)
from starsift.operators.word_tables import WordTable

INTERCEPT_BUCKET = -1
WEIGHT_COLUMNS = tuple(f"w_{label}" for label in STORED_LABELS)


class ModelNotFoundError(FileNotFoundError):
    """Raised when no saved model exists at the expected location."""


@dataclass(frozen=True)
class ServingModel:
    """A linear classifier over hashed n-grams of ``length`` words, with an IDF and per-class weights for each bucket."""

    idf: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray
    length: int = BIGRAMS.length

    @classmethod
    def from_table(cls, table: DataFrame) -> ServingModel:
        """Load a model from one row per bucket, with the intercepts in bucket -1. Missing buckets get zero weight."""
        in_range = table.where(
            col("bucket").between(INTERCEPT_BUCKET, BIGRAMS.buckets - 1)
        )
        rows = in_range.limit(BIGRAMS.buckets + 2).toArrow()
        buckets = rows["bucket"].to_numpy()
        if not len(buckets):
            raise ModelNotFoundError("The saved model has no weights")
        if len(np.unique(buckets)) < len(buckets):
            raise ValueError("The saved model lists a bucket twice")
        dense = np.zeros((1 + len(WEIGHT_COLUMNS), BIGRAMS.buckets + 1))
        dense[:, buckets] = [rows[name].to_numpy() for name in ("idf", *WEIGHT_COLUMNS)]
        return cls(
            idf=dense[0, :-1],
            weights=dense[1:, :-1],
            intercepts=dense[1:, INTERCEPT_BUCKET],
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to the table format that :meth:`from_table` reads."""
        columns = {
            "bucket": np.arange(INTERCEPT_BUCKET, len(self.idf), dtype=np.int64),
            "idf": np.append(1.0, self.idf),
            **dict(
                zip(WEIGHT_COLUMNS, np.column_stack([self.intercepts, self.weights]))
            ),
        }
        return spark.createDataFrame(pa.table(columns))

    def features(self) -> TextMeasure:
        """Return a measure for each text's hash ``buckets``, ascending, and their ``tfidf`` using the saved IDF."""
        idf, ngram_length = self.idf, self.length

        def compute(batch: PreparedBatch) -> list[pa.Array]:
            terms = batch.lemmas.runs(ngram_length)
            buckets, counts = terms.tallies(terms.hashed(len(idf)))
            return [
                buckets,
                pa.ListArray.from_arrays(
                    buckets.offsets, idf[buckets.values] * counts.values.to_numpy()
                ),
            ]

        return TextMeasure(
            {"buckets": ArrayType(IntegerType()), "tfidf": ArrayType(DoubleType())},
            compute,
        )

    def margins(self) -> TextMeasure:
        """Return a measure for per-class ``margins``: the intercept plus the sum of IDF times weight over all terms."""
        term_weights = self.weights * self.idf
        intercepts = self.intercepts
        ngram_length = self.length

        def compute(batch: PreparedBatch) -> list[pa.Array]:
            terms = batch.lemmas.runs(ngram_length)
            buckets = terms.per_use(terms.hashed(term_weights.shape[1]))
            margins = (
                np.column_stack(
                    [terms.sums(weights[buckets]) for weights in term_weights]
                )
                + intercepts
            )
            return [
                pa.ListArray.from_arrays(
                    np.arange(terms.texts + 1) * len(intercepts), margins.ravel()
                )
            ]

        return TextMeasure({"margins": ArrayType(DoubleType())}, compute)


def class_probabilities(margins: Column) -> list[Column]:
    """Compute class probabilities as the softmax of :meth:`ServingModel.margins`."""
    # Subtracting the maximum margin keeps exp from overflowing on very long reviews.
    exp_margins = [
        exp(margins[index] - array_max(margins)) for index in range(len(STORED_LABELS))
    ]
    return [exp_margin / sum(exp_margins) for exp_margin in exp_margins]


def prediction_columns(margins: Column) -> list[Column]:
    """Return the predicted class as ``sentiment``, followed by ``p_positive``, ``p_neutral`` and ``p_negative``."""
    probabilities = [
        prob.alias(f"p_{label}")
        for label, prob in zip(STORED_LABELS, class_probabilities(margins))
    ]
    return [class_name(argmax(margins), CLASSES).alias("sentiment"), *probabilities]


def mask_empty_text_scores(
    text: Column, label: Column, probability: Column
) -> dict[str, Column]:
    """Keep predictions only for non-empty text. Empty text is labelled ``unknown``, and null text yields nulls."""
    return {
        "predicted_sentiment": when(text == "", UNSCORABLE).when(
            text.isNotNull(), label
        ),
        "probability": when(text != "", probability),
    }


@dataclass(frozen=True)
class Scorer:
    """A model and its lookup tables, loaded once and reused across DataFrames.

    ``preparer`` applies the same preprocessing as in training, where the text may have included the ``summary``.
    Polarity comes from the word senses in ``lexicon``, falls back to ``polarity_words``, and is omitted without either.
    """

    model: ServingModel
    preparer: TextPreprocessor
    polarity_words: WordTable | None = None
    reads_summary: bool = False
    lexicon: WordTable | None = None

    @property
    def text_columns(self) -> list[str]:
        """The input columns that a review's scores depend on."""
        return ["review_text", "summary"] if self.reads_summary else ["review_text"]

    @property
    def needs_joins(self) -> bool:
        """Whether a word table is too large to broadcast, so that a stream has to be scored batch by batch."""
        tables = (*self.preparer.tables, self.polarity_words, self.lexicon)
        return any(table and not table.broadcast for table in tables)

    def prepare(self, df: DataFrame, text_column: str = "review_text") -> DataFrame:
        """Add ``cleaned_text``, ``processed_text``, ``polarity``, ``buckets`` and ``tfidf``."""
        prepared = self.measure(
            df, PROCESSED_TEXT, self.model.features(), text_column=text_column
        )
        output_cols = [
            "cleaned_text",
            "processed_text",
            *self._polarity_column,
            "buckets",
            "tfidf",
        ]
        return prepared.select(*df.drop(*output_cols).columns, *output_cols)

    def score(
        self,
        df: DataFrame,
        text_column: str = "review_text",
        measures: Sequence[TextMeasure] = (),
    ) -> DataFrame:
        """Set ``predicted_sentiment``, its ``probability``, ``polarity`` and any ``measures``; all null for null text.

        A review with empty text is treated as empty regardless of its summary.
        """
        text = col(text_column)
        margins = col("margins")
        label = class_name(argmax(margins), STORED_LABELS)
        scores = mask_empty_text_scores(
            text, label, greatest(*class_probabilities(margins))
        )
        measure_cols = [
            *self._polarity_column,
            *(name for measure in measures for name in measure.columns),
        ]
        scores.update(
            {name: when(text.isNotNull(), col(name)) for name in measure_cols}
        )
        scored = self._measured(
            df,
            text,
            when(text != "", self._summary(df)),
            self.model.margins(),
            *measures,
        )
        return scored.withColumns(scores).select(*df.drop(*scores).columns, *scores)

    def measure(
        self, df: DataFrame, *measures: TextMeasure, text_column: str = "review_text"
    ) -> DataFrame:
        """Add ``cleaned_text``, ``polarity`` and the ``measures``, using the same preprocessing as in training."""
        return self._measured(df, col(text_column), self._summary(df), *measures)

    @property
    def _polarity_column(self) -> list[str]:
        return ["polarity"] if self.polarity_words or self.lexicon else []

    def _summary(self, df: DataFrame) -> Column:
        return col("summary") if "summary" in df.columns else lit(None).cast("string")

    def _measured(
        self, df: DataFrame, body: Column, summary: Column, *measures: TextMeasure
    ) -> DataFrame:
        if self.lexicon:
            df = opinions.with_opinions(
                opinions.with_senses(df, self.preparer, body, summary), self.lexicon
            )
        elif self.polarity_words:
            measures = (*measures, word_polarity(self.polarity_words))
        cleaned = clean_text(
            combined_text(body, summary) if self.reads_summary else body
        )
        return self.preparer.add(
            df.withColumn("cleaned_text", cleaned), col("cleaned_text"), *measures
        )
