"""Hashed TF-IDF vectors of unigrams and bigrams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import (
    ElementwiseProduct,
    HashingTF,
    NGram,
    StandardScaler,
    VectorAssembler,
)
from pyspark.ml.linalg import DenseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, arrays_zip, col, count, explode, inline

from starsift.functions.arrays import vector_indices, vector_values
from starsift.operators.preparation import TextMeasure, PreparedBatch

# Sentinel bucket used to count all reviews. No term hashes to it.
ALL_REVIEWS_BUCKET = -1


@dataclass(frozen=True)
class DocumentFrequencies:
    """The document frequency of each hash bucket and the total number of ``reviews``."""

    per_bucket: np.ndarray
    reviews: int

    @property
    def idf(self) -> np.ndarray:
        """The smoothed inverse document frequency of each bucket."""
        return np.log((self.reviews + 1) / (self.per_bucket + 1))


@dataclass(frozen=True)
class TermSpace:
    """N-grams of ``length`` words, hashed into ``buckets`` buckets with MurmurHash3."""

    name: str
    length: int
    buckets: int

    @property
    def counts(self) -> str:
        """The name of the term count vector column."""
        return f"{self.name}_counts"

    @property
    def tfidf(self) -> str:
        """The name of the TF-IDF vector column."""
        return f"{self.name}_tfidf"

    def term_counts(self) -> TextMeasure:
        """Return a measure that computes each text's term counts as a sparse MLlib vector."""
        ngram_size = self.length
        num_buckets = self.buckets

        def count_terms(batch: PreparedBatch) -> list[pa.Array]:
            terms = batch.lemmas.runs(ngram_size)
            vector_types = np.zeros(terms.texts, np.int8)
            vector_sizes = np.full(terms.texts, num_buckets)
            fields = [
                vector_types,
                vector_sizes,
                *terms.tallies(terms.hashed(num_buckets)),
            ]
            return [pa.StructArray.from_arrays(fields, VectorUDT.sqlType().names)]

        return TextMeasure({self.counts: VectorUDT()}, count_terms)

    def hashing(self) -> list[Transformer]:
        """Return MLlib stages that hash ``lemmas`` to the same counts, so saved models work without this package."""
        terms_col = "lemmas" if self.length == 1 else f"{self.name}s"
        hashing_tf = HashingTF(
            inputCol=terms_col, outputCol=self.counts, numFeatures=self.buckets
        )
        if self.length == 1:
            return [hashing_tf]
        return [
            NGram(n=self.length, inputCol="lemmas", outputCol=terms_col),
            hashing_tf,
        ]

    def document_frequencies(
        self, counts_df: DataFrame, weight_col: str | None = None
    ) -> DocumentFrequencies:
        """Count reviews per bucket in one pass, weighted by ``weight_col``. Each task shuffles one row per bucket."""
        bucket_ids = array_append(vector_indices(col(self.counts)), ALL_REVIEWS_BUCKET)
        exploded_df = counts_df.withColumn("bucket", explode(bucket_ids))
        totals = (
            exploded_df.groupBy("bucket")
            .agg(F.sum(weight_col) if weight_col else count("*"))
            .toArrow()
        )
        doc_counts = np.zeros(self.buckets + 1, dtype=np.int64)
        doc_counts[totals[0].to_numpy()] = totals[1].to_numpy()
        return DocumentFrequencies(
            doc_counts[: self.buckets], int(doc_counts[ALL_REVIEWS_BUCKET])
        )

    def weighting(self, idf: np.ndarray) -> Transformer:
        """Return the stage that converts term counts to TF-IDF, without normalization."""
        return ElementwiseProduct(
            scalingVec=DenseVector(idf), inputCol=self.counts, outputCol=self.tfidf
        )


UNIGRAMS = TermSpace("unigram", length=1, buckets=10_000)
BIGRAMS = TermSpace("bigram", length=2, buckets=5_000)


@dataclass(frozen=True)
class FeatureSet:
    """Classifier input features: the TF-IDF vectors of the given term spaces, followed by numeric columns."""

    spaces: tuple[TermSpace, ...]
    numbers: tuple[str, ...] = ()

    @property
    def inputs(self) -> list[str]:
        """The input columns to retain between passes; the text is no longer needed once they are computed."""
        return [*(space.counts for space in self.spaces), *self.numbers]

    @property
    def vector(self) -> str:
        """The name of the final feature vector column."""
        return self.spaces[0].tfidf if len(self.inputs) == 1 else "features"

    def hashing(self) -> list[Transformer]:
        """Return the stages that convert ``lemmas`` to term counts for every term space."""
        return [stage for space in self.spaces for stage in space.hashing()]

    def fit(self, counts_df: DataFrame, weight_col: str | None = None) -> PipelineModel:
        """Fit the stages that transform :attr:`inputs` into :attr:`vector`, weighting rows by ``weight_col``."""
        stages = [
            space.weighting(space.document_frequencies(counts_df, weight_col).idf)
            for space in self.spaces
        ]
        if len(self.inputs) > 1:
            input_cols = [*(space.tfidf for space in self.spaces), *self.numbers]
            stages.append(VectorAssembler(inputCols=input_cols, outputCol=self.vector))
        return PipelineModel(stages)

    def vectorize(self, counts_df: DataFrame) -> DataFrame:
        """Fit IDF weights on ``counts_df`` and add :attr:`vector`. The input is read more than once."""
        return self.fit(counts_df).transform(counts_df)


UNIGRAM_FEATURES = FeatureSet((UNIGRAMS,))
BIGRAM_FEATURES = FeatureSet((BIGRAMS,))
COMBINED_FEATURES = FeatureSet(
    (UNIGRAMS, BIGRAMS), ("polarity", "review_len", "word_count")
)


def with_scaled_features(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Divide each feature by its sample standard deviation. Skip mean centering so vectors stay sparse."""
    if df.isEmpty():
        return df.withColumn(output_col, col(input_col))
    return (
        StandardScaler(inputCol=input_col, outputCol=output_col, withMean=False)
        .fit(df)
        .transform(df)
    )


def explode_vectors(
    df: DataFrame, keep_cols: list[Column | str], index_col: str, **vector_cols: str
) -> DataFrame:
    """Explode vectors with identical indices into one row per stored entry; keywords name the value columns."""
    indices = vector_indices(col(next(iter(vector_cols.values())))).alias(index_col)
    values = [
        vector_values(col(vector_col)).alias(name)
        for name, vector_col in vector_cols.items()
    ]
    return df.select(*keep_cols, inline(arrays_zip(indices, *values)))
