"""Scores documents for toxicity after reversing the obfuscation used to evade word filters.

A few words can make a long text toxic, so averaging over all words would dilute the signal. The classifier instead
looks for terms (words and word prefixes) that are far more frequent in labelled toxic documents than in clean ones.
It is a noisy-OR model: each feature, a term reaching an occurrence threshold, has an independent probability of
making a text toxic.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    log,
    xxhash64,
)

from starsift.llm.deobfuscation import Deobfuscator, train_character_model
from starsift.llm.segments import shingle_set
from starsift.llm.staging import staged, text_or_empty
from starsift.llm.workers import once_per_worker
from starsift.session import pickle_module_by_value, rebalance_scan
from starsift.sources.folders import Folder

pickle_module_by_value(__name__)

MAX_EXAMPLES = 30_000
MAX_TERMS = 2_000
PREFIX_LENGTHS = range(3, 9)
# Threshold for selecting a term. If 10% of texts are toxic, three toxic examples are enough to reach it.
MIN_LOG_LIKELIHOOD_RATIO = 6.0
# A term that occasionally appears in clean texts can still be predictive at higher occurrence counts.
OCCURRENCE_THRESHOLDS = (1, 2, 3, 5)
# Clean pseudocount added to every feature. Downweights rare features when common ones explain the label.
PRIOR_CLEAN_EXAMPLES = 0.5
EM_ITERATIONS = 20
NEAR_DUPLICATE_WORDS = 5

_KEEP_LETTERS = bytes(
    value if value >= 0x80 or chr(value).isalpha() else ord(" ") for value in range(256)
)
_TERM_COUNT_SCHEMA = pa.schema(
    {"term": pa.string(), "examples": pa.int64(), "toxic": pa.int64()}
)
_PREDICTION_TYPE = pa.struct({"score": pa.float64(), "term": pa.string()})


def _pad_words(text: str) -> str:
    """Delimit each word with spaces on both sides. All terms start with a space; whole words also end with one."""
    return f" {text} ".encode().translate(_KEEP_LETTERS).decode()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_counts, toxic_counts = Counter(), Counter()
        for text, label in zip(batch["text"], batch["label"].to_pylist()):
            words = {f" {word} " for word in _pad_words(text.as_py()).split()}
            terms = words.union(
                *(
                    [word[: prefix_length + 1] for word in words]
                    for prefix_length in PREFIX_LENGTHS
                )
            )
            doc_counts.update(terms)
            toxic_counts.update(terms if label else ())
        yield pa.record_batch(
            [
                [*doc_counts],
                [*doc_counts.values()],
                [toxic_counts[term] for term in doc_counts],
            ],
            _TERM_COUNT_SCHEMA,
        )


def _build_feature_extractor(terms: Sequence[str]) -> Callable[[str], list[int]]:
    """Build a function that returns a text's feature ids, numbered by term and then by ``OCCURRENCE_THRESHOLDS``."""
    automaton = ahocorasick.Automaton()
    for index, term in enumerate(terms):
        automaton.add_word(term, index * len(OCCURRENCE_THRESHOLDS))
    automaton.make_automaton()

    def extract_features(text: str) -> list[int]:
        term_counts = (
            Counter(base_id for _, base_id in automaton.iter(_pad_words(text)))
            if terms
            else {}
        )
        return [
            base_id + level
            for base_id, count in term_counts.items()
            for level in range(bisect_right(OCCURRENCE_THRESHOLDS, count))
        ]

    return extract_features


def _deobfuscate_text(spark: SparkSession, costs: np.ndarray) -> Column:
    get_deobfuscator = once_per_worker(spark, lambda: Deobfuscator(costs))

    @arrow_udf("string")
    def deobfuscate(texts: pa.Array) -> pa.Array:
        return pa.array(
            [get_deobfuscator().restore(text.as_py()) for text in texts], pa.string()
        )

    return deobfuscate(text_or_empty())


def _build_training_examples(
    documents: DataFrame, labels: DataFrame, costs: np.ndarray, max_examples: int
) -> DataFrame:
    """Return deobfuscated texts with a ``label``, dropping near-duplicates so their rare words do not look toxic."""

    @arrow_udf("long")
    def compute_minhash(texts: pa.Array) -> pa.Array:
        shingle_sets = (
            shingle_set(text.as_py(), NEAR_DUPLICATE_WORDS) for text in texts
        )
        return pa.array(
            [shingles.min(initial=np.iinfo(np.int64).max) for shingles in shingle_sets],
            pa.int64(),
        )

    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).cast("int").alias("label")
    ).dropna()
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "label").limit(
        max_examples
    )
    examples = documents.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    hashed_examples = examples.select(
        "label", "text", compute_minhash(col("text").cast("binary")).alias("family")
    )
    deduplicated = hashed_examples.groupBy("family", "label").agg(
        F.min("text").alias("text")
    )
    return deduplicated.select(
        "label", _deobfuscate_text(documents.sparkSession, costs).alias("text")
    )


def _select_toxic_terms(
    examples: DataFrame, base_rate: float, max_terms: int
) -> list[str]:
    """Return the terms most strongly associated with toxic examples, ranked by log-likelihood ratio."""
    partial_counts = examples.mapInArrow(
        _count_terms, "term string, examples long, toxic long"
    )
    totals = partial_counts.groupBy("term").agg(
        F.sum("examples").alias("examples"), F.sum("toxic").alias("toxic")
    )
    num_toxic = col("toxic")
    num_clean = col("examples") - col("toxic")
    toxic_rate = col("toxic") / col("examples")
    llr = num_toxic * log(toxic_rate / base_rate) + coalesce(
        num_clean * log((1 - toxic_rate) / (1 - base_rate)), lit(0)
    )
    candidates = totals.where(
        (llr >= MIN_LOG_LIKELIHOOD_RATIO)
        & (toxic_rate > min(2 * base_rate, (1 + base_rate) / 2))
    )
    return [
        row["term"] for row in candidates.orderBy(llr.desc(), "term").take(max_terms)
    ]


def _fit_noisy_or(
    examples: DataFrame, terms: list[str], num_examples: int
) -> tuple[np.ndarray, float]:
    """Estimate the per-feature and background probabilities of toxicity by expectation maximization.

    Clean examples contribute only aggregate counts, so per-example features are collected for toxic examples only.
    """
    get_extractor = once_per_worker(
        examples.sparkSession, lambda: _build_feature_extractor(terms)
    )

    @arrow_udf("array<int>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [get_extractor()(text.as_py()) for text in texts], pa.list_(pa.int32())
        )

    toxic_examples = (
        examples.where(col("label") == 1)
        .select(extract_features("text"))
        .toArrow()[0]
        .combine_chunks()
    )
    clean_counts = (
        examples.where(col("label") == 0)
        .select(explode(extract_features("text")).alias("cue"))
        .groupBy("cue")
        .count()
    )
    feature_ids = toxic_examples.flatten().to_numpy()
    example_indices = toxic_examples.value_parent_indices().to_numpy()
    toxic_counts = np.bincount(
        feature_ids, minlength=len(terms) * len(OCCURRENCE_THRESHOLDS)
    )
    total_counts = toxic_counts + PRIOR_CLEAN_EXAMPLES
    for feature_id, count in clean_counts.collect():
        total_counts[feature_id] += count

    feature_probs = toxic_counts / total_counts
    background_prob = len(toxic_examples) / num_examples / 10
    for _ in range(EM_ITERATIONS):
        scores = 1 - (1 - background_prob) * np.exp(
            np.bincount(
                example_indices,
                np.log1p(-feature_probs)[feature_ids],
                len(toxic_examples),
            )
        )
        feature_probs = (
            feature_probs
            * np.bincount(feature_ids, 1 / scores[example_indices], len(feature_probs))
            / total_counts
        )
        background_prob = (background_prob * np.sum(1 / scores) + 1) / (
            num_examples + 2
        )
    # Round off the floating-point noise caused by nondeterministic row order.
    return feature_probs.round(9), round(float(background_prob), 9)


@dataclass(frozen=True)
class ToxicityModel:
    """A character model for deobfuscation, the ``terms`` to match, and their feature probabilities (``chances``)."""

    costs: np.ndarray
    terms: list[str]
    chances: np.ndarray
    background: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        max_terms: int = MAX_TERMS,
    ) -> ToxicityModel:
        """Fit the character model on all ``documents`` and the classifier on those with a ``toxic`` label.

        The classifier uses at most ``max_examples`` rows of ``labels``, sampled by ``doc_id`` hash, and at most
        ``max_terms`` terms. Null ids and labels are ignored. Unless both classes are present, every text's score
        is the smoothed fraction of toxic examples.
        """
        costs = train_character_model(documents)
        with Folder.temporary(documents.sparkSession, "toxicity") as folder:
            examples = rebalance_scan(
                staged(
                    _build_training_examples(documents, labels, costs, max_examples),
                    folder,
                )
            )
            num_examples, num_toxic = examples.agg(
                F.count("*"), count_if(col("label") == 1)
            ).first()
            terms = (
                _select_toxic_terms(examples, num_toxic / num_examples, max_terms)
                if 0 < num_toxic < num_examples
                else []
            )
            if not terms:
                return cls(costs, [], np.zeros(0), (num_toxic + 1) / (num_examples + 2))
            return cls(costs, terms, *_fit_noisy_or(examples, terms, num_examples))

    def restore(self, documents: DataFrame) -> DataFrame:
        """Add a ``restored`` column with the deobfuscated text used for scoring."""
        return documents.withColumn(
            "restored", _deobfuscate_text(documents.sparkSession, self.costs)
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a toxicity ``score`` from 0 to 1 for each full text, and the ``term`` that contributed most.

        Only ``text`` is read. Null or empty texts, like any with no matching term, get the background score and a
        null ``term``. All rows, including duplicates, and all other columns are preserved. Existing ``score`` and
        ``term`` columns are overwritten.
        """
        costs = self.costs
        terms = self.terms
        feature_probs = self.chances
        background_prob = self.background
        get_preprocessors = once_per_worker(
            documents.sparkSession,
            lambda: (Deobfuscator(costs).restore, _build_feature_extractor(terms)),
        )

        def predict(text: str) -> tuple[float, str | None]:
            deobfuscate, extract_features = get_preprocessors()
            feature_ids = extract_features(deobfuscate(text))
            if not feature_ids:
                return background_prob, None
            term = terms[
                max(
                    feature_ids,
                    key=lambda feature_id: (feature_probs[feature_id], feature_id),
                )
                // len(OCCURRENCE_THRESHOLDS)
            ]
            return (
                1 - (1 - background_prob) * math.prod(1 - feature_probs[feature_ids]),
                term.strip(),
            )

        @arrow_udf("score double, term string")
        def predict_batch(texts: pa.Array) -> pa.Array:
            return pa.array([predict(text.as_py()) for text in texts], _PREDICTION_TYPE)

        prediction = predict_batch(text_or_empty())
        return documents.withColumns(
            {name: prediction[name] for name in _PREDICTION_TYPE.names}
        )
