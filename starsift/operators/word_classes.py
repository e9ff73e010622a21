"""A part-of-speech (POS) tagger and lemmatizer trained on annotated reviews.

Training estimates each word's POS class frequencies and the odds of each class preceding or following it. Tagging
multiplies the three, as in naive Bayes, and the lemma depends on the predicted class: ``saw`` becomes ``see``
as a verb and stays ``saw`` as a noun. Out-of-vocabulary words fall back to suffix rules.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    greatest,
    inline,
    left,
    lit,
    map_from_entries,
    max_by,
    right,
    sequence,
    size,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    zip_with,
)

from starsift.functions.arrays import array_literal, array_sum
from starsift.operators.word_batches import WordBatch
from starsift.operators.word_tables import WordTable
from starsift.session import materialize, pickle_module_by_value

pickle_module_by_value(__name__)

OPEN_CLASSES = ("NOUN", "VERB", "ADJ", "ADV")
WORD_CLASSES = (*OPEN_CLASSES, "PROPN", "AUX", "NUM", "FUNC")
# Classes below this share of a word's occurrences are treated as annotation errors.
MIN_WORD_CLASS_SHARE = 0.02
# Pseudocount that smooths a word's neighbouring-class distribution towards the class priors.
SMOOTHING_WEIGHT = 3.0
MAX_SUFFIX_LENGTH = 5
MIN_WORDS_PER_SUFFIX = 3
MAX_SUFFIXES = 20_000

# Takes a word batch and the tagger's entry for each distinct word. Returns each token's class and the lemmas.
TagFunction = Callable[[WordBatch, pa.Array], tuple[np.ndarray, WordBatch]]


def _counts(annotated: DataFrame) -> DataFrame:
    """Count annotations by ``word``, ``role``, ``word_class`` and ``lemma``.

    The role says whose class is counted: the word's (``own``), the next word's (``after``) or the previous
    word's (``ahead``).
    """
    tokens = col("words.token")
    previous = concat(array(lit(None)), tokens)
    following = F.slice(tokens, 2, size(tokens))
    contexts = annotated.select(
        inline(arrays_zip("words", previous.alias("before"), following.alias("next")))
    )
    contexts = contexts.select("words.*", "before", "next")

    def build_record(word_col: str, role: str) -> Column:
        lemma = col("lemma") if role == "own" else lit("")
        return struct(
            col(word_col).alias("word"),
            lit(role).alias("role"),
            "word_class",
            lemma.alias("lemma"),
        )

    records = array(
        build_record("token", "own"),
        build_record("before", "after"),
        build_record("next", "ahead"),
    )
    observations = (
        contexts.where(col("word_class").isin(*WORD_CLASSES))
        .select(inline(records))
        .dropna()
    )
    return observations.groupBy(*observations.columns).count()


def _build_word_entries(counts: DataFrame) -> DataFrame:
    """Build each word's lookup entry.

    Per class, an entry holds the count (``own``), the lemma (``bases``) and the smoothed odds of that class
    following (``after``) or preceding (``ahead``) the word.
    """
    totals = dict(
        counts.where(col("role") == "own").groupBy("word_class").sum("count").collect()
    )
    priors = array_literal(
        [totals.get(name, 1) / max(sum(totals.values()), 1) for name in WORD_CLASSES],
        "double",
    )
    stats = struct(
        F.sum("count").alias("uses"),
        max_by("lemma", struct("count", "lemma")).alias("lemma"),
    )
    stats_df = counts.groupBy("word", concat("role", "word_class").alias("cell")).agg(
        stats.alias("facts")
    )
    words = stats_df.groupBy("word").agg(
        map_from_entries(collect_list(struct("cell", "facts"))).alias("cells")
    )

    def get_stats(role: str) -> Column:
        keys = array_literal([role + name for name in WORD_CLASSES], "string")
        return transform(keys, lambda key: try_element_at("cells", key))

    def get_counts(role: str) -> Column:
        return transform(
            get_stats(role), lambda class_stats: coalesce(class_stats["uses"], lit(0.0))
        )

    def get_odds(role: str) -> Column:
        total = array_sum(get_counts(role)) + SMOOTHING_WEIGHT
        return zip_with(
            get_counts(role),
            priors,
            lambda count, prior: (count / prior + SMOOTHING_WEIGHT) / total,
        )

    min_count = array_sum(get_counts("own")) * MIN_WORD_CLASS_SHARE
    freqs = transform(
        get_counts("own"), lambda count: when(count >= min_count, count).otherwise(0.0)
    )
    fields = {
        "own": freqs,
        "after": get_odds("after"),
        "ahead": get_odds("ahead"),
        "bases": get_stats("own")["lemma"],
    }
    return words.select(
        "word",
        struct(*[value.alias(name) for name, value in fields.items()]).alias("entry"),
    )


def _learn_suffix_rules(counts: DataFrame) -> DataFrame:
    """Learn the most frequent rule for each common suffix: a class, a length to ``strip`` and text to ``append``."""
    word, lemma = col("word"), col("lemma")
    most_common = F.max(struct("count", "word_class", "lemma")).alias("usual")
    words = (
        counts.where(col("role") == "own")
        .groupBy("word")
        .agg(most_common)
        .select("word", "usual.*")
    )

    lengths = sequence(lit(0), lit(MAX_SUFFIX_LENGTH))
    strip_len = array_min(
        F.filter(
            lengths,
            lambda length: lemma.startswith(left(word, F.length(word) - length)),
        )
    )
    rule = struct(
        (array_position(lit(list(WORD_CLASSES)), col("word_class")) - 1).alias(
            "word_class"
        ),
        "strip",
        substr(lemma, F.length(word) - col("strip") + 1).alias("append"),
    )
    rule_counts = (
        words.withColumn("strip", strip_len)
        .withColumn("length", explode(lengths))
        .where(col("length").between(greatest("strip", lit(1)), F.length(word) - 2))
        .groupBy(right(word, col("length")).alias("ending"), rule.alias("rule"))
        .count()
    )
    rules = (
        rule_counts.groupBy("ending")
        .agg(F.max(struct("count", "rule")).alias("best"))
        .select("ending", "best.*")
    )
    return (
        rules.where(col("count") >= MIN_WORDS_PER_SUFFIX)
        .orderBy(desc("count"), "ending")
        .limit(MAX_SUFFIXES)
    )


def _flatten_class_values(
    entries: pa.Array, field: str, fill_value: float | None
) -> pa.Array:
    """Flatten the per-class lists in ``field``, using ``fill_value`` for missing entries."""
    lists = pc.struct_field(entries, field)
    return lists.fill_null(
        pa.scalar([fill_value] * len(WORD_CLASSES), lists.type)
    ).flatten()


def _predict_from_suffix(
    words: pa.Array, suffixes: pa.Array, rules: pa.Array
) -> tuple[list[int], list[str]]:
    """Predict each word's class and lemma from its longest known suffix."""
    indices = [
        pc.index_in(pc.utf8_slice_codeunits(words, -n), suffixes)
        for n in range(MAX_SUFFIX_LENGTH, 0, -1)
    ]
    classes, lemmas = [], []
    for word, rule in zip(
        words.to_pylist(), rules.take(pc.coalesce(*indices)).to_pylist()
    ):
        applies = rule and len(word) > rule["strip"] + 1
        classes.append(rule["word_class"] if applies else 0)
        lemmas.append(
            word[: len(word) - rule["strip"]] + rule["append"] if applies else word
        )
    return classes, lemmas


def _tag_words(
    words: WordBatch, entries: pa.Array, suffixes: pa.Array, rules: pa.Array
) -> tuple[np.ndarray, WordBatch]:
    freqs, next_odds, prev_odds = (
        np.array(_flatten_class_values(entries, field, fill_value)).reshape(
            -1, len(WORD_CLASSES)
        )
        for field, fill_value in (("own", 0.0), ("after", 1.0), ("ahead", 1.0))
    )
    is_unknown = ~freqs.any(axis=1)
    suffix_classes, suffix_lemmas = _predict_from_suffix(
        words.distinct.filter(is_unknown), suffixes, rules
    )
    freqs[is_unknown, suffix_classes] = 1.0
    fallback_lemmas = pc.replace_with_mask(
        words.distinct, is_unknown, pa.array(suffix_lemmas, pa.string())
    )

    def get_lemmas(word_ids: np.ndarray, class_ids: np.ndarray) -> pa.Array:
        known_lemmas = _flatten_class_values(entries, "bases", None).take(
            word_ids * len(WORD_CLASSES) + class_ids
        )
        return pc.coalesce(known_lemmas, fallback_lemmas.take(word_ids))

    classes = (
        words.per_use(freqs)
        * words.beside(next_odds, -1, 1.0)
        * words.beside(prev_odds, 1, 1.0)
    ).argmax(axis=1)
    lemmas = words.varied(classes, get_lemmas)
    return classes, lemmas.respelled(lemmas.distinct)


@dataclass(frozen=True)
class Tagger:
    """A POS tagger backed by a lookup table of annotated words and a size-limited table of suffix rules."""

    words: WordTable
    endings: WordTable

    @classmethod
    def learn(cls, annotated: DataFrame) -> Tagger:
        """Train on ``words`` arrays of (``token``, ``word_class``, ``lemma``), ignoring incomplete annotations."""
        counts = materialize(_counts(annotated))
        word_entries = materialize(_build_word_entries(counts))
        suffix_rules = materialize(_learn_suffix_rules(counts))
        return cls(
            WordTable(word_entries, "word", "entry"),
            WordTable(suffix_rules, "ending", "rule"),
        )

    def reader(self) -> TagFunction:
        """Return a function that tags a batch on an executor. Classes are indices into :data:`WORD_CLASSES`."""
        suffix_rules = self.endings.broadcast
        return lambda words, entries: _tag_words(words, entries, *suffix_rules.value)
