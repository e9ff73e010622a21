"""Contextual polarity scoring using word senses, intensifiers, negation and a lexicon learned from star ratings.

A *sense* is a word with its part of speech and negation status. This lets ``like`` be positive as a verb but
neutral as a preposition, and means ``not bad`` need not be the opposite of ``bad``.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    col,
    concat,
    create_map,
    explode,
    greatest,
    least,
    lit,
    size,
    struct,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DoubleType

from starsift.functions.arrays import array_sum
from starsift.functions.english import (
    CLAUSE_BREAK,
    INTENSIFIERS,
    NEGATIONS,
    clause_tokens,
)
from starsift.functions.labels import CLASSES
from starsift.functions.text import combined_text
from starsift.operators.preparation import (
    WORD_LIST,
    TextMeasure,
    PreparedBatch,
    TextPreprocessor,
)
from starsift.operators.sampling import class_sizes
from starsift.operators.word_classes import OPEN_CLASSES, WORD_CLASSES
from starsift.operators.word_tables import WordTable
from starsift.session import materialize, pickle_module_by_value

pickle_module_by_value(__name__)

NEGATION_PREFIX = "not "
# Negation scope covers this many following words, but stops at a clause boundary.
NEGATION_WINDOW = 3
CLAUSE_ENDS = (CLAUSE_BREAK, "but")
# The prior for a negated sense is the non-negated score multiplied by this factor.
NEGATION_FACTOR = -0.5
# Weight of each sense's prior, as a pseudo-count of reviews.
PRIOR_REVIEWS = 20
# Senses with a lower absolute score are treated as neutral and excluded from the lexicon.
MIN_STRENGTH = 0.25


def _extract_senses(text: PreparedBatch) -> list[pa.Array]:
    tokens = text.tokens
    is_negator, is_clause_end = (
        pc.is_in(tokens.distinct, pa.array(words)) for words in (NEGATIONS, CLAUSE_ENDS)
    )
    is_negated = False
    for offset in range(-NEGATION_WINDOW, 0):
        still_negated = is_negated & ~tokens.beside(is_clause_end, offset, True)
        is_negated = tokens.beside(is_negator, offset, False) | still_negated
    factors = pa.array(INTENSIFIERS.values()).take(
        pc.index_in(tokens.distinct, pa.array(list(INTENSIFIERS)))
    )
    degrees = tokens.beside(factors.fill_null(1.0), -1, 1.0)

    def format_sense(token_ids: np.ndarray, variant: np.ndarray) -> pa.Array:
        prefix = pa.array(["", NEGATION_PREFIX]).take(variant % 2)
        pos_tag = pa.array(WORD_CLASSES).take(variant // 2)
        return pc.binary_join_element_wise(
            prefix, tokens.distinct.take(token_ids), "/", pos_tag, ""
        )

    # The tagger skips stop words and clause breaks, so realign its tags with the full token sequence.
    pos_ids = np.full(len(tokens.uses), len(OPEN_CLASSES))
    pos_ids[
        np.isin(
            tokens.uses,
            text.words.where(pc.not_equal(tokens.distinct, CLAUSE_BREAK)).uses,
        )
    ] = text.classes
    is_content = (pos_ids < len(OPEN_CLASSES)) & ~tokens.per_use(
        pc.or_(is_negator, factors.is_valid())
    )
    words = replace(
        tokens, owners=tokens.owners[is_content], uses=tokens.uses[is_content]
    )
    return [
        words.varied((2 * pos_ids + is_negated)[is_content], format_sense).lists(),
        words.lists(degrees[is_content]),
    ]


def with_senses(
    df: DataFrame,
    preprocessor: TextPreprocessor,
    body: Column | str = "review_text",
    summary: Column | str = "summary",
) -> DataFrame:
    """Add the ``senses`` of the content words in the body and summary, such as ``not good/ADJ``.

    Also adds ``degrees``, each sense's intensity multiplier from the preceding word. ``preprocessor`` needs a tagger.
    """
    # Join with a newline so the summary is treated as a separate clause.
    tokens = clause_tokens(combined_text(body, summary, "\n"))
    sense_measure = TextMeasure(
        {"senses": WORD_LIST, "degrees": ArrayType(DoubleType())}, _extract_senses
    )
    return preprocessor.add(df, tokens, sense_measure)


def learn_lexicon(labelled_df: DataFrame) -> WordTable:
    """Learn a lexicon of sentiment-bearing senses, each scored from -1 to 1.

    The score measures how strongly a sense is associated with positive or negative review ``sentiment``,
    using balanced class weights.
    """
    observed_counts = class_sizes(labelled_df)
    counts = {name: observed_counts.get(name, 0) for name in CLASSES}
    positive_weight, neutral_weight, negative_weight = (
        when(
            col("sentiment") == name, sum(counts.values()) / len(counts) / max(count, 1)
        ).otherwise(0.0)
        for name, count in counts.items()
    )
    is_negated = col("sense").startswith(NEGATION_PREFIX)

    def score(condition: Column, prior: Column | float) -> Column:
        net_sentiment = F.sum(
            condition.cast("int") * (positive_weight - negative_weight)
        )
        total_weight = F.sum(
            condition.cast("int") * (positive_weight + neutral_weight + negative_weight)
        )
        return (net_sentiment + prior * PRIOR_REVIEWS) / (total_weight + PRIOR_REVIEWS)

    base = score(~is_negated, 0.0)
    score_map = create_map(
        "plain",
        base,
        concat(lit(NEGATION_PREFIX), "plain"),
        score(is_negated, base * NEGATION_FACTOR),
    )
    scores = (
        labelled_df.select(
            "sentiment", explode(array_distinct("senses")).alias("sense")
        )
        .withColumn("plain", substring_index("sense", " ", -1))
        .groupBy("plain")
        .agg(score_map.alias("both"))
        .select(explode("both").alias("sense", "score"))
    )
    return WordTable(
        materialize(scores.where(F.abs("score") >= MIN_STRENGTH)), "sense", "score"
    )


def with_opinions(df: DataFrame, lexicon: WordTable) -> DataFrame:
    """Add ``opinions``, each lexicon match's ``sense`` and contextual ``score``, and the mean score as ``polarity``."""

    def build_opinion(token: Column) -> Column:
        score = greatest(lit(-1.0), least(lit(1.0), token["listed"] * token["degrees"]))
        return struct(token["senses"].alias("sense"), score.alias("score"))

    matches = F.filter(
        arrays_zip("senses", "degrees", "listed"),
        lambda token: token["listed"].isNotNull(),
    )
    return (
        lexicon.lookup(df, col("senses"), "listed")
        .withColumn("opinions", transform(matches, build_opinion))
        .withColumn(
            "polarity",
            array_sum(col("opinions.score")) / greatest(size("opinions"), lit(1)),
        )
        .drop("listed")
    )
