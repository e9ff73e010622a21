"""Sentiment classes, and how ratings and model outputs map to them."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    count,
    count_if,
    get,
    isnan,
    lit,
    translate,
    when,
)

from starsift.functions.arrays import array_literal

# Class labels are capitalized in training data and lowercase in scored reviews.
CLASSES = ("Positive", "Neutral", "Negative")
STORED_LABELS = tuple(name.lower() for name in CLASSES)
UNRATED = "Unknown"
UNSCORABLE = "unknown"


def is_rated(stars: Column) -> Column:
    """Check that ``stars`` is neither null nor NaN."""
    return stars.isNotNull() & ~isnan(stars)


def rating_class(stars: Column, labels: Sequence[str] = STORED_LABELS) -> Column:
    """Map ``stars`` to the positive (>= 4), neutral (>= 3) or negative entry of ``labels``, or null if unrated."""
    positive, neutral, negative = labels
    return when(
        is_rated(stars),
        when(stars >= 4, positive).when(stars >= 3, neutral).otherwise(negative),
    )


def training_label(stars: Column) -> Column:
    """Return the training label for a star rating, or ``Unknown`` if unrated."""
    return coalesce(rating_class(stars, CLASSES), lit(UNRATED))


def class_name(index: Column, labels: Sequence[str]) -> Column:
    """Return the class label at ``index``, or ``unknown`` if the index is null or out of range."""
    return coalesce(
        get(array_literal(labels, "string"), index.cast("int")), lit(UNSCORABLE)
    )


def class_number(label: Column, labels: Sequence[str]) -> Column:
    """Return the zero-based index of ``label`` in ``labels``."""
    return (array_position(array_literal(labels, "string"), label) - 1).cast("int")


def ascii_lower(label: Column) -> Column:
    """Lowercase only the ASCII letters in ``label``, which is enough to compare it with a class name.

    Avoids ``lower``, which first initializes Spark's Unicode case tables and is too slow for dashboard queries.
    """
    return when(label.isin(*STORED_LABELS), label).otherwise(
        translate(label, ascii_uppercase, ascii_lowercase)
    )


def sentiment_counts(label: Column) -> list[Column]:
    """Return the aggregate expressions ``total_reviews``, ``positive``, ``negative`` and ``neutral``.

    The total includes unknown and unscored reviews, so it may exceed the sum of the other three.
    """
    label_counts = [
        count_if(label == name).alias(name)
        for name in ("positive", "negative", "neutral")
    ]
    return [count("*").alias("total_reviews"), *label_counts]
