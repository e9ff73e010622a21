"""Pipeline steps shared by multiple jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starsift.functions.text import clean_text
from starsift.operators.preparation import TextMeasure, TextPreprocessor, with_labels
from starsift.session import rebalance_scan
from starsift.sources.folders import Folder, VersionedOutput
from starsift.sources.tables import Tables

log = logging.getLogger("starsift")


def log_summary(title: str, summary: DataFrame) -> None:
    """Collect and log a small summary DataFrame, such as one with a row per class."""
    for row in summary.collect():
        log.info("%s: %s", title, row.asDict())


def save_table(df: DataFrame, output: str | None, purpose: str) -> DataFrame:
    """Overwrite the table at ``output``, or write to a scratch folder if unset, and read it back."""
    return VersionedOutput(
        Folder.given_or_scratch(df.sparkSession, output, purpose)
    ).replace_table(df)


def training_reviews(tables: Tables) -> DataFrame:
    """Read the training reviews, rebalanced for expensive text processing."""
    return rebalance_scan(tables.read("training_reviews"))


def load_training_words(tables: Tables, *measures: TextMeasure) -> DataFrame:
    """Load and label the training reviews, and compute ``measures`` on the body and summary tokens."""
    labelled = with_labels(training_reviews(tables))
    return TextPreprocessor(tables.stop_words).add(
        labelled, clean_text(col("combined_text")), *measures
    )


def load_training_lemmas(
    tables: Tables, *measures: TextMeasure, reviews: DataFrame | None = None
) -> DataFrame:
    """Like :func:`load_training_words`, with lemmatization. Pass ``reviews`` to override the training table."""
    labelled = with_labels(training_reviews(tables) if reviews is None else reviews)
    return tables.preparer.add(labelled, clean_text(col("combined_text")), *measures)
