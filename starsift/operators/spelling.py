"""Dictionary-based detection of misspelled words."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, count, desc, explode, size, sort_array

from starsift.operators.preparation import WORD_LIST, TextMeasure, PreparedBatch
from starsift.operators.ranking import with_row_number
from starsift.operators.word_tables import WordTable

MIN_WORD_LENGTH = 2


def unknown_words(dictionary: WordTable) -> TextMeasure:
    """Return a measure listing words missing from ``dictionary`` as ``unknown_words``, keeping order and duplicates.

    Words shorter than :data:`MIN_WORD_LENGTH` are ignored.
    """

    def compute(batch: PreparedBatch, in_dictionary: pa.Array) -> list[pa.Array]:
        is_long_enough = pc.greater_equal(
            pc.utf8_length(batch.words.distinct), MIN_WORD_LENGTH
        )
        return [
            batch.words.where(pc.and_(in_dictionary.is_null(), is_long_enough)).lists()
        ]

    return TextMeasure({"unknown_words": WORD_LIST}, compute, dictionary)


def with_misspellings(df: DataFrame) -> DataFrame:
    """Add each row's sorted, deduplicated :func:`unknown_words` as ``misspelled``, along with their count."""
    with_misspelled = df.withColumn(
        "misspelled", sort_array(array_distinct("unknown_words"))
    )
    return with_misspelled.withColumn("misspelled_count", size("misspelled"))


def misspelling_totals(df: DataFrame) -> DataFrame:
    """Rank the :func:`unknown_words` by the number of ``reviews`` containing them, and add the grand total."""
    occurrences = df.select(explode(array_distinct("unknown_words")).alias("word"))
    ranked = with_row_number(
        occurrences.groupBy("word").agg(count("*").alias("reviews")),
        [desc("reviews"), "word"],
    )
    grand_total = ranked.agg(F.sum("reviews")).scalar()
    return ranked.select(
        "word", "reviews", grand_total.alias("all_misspellings"), "place"
    )
