"""Per-word lookups against tables of stop words, lemmas, polarity scores and spellings.

Spark has no hash lookup for array elements, since map access is a linear scan, and joining on exploded
words would shuffle every token. Tables within the size limits are therefore broadcast and probed once
per Arrow batch. This avoids a shuffle and works on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    explode,
    lit,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from starsift.operators.joins import MAX_BROADCAST_BYTES, salted_join
from starsift.operators.word_batches import WordBatch
from starsift.session import materialize

MAX_BROADCAST_WORDS = 1_000_000

# Takes a word batch and, per table, each distinct word's value (null if missing). Returns one array per output field.
WordFunction = Callable[..., Sequence[pa.Array]]


class WordTable:
    """A lookup table from unique words to values. Without a value column, every word maps to true."""

    def __init__(
        self,
        df: DataFrame,
        word: str,
        value: str | None = None,
        max_words: int = MAX_BROADCAST_WORDS,
    ) -> None:
        value_col = col(value) if value else lit(True)
        self.entries = df.select(
            col(word).alias("word"), value_col.alias("value")
        ).dropna()
        self._max_words = max_words

    @cached_property
    def broadcast(self) -> Broadcast | None:
        """The entries as a broadcast variable, or None if they exceed the row or byte limit."""
        # Deduplication requires a shuffle, so skip it if the table already fits.
        for df in (self.entries, self.entries.distinct()):
            entries = df.limit(self._max_words + 1).toArrow()
            if (
                entries.num_rows <= self._max_words
                and entries.nbytes <= MAX_BROADCAST_BYTES
            ):
                columns = [column.combine_chunks() for column in entries.columns]
                return df.sparkSession.sparkContext.broadcast(columns)
        return None

    def lookup(self, df: DataFrame, words: Column, output_col: str) -> DataFrame:
        """Add the array column ``output_col`` with each word's value, or null for words not in the table."""
        schema = StructType().add(
            output_col, ArrayType(self.entries.schema["value"].dataType)
        )

        def get_token_values(batch: WordBatch, values: pa.Array) -> list[pa.Array]:
            return [batch.lists(values.take(batch.uses))]

        return with_word_columns(df, words, [self], get_token_values, schema)


def with_word_columns(
    df: DataFrame,
    words: Column,
    tables: Sequence[WordTable],
    compute: WordFunction,
    schema: StructType,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to ``words``, an array or whitespace-delimited string."""
    broadcasts = [table.broadcast for table in tables]
    large_tables = {
        f"_entries_{index}": table
        for index, table in enumerate(tables)
        if table.broadcast is None
    }
    for name, table in large_tables.items():
        df = _join_word_entries(df, words, table, name)

    def look_up_words(*columns: pa.Array) -> pa.Array:
        batch = WordBatch.of(columns[0])
        joined_entries = iter(columns[1:])
        entries = [
            bc.value if bc else next(joined_entries).flatten().flatten()
            for bc in broadcasts
        ]
        word_values = [
            values.take(pc.index_in(batch.distinct, keys)) for keys, values in entries
        ]
        return pa.StructArray.from_arrays(compute(batch, *word_values), schema.names)

    result = df.withColumn(
        "_added", arrow_udf(look_up_words, schema)(words, *large_tables)
    )
    return result.withColumns(
        {name: col("_added")[name] for name in schema.names}
    ).drop("_added", *large_tables)


def _join_word_entries(
    df: DataFrame, words: Column, table: WordTable, output_col: str
) -> DataFrame:
    """The way for a table that is too large to broadcast: a join gives each row the entries of its own words."""
    if df.isStreaming:
        raise ValueError(
            "This word table is too large to broadcast, so apply it to a stream within foreachBatch"
        )
    schema = StructType().add("_words", ArrayType(StringType()))
    tokenized = with_word_columns(df, words, [], lambda batch: [batch.lists()], schema)
    # Checkpoint so that both sides of the final join see the same generated row IDs.
    rows = materialize(tokenized.withColumn("_row", monotonically_increasing_id()))
    exploded = rows.select("_row", explode(array_distinct("_words")).alias("word"))
    matched = salted_join(
        exploded, table.entries.distinct(), "word", "inner", col("_row")
    )
    row_entries = matched.groupBy("_row").agg(
        collect_list(struct("word", "value")).alias(output_col)
    )
    return rows.join(row_entries.hint("merge"), "_row", "left").drop("_row", "_words")
