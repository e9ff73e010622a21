"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "aa": ["the", "ing", "er", "ou", "st", "wh", "and", "ly", "ea"],
    "bb": ["sch", "ung", "keit", "ü", "zu", "ein", "ge", "pf", "ß"],
    "cc": ["ción", "ñ", "ado", "que", "ll", "os", "mente", "rr", "í"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "İΣ ſK  x\x00y 🙂 é",
    "a a a a a a a a a a a a a a",
    "?!. 42",
]
# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "key words span count shard slot record piece draw score term ids secrets host kept block set entry size "
    "document row language margin trusted limit perplexity label message place _salt"
).split()


def generate_text(num_words: int, seed: int, lang: str = "aa") -> str:
    """Generate a text of random pseudo-words, determined by ``seed``."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def perturb_text(text: str, num_edits: int, seed: int) -> str:
    """Apply ``num_edits`` random word replacements, deletions or duplications to ``text``."""
    rng, words = random.Random(seed), text.split()
    for edit_index in range(num_edits):
        position = rng.randrange(len(words))
        deletion = [] if words[1:] else words
        words[position : position + 1] = rng.choice(
            [[f"new{seed}x{edit_index}"], deletion, [words[position]] * 2]
        )
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple | dict]) -> DataFrame:
    """Create a documents DataFrame. Columns omitted from a row are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(DOCUMENTS.names, row))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENTS)).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("theirs") for name in CONFLICTING_COLUMN_NAMES})


def run_sql(data_dir: str, query: str) -> list[dict]:
    """Run a DuckDB query against the corpus tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]
