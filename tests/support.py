"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession

from starsift.schema import TABLE_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<struct<token:string,word_class:string,lemma:string>>": pa.list_(
        pa.struct(dict.fromkeys(("token", "word_class", "lemma"), pa.string()))
    ),
}


def build_arrow_table(table_name: str, rows: Iterable[dict | Sequence]) -> pa.Table:
    """Build an Arrow table with the schema of ``table_name``, filling missing columns with null."""
    schema = pa.schema(
        [
            (column, ARROW_TYPES[dtype])
            for column, dtype in map(str.split, TABLE_SCHEMAS[table_name].split(", "))
        ]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


class InputTablesFixture:
    """A directory of input tables seeded with small word lists, a model with two bigrams and no reviews."""

    def __init__(self, directory: Path) -> None:
        directory.mkdir()
        self.path = str(directory)
        for table_name in TABLE_SCHEMAS:
            self.write(table_name, [])
        self.write(
            "stop_words",
            [(word,) for word in ("the", "is", "a", "it", "it", "very", "i", "don't")],
        )
        self.write(
            "lemma_forms",
            [
                ("cables", "cable"),
                ("broke", "break"),
                ("better", "good"),
                ("was", "is"),
            ],
        )
        self.write(
            "polarity_words",
            [("great", 0.75), ("good", 0.5), ("bad", -0.5), ("plain", 0.0)],
        )
        self.write(
            "dictionary_words",
            [(word, "general") for word in ("great", "good", "bad", "not", "cable")],
        )
        # "great cable" hashes to bucket 133 and "not good" to bucket 4426.
        weights = [
            (-1, 1.0, 0.0, 0.5, 0.0),
            (133, 2.0, 1.0, 0.0, -1.0),
            (4426, 3.0, -1.0, 0.0, 1.0),
        ]
        self.write("serving_model", weights)

    def write(self, table_name: str, rows: Iterable[dict | Sequence]) -> None:
        pq.write_table(
            build_arrow_table(table_name, rows), f"{self.path}/{table_name}.parquet"
        )


class Topic:
    """A directory-backed topic that tests publish Parquet files to."""

    def __init__(self, directory: Path, table_name: str = "review_messages") -> None:
        directory.mkdir()
        self.path = str(directory)
        self._table = table_name
        self._deliveries = 0

    def deliver(self, rows: list) -> None:
        self._deliveries += 1
        pq.write_table(
            build_arrow_table(self._table, rows),
            f"{self.path}/{self._deliveries}.parquet",
        )


def write_files(directory: Path, texts_by_filename: Mapping[str, str]) -> str:
    """Write text files to a new directory, preserving line endings, and return its path."""
    directory.mkdir()
    for filename, text in texts_by_filename.items():
        (directory / filename).write_bytes(text.encode())
    return str(directory)


def apply_column_function(
    spark: SparkSession, function: Callable[[Column], Column], values: list
) -> list:
    """Apply a column function to each value and collect the results."""
    df = spark.createDataFrame(pa.table({"value": values}))
    return [row[0] for row in df.select(function(df["value"])).collect()]


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dicts without using Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, statement: str) -> list[dict]:
    """Run a DuckDB statement against the tables in ``data_dir`` and return the rows."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        result = connection.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_rows(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_by_key(df: DataFrame, key: str) -> dict:
    """Collect rows into a dict indexed by ``key``, asserting that the key is unique."""
    rows = collect_rows(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def _mask_floats(value):
    if isinstance(value, dict):
        return [_mask_floats(item) for item in value.values()]
    if isinstance(value, list):
        return [_mask_floats(item) for item in value]
    return None if isinstance(value, float) else value


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(one) and math.isnan(other)
        )
    if isinstance(one, dict) and isinstance(other, dict):
        return list(one) == list(other) and _values_match(
            list(one.values()), list(other.values())
        )
    if isinstance(one, list) and isinstance(other, list):
        return len(one) == len(other) and all(map(_values_match, one, other))
    return type(one) is type(other) and one == other


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that rows and column order match, ignoring row order and floating-point rounding."""
    row_lists = (
        data if isinstance(data, list) else collect_rows(data)
        for data in (actual, expected)
    )
    actual_rows, expected_rows = (
        sorted(rows, key=lambda row: (repr(_mask_floats(row)), repr(row)))
        for rows in row_lists
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row!r:.600} != {expected_row!r:.600}"
    assert len(actual_rows) == len(expected_rows)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it emits half of its first batch."""

    def inject_failure(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(0, batch.num_rows // 2)
                raise OSError("staged loss of a task")
            yield batch

    return df.mapInArrow(inject_failure, df.schema)


def measure_scratch_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the size of the shuffle and checkpoint files ``action`` writes, even if Spark soon deletes them."""

    def get_file_sizes() -> dict[Path, int]:
        file_sizes = {}
        for config_key in ("spark.local.dir", "spark.checkpoint.dir"):
            for directory, _, filenames in os.walk(spark.conf.get(config_key)):
                for path in (Path(directory, filename) for filename in filenames):
                    # Spark may be concurrently deleting files from earlier jobs.
                    with suppress(FileNotFoundError):
                        file_sizes[path] = path.stat().st_size
        return file_sizes

    initial_sizes, shuffle_sizes = get_file_sizes(), {}
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(action)
        while wait([future], timeout=0.2).not_done:
            shuffle_sizes |= {
                path: size
                for path, size in get_file_sizes().items()
                if path.suffix == ".data"
            }
        future.result()
    return sum(
        size
        for path, size in (shuffle_sizes | get_file_sizes()).items()
        if path not in initial_sizes
    )
