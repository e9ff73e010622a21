"""Batch and streaming access to the jobs' input tables."""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starsift.operators.preparation import TextPreprocessor
from starsift.operators.scoring import ModelNotFoundError, Scorer, ServingModel
from starsift.operators.word_tables import WordTable
from starsift.schema import TABLE_SCHEMAS
from starsift.session import rebalance_scan
from starsift.sources.folders import Folder, VersionedOutput
from starsift.sources.models import is_saved_model, load_scorer
from starsift.sources.store import ReviewStore

# Approximate Parquet bytes per core in a micro-batch. Limits the work lost if a stream stops during a backlog.
BATCH_BYTES_PER_CORE = 512 << 20


def stream_parquet(
    location: Folder, schema: StructType | str, whole_backlog: bool = False
) -> DataFrame:
    """Stream a single Parquet file, or all existing and new Parquet files in a folder.

    File order is not guaranteed. With ``whole_backlog``, all pending files are read in one batch.
    """
    spark = location.spark
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    # By default the source would silently skip files that are a week older than the newest.
    reader = reader.option("maxFileAge", "36500d")
    if not whole_backlog:
        reader = reader.option(
            "maxBytesPerTrigger",
            BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    if not location.is_file():
        return reader.parquet(location.path)
    # The file source requires a folder or a glob, so use a glob that matches only this file.
    stream = reader.parquet(f"{location.path[:-1]}[{location.path[-1]}]")
    return rebalance_scan(stream, like=spark.read.schema(schema).parquet(location.path))


class Tables:
    """The tables in ``data_dir``: one Parquet file or folder each, named after the table."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def _path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self._path(name))

    def stream(self, name: str, whole_backlog: bool = False) -> DataFrame:
        return stream_parquet(
            Folder(self.spark, self._path(name)), TABLE_SCHEMAS[name], whole_backlog
        )

    def add(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new table and read it back. The table must not already exist."""
        df.write.parquet(self._path(name))
        return self.read(name)

    def existing_store(self, store: str) -> ReviewStore:
        """Open the review store at ``store``, which must already exist."""
        review_store = ReviewStore(Folder(self.spark, store))
        if not review_store.exists():
            raise FileNotFoundError(f"There is no review store at {store}")
        return review_store

    def stored_reviews(
        self, store: str | None = None, period: tuple[int, int] | None = None
    ) -> DataFrame:
        """Read reviews from ``store``, defaulting to the ``review_store`` table.

        When reading a store, only month partitions that overlap ``period`` (in epoch seconds) are scanned.
        """
        return (
            self.existing_store(store).read(period)
            if store
            else self.read("review_store")
        )

    def store_to_change(self, store: str | None) -> tuple[ReviewStore, DataFrame]:
        """Return the given or a temporary store and the reviews to rewrite, read from ``review_store`` if it is new."""
        target = ReviewStore(Folder.given_or_scratch(self.spark, store, "store"))
        return target, target.claim() if target.exists() else self.read("review_store")

    def started_store(self, store: str | None) -> ReviewStore:
        """Open the store at ``store`` or in a temporary folder, seeding it from ``review_store`` if it is new."""
        target = ReviewStore(Folder.given_or_scratch(self.spark, store, "store"))
        if not target.exists():
            target.replace(self.read("review_store"))
        return target

    @cached_property
    def stop_words(self) -> WordTable:
        return WordTable(self.read("stop_words"), "word")

    @cached_property
    def lemma_forms(self) -> WordTable:
        return WordTable(self.read("lemma_forms"), "token", "lemma")

    @cached_property
    def polarity_words(self) -> WordTable:
        return WordTable(self.read("polarity_words"), "token", "score")

    @cached_property
    def dictionary(self) -> WordTable:
        return WordTable(self.read("dictionary_words"), "word")

    @property
    def preparer(self) -> TextPreprocessor:
        """The text preprocessor for training jobs that do not fit a tagger."""
        return TextPreprocessor(self.stop_words, self.lemma_forms)

    def serving_model(self, path: str | None = None) -> ServingModel:
        """Load model weights from the table at ``path``, defaulting to the ``serving_model`` table."""
        folder = Folder(self.spark, path or self._path("serving_model"))
        if not folder.exists():
            raise ModelNotFoundError(f"There is no saved model at {folder.path}")
        table = self.spark.read.schema(TABLE_SCHEMAS["serving_model"]).parquet(
            VersionedOutput(folder).current() or folder.path
        )
        return ServingModel.from_table(table)

    def scorer(self, model: str | None = None, polarity: bool = True) -> Scorer:
        """Build a scorer from the saved model or weights table at ``model``, defaulting to ``serving_model``.

        A saved model includes its own preprocessing. A weights table is applied to the review body's tokens.
        """
        if model and is_saved_model(Folder(self.spark, model)):
            scorer = load_scorer(Folder(self.spark, model))
        else:
            scorer = Scorer(
                self.serving_model(model), TextPreprocessor(self.stop_words)
            )
        if not polarity:
            return replace(scorer, lexicon=None)
        return (
            scorer
            if scorer.lexicon
            else replace(scorer, polarity_words=self.polarity_words)
        )
