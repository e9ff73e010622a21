"""Document quality filtering by perplexity under a per-language n-gram model trained on trusted text.

The model is byte-level, so it needs no tokenizer and has no out-of-vocabulary words. It is stored as a table that
is never collected or broadcast. Documents are compressed and hash-partitioned into blocks of bounded size. Each
block looks up its distinct contexts through a join on context, then scores its documents from the matched rows.
Even the most frequent context therefore costs only one row per block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat_ws,
    exp,
    explode,
    lit,
    log,
    octet_length,
    percentile,
    pmod,
    sequence,
    spark_partition_id,
    split,
    xxhash64,
)

from starsift.llm.families import deduplicate_by_minhash
from starsift.llm.kneser_ney import MAX_ORDER, estimate
from starsift.llm.staging import document_key, filter_by_keys, staged, text_or_empty
from starsift.llm.workers import SLICE_BYTES, sizes_to_offsets, slices, text_slices
from starsift.operators.joins import join_lookup
from starsift.session import pickle_module_by_value
from starsift.sources.folders import Folder

pickle_module_by_value(__name__)

ORDER = 5
BLOCK_BYTES = 32 << 20
NO_LANGUAGE = "und"
# A document is rejected if its perplexity exceeds TOLERANCE times this quantile of its language's trusted texts.
QUANTILE = 0.5
TOLERANCE = 1.6
# Perplexity is biased low on training data, so each fold of trusted text is scored by a model of the other folds.
FOLDS = 5

# Sentinel bytes, never valid in UTF-8, mark the start of a text and a word that repeats the previous one. The
# model could not otherwise detect such repeats, since its context is shorter than a word.
_START, _REPEAT = b"\xfe", b"\xff"
_SAME_DIGIT = bytes.maketrans(b"123456789", b"0" * 9)
# Log probabilities are summed in fixed point at this resolution, so the sums do not depend on how rows are batched.
_RESOLUTION = 2.0**-24

_COUNTS = pa.schema({"lang": pa.string(), "gram": pa.int64(), "count": pa.int64()})


def symbols(text: bytes) -> bytes:
    """Normalise text for the model: prefix each word with one space, map digits to 0 and mark consecutive repeats."""
    words = text.split()
    marked = [
        _REPEAT if word == prev_word else b" " + word
        for word, prev_word in zip(words, [None, *words])
    ]
    return b"".join(marked).translate(_SAME_DIGIT)


def _extract_ngrams(texts: Iterable[bytes], order: int) -> np.ndarray:
    """Return the integer-encoded n-gram ending at each symbol of each text."""
    data = np.frombuffer((_START * (order - 1)).join([bytes(8), *texts]), np.uint8)
    byte_windows = np.ndarray(len(data) - 8, ">i8", data, offset=1, strides=1).astype(
        np.int64
    )
    return byte_windows[data[8:] != _START[0]] & (256**order - 1) | 256**order


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            for texts in text_slices(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                counts = pc.value_counts(
                    _extract_ngrams(map(symbols, texts.to_pylist()), order)
                )
                yield pa.record_batch(
                    [pa.repeat(language, len(counts)), *counts.flatten()], _COUNTS
                )


def _iter_block_ngrams(
    block: pa.Table, order: int
) -> Iterator[tuple[slice, np.ndarray]]:
    decompress = zstandard.ZstdDecompressor().decompress
    for rows in slices(block["n_symbols"].to_numpy(), SLICE_BYTES):
        yield rows, _extract_ngrams(
            map(decompress, block["symbols"][rows].to_pylist()), order
        )


def _contexts(ngrams: np.ndarray, length: int) -> np.ndarray:
    """Return the ``length`` symbols preceding the final symbol of each n-gram."""
    return (ngrams >> 8) & (256**length - 1) | 256**length


def _build_lookup_requests(block: pa.Table, order: int) -> pa.Table:
    prefixes = np.concatenate(
        [
            pc.unique(ngrams & -256).to_numpy()
            for _, ngrams in _iter_block_ngrams(block, order)
        ]
    )
    contexts = pc.unique(
        np.concatenate([_contexts(prefixes, length) for length in range(order)])
    )
    block_keys = {
        key: pa.repeat(block[key][0], len(contexts)) for key in ("lang", "block")
    }
    return pa.table({"context": contexts, **block_keys})


class _Lookup:
    """Vectorised key-value lookup with a default for missing keys."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: float) -> None:
        sort_order = np.argsort(keys)
        self._keys = np.append(keys[sort_order], 0)
        self._values = np.append(values[sort_order], default)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self._keys[:-1], keys)
        return self._values[np.where(self._keys[indices] == keys, indices, -1)]


def _score_block(block: pa.Table, answers: pa.Table, order: int) -> pa.Table:
    contexts = answers["context"].to_numpy()
    followers = answers["followers"].combine_chunks()
    known_ngrams = (
        contexts[followers.value_parent_indices().to_numpy()] << 8
        | followers.flatten().to_numpy()
    )
    weights = _Lookup(known_ngrams, pc.list_flatten(answers["weights"]).to_numpy(), 0.0)
    backoffs = _Lookup(contexts, answers["backoff"].to_numpy(), 1.0)

    sizes = block["n_symbols"].to_numpy()
    totals = np.zeros(block.num_rows, np.int64)
    for rows, ngrams in _iter_block_ngrams(block, order):
        encoded = pa.array(ngrams).dictionary_encode()
        unique_ngrams = encoded.dictionary.to_numpy()
        probabilities = 1 / 256
        for length in range(order):
            context = _contexts(unique_ngrams, length)
            probabilities = (
                weights[context << 8 | unique_ngrams & 255]
                + backoffs[context] * probabilities
            )
        neg_log_probs = np.rint(-np.log(probabilities) / _RESOLUTION).astype(np.int64)
        totals[rows] = np.diff(
            sizes_to_offsets(neg_log_probs[encoded.indices.to_numpy()])[
                sizes_to_offsets(sizes[rows])
            ]
        )
    perplexities = pa.array(
        np.exp(totals * _RESOLUTION / np.maximum(sizes, 1)),
        mask=(sizes == 0) | (not len(known_ngrams)),
    )
    return block.drop_columns(["block", "symbols"]).append_column(
        "perplexity", perplexities
    )


def _language() -> Column:
    return coalesce("lang", lit(NO_LANGUAGE)).alias("lang")


def _text_bytes() -> Column:
    return text_or_empty().cast("binary").alias("text")


def _key() -> Column:
    return document_key(_language(), "text")


def _select_keyed_texts(documents: DataFrame) -> DataFrame:
    return documents.select(_key().alias("key"), "doc_id", _language(), _text_bytes())


def _aggregate_ngram_counts(documents: DataFrame, order: int) -> DataFrame:
    if not 2 <= order <= MAX_ORDER:
        raise ValueError(f"order must lie between 2 and {MAX_ORDER}")
    texts = documents.select(_language(), _text_bytes())
    counts = texts.mapInArrow(
        lambda batches: _count_ngrams(batches, order),
        "lang string, gram long, count long",
    )
    return counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))


def _deduplicate_by_key(texts: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Deduplicate the rows of ``texts`` whose key is in ``duplicate_keys``, without shuffling the other rows."""
    unique, duplicates = (
        filter_by_keys(texts, col("key"), duplicate_keys.select("key"), how)
        for how in ("left_anti", "left_semi")
    )
    return unique.union(duplicates.distinct())


def _restore_duplicates(scored: DataFrame, texts: DataFrame) -> DataFrame:
    """Repeat each ``scored`` row once per occurrence of its key in ``texts``."""
    return join_lookup(
        texts.select("key"), staged(scored), "key", "inner", spark_partition_id()
    )


def _build_blocks(
    texts: DataFrame, key_stats: DataFrame, block_bytes: int
) -> DataFrame:
    """Compress each text's symbols and partition into size-bounded, single-language blocks, at least one per core."""

    @arrow_udf("n_symbols long, symbols binary")
    def compress_symbols(texts: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor(level=1).compress
        records = [
            (len(data), compress(data))
            for data in (symbols(text.as_py()) for text in texts)
        ]
        return pa.array(
            records, pa.struct({"n_symbols": pa.int64(), "symbols": pa.binary()})
        )

    sizes = staged(key_stats.groupBy("lang").agg(F.sum("bytes").alias("bytes")))
    bytes_per_core = (
        sizes.agg(F.sum("bytes")).first()[0] or 1
    ) / texts.sparkSession.sparkContext.defaultParallelism
    block_counts = sizes.select(
        "lang", ceil(col("bytes") / min(block_bytes, bytes_per_core)).alias("blocks")
    )

    block_id = pmod(xxhash64("key"), "blocks").alias("block")
    joined = join_lookup(texts, block_counts, "lang", "inner", col("key"))
    compressed = joined.select(
        "key", "doc_id", "lang", block_id, compress_symbols("text").alias("packed")
    )
    return compressed.select("key", "doc_id", "lang", "block", "packed.*").repartition(
        "lang", "block"
    )


@dataclass(frozen=True)
class NgramModel:
    """A byte-level n-gram model: the context table from :func:`starsift.llm.kneser_ney.estimate` and its order."""

    contexts: DataFrame
    order: int

    @classmethod
    def train(cls, trusted: DataFrame, order: int = ORDER) -> NgramModel:
        """Train one model per ``lang`` on all of its ``text``. A null language is treated as ``und``."""
        return cls(estimate(_aggregate_ngram_counts(trusted, order), order), order)

    def perplexities(
        self, documents: DataFrame, block_bytes: int = BLOCK_BYTES
    ) -> DataFrame:
        """Return ``key``, ``doc_id``, ``lang``, ``n_symbols`` and per-symbol ``perplexity`` for each full text.

        The perplexity is null for texts without words and for languages missing from the model. Rows with the same
        id, language and text would all hash to one block, so they are scored once and share the result.
        """
        order = self.order

        def build_requests(block: pa.Table) -> pa.Table:
            return _build_lookup_requests(block, order)

        def score(block: pa.Table, answers: pa.Table) -> pa.Table:
            return _score_block(block, answers, order)

        texts = _select_keyed_texts(documents)
        row_bytes = (octet_length("text") + octet_length("key")).alias("bytes")
        key_stats = staged(texts.groupBy("key", "lang", row_bytes).count())
        duplicate_keys = key_stats.where(col("count") > 1)
        has_duplicates = not duplicate_keys.isEmpty()

        blocks = _build_blocks(
            _deduplicate_by_key(texts, duplicate_keys) if has_duplicates else texts,
            key_stats,
            block_bytes,
        )
        requests = blocks.groupBy("lang", "block").applyInArrow(
            build_requests, "context long, lang string, block long"
        )
        matched_contexts = requests.join(
            self.contexts.hint("merge"), ["context", "lang"]
        ).groupBy("lang", "block")
        schema = (
            blocks.drop("block", "symbols")
            .withColumn("perplexity", lit(None).cast("double"))
            .schema
        )
        scored = (
            blocks.groupBy("lang", "block")
            .cogroup(matched_contexts)
            .applyInArrow(score, schema)
        )
        return _restore_duplicates(scored, texts) if has_duplicates else scored


def _cross_validate(texts: DataFrame, order: int) -> tuple[NgramModel, DataFrame]:
    """Return the model trained on all ``texts``, and the ``lang`` and out-of-fold ``perplexity`` of each text.

    All models are estimated in one pass, using ``fold:lang`` as the language. Fold ``FOLDS`` holds out no data.
    """
    fold, language = (split("lang", ":", 2)[index] for index in (0, 1))
    texts_with_fold = texts.select(
        "doc_id",
        concat_ws(":", pmod(F.hash("key"), lit(FOLDS)), "lang").alias("lang"),
        col("text").cast("string"),
    )
    other_folds = array_remove(sequence(lit(0), lit(FOLDS)), fold.cast("int"))
    replicated_counts = _aggregate_ngram_counts(texts_with_fold, order).withColumn(
        "without", explode(other_folds)
    )
    grouped_counts = replicated_counts.groupBy(
        concat_ws(":", "without", language).alias("lang"), "gram"
    )
    contexts = estimate(grouped_counts.agg(F.sum("count").alias("count")), order)

    is_full_model = col("lang").startswith(f"{FOLDS}:")
    held_out_scores = NgramModel(contexts.where(~is_full_model), order).perplexities(
        texts_with_fold
    )
    full_model = NgramModel(
        contexts.where(is_full_model).withColumn("lang", language), order
    )
    return full_model, held_out_scores.select(language.alias("lang"), "perplexity")


def _perplexity_thresholds(
    scores: DataFrame, quantile: float, tolerance: float
) -> DataFrame:
    """Compute the ``limit`` for each ``lang``, which is null if its ``perplexity`` values are all null."""
    # Rounding reduces the values to a small histogram, whose quantile is exact and deterministic.
    threshold = tolerance * exp(percentile(F.round(log("perplexity"), 3), quantile))
    return staged(scores.groupBy("lang").agg(threshold.alias("limit")))


def classify_quality(
    documents: DataFrame,
    trusted_ids: DataFrame,
    quantile: float = QUANTILE,
    tolerance: float = TOLERANCE,
    order: int = ORDER,
) -> DataFrame:
    """Score all documents by perplexity under a model trained on those whose ``doc_id`` is in ``trusted_ids``.

    Adds the ``trusted`` and ``kept`` flags and the per-language threshold ``limit``. The threshold is ``tolerance``
    times a ``quantile`` of the cross-validated perplexities of the language's trusted texts, so a clean corpus loses
    almost no rows and untrusted documents cannot affect it. The quantile falls back to untrusted documents only if
    all trusted texts are in one fold. Each near-duplicate cluster counts once, in both the model and the quantile.

    Texts without words are rejected. A language with no trusted text, or no text to calibrate on, has no threshold.
    Long texts are not truncated, a perplexity equal to the threshold is kept, and a null id is never trusted.
    Duplicate rows each produce an output row. Columns other than ``doc_id``, ``text`` and ``lang`` are ignored, and
    empty input produces empty output.
    """
    trusted_ids = staged(trusted_ids.select("doc_id").distinct())
    with Folder.temporary(documents.sparkSession, "families") as folder:
        trusted = filter_by_keys(documents, col("doc_id"), trusted_ids, "left_semi")
        model, calibration_scores = _cross_validate(
            deduplicate_by_minhash(_select_keyed_texts(trusted), folder), order
        )
        thresholds = _perplexity_thresholds(calibration_scores, quantile, tolerance)
        uncalibrated = thresholds.where(col("limit").isNull()).select("lang")
        if not uncalibrated.isEmpty():
            untrusted = filter_by_keys(
                documents, col("doc_id"), trusted_ids, "left_anti"
            )
            fallback_texts = deduplicate_by_minhash(
                _select_keyed_texts(
                    filter_by_keys(untrusted, _language(), uncalibrated, "left_semi")
                ),
                folder,
            )
            calibration_scores = model.perplexities(
                fallback_texts.withColumn("text", col("text").cast("string"))
            )
            thresholds = thresholds.dropna().union(
                _perplexity_thresholds(calibration_scores, quantile, tolerance)
            )

    scored = model.perplexities(documents).join(
        trusted_ids.withColumn("trusted", lit(True)), "doc_id", "left"
    )
    scored = staged(scored.fillna({"trusted": False}))

    is_kept = (col("n_symbols") > 0) & coalesce(
        col("perplexity") <= col("limit"), lit(True)
    )
    joined = join_lookup(scored, thresholds, "lang", "left", col("key"))
    return joined.select(
        "key",
        "doc_id",
        "lang",
        "n_symbols",
        "perplexity",
        "trusted",
        "limit",
        is_kept.alias("kept"),
    )


def drop_low_quality(
    documents: DataFrame, trusted_ids: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Drop the rows of ``documents`` that :func:`classify_quality` rejects, leaving the rest unchanged."""
    rejected = classify_quality(documents, trusted_ids, tolerance=tolerance).where(
        "NOT kept"
    )
    return filter_by_keys(documents, _key(), rejected.select("key"), "left_anti")
