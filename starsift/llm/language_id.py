"""Language identification by finding the language whose Zstandard dictionary compresses a text best.

Each dictionary is raw content: concatenated passages of a known language. Texts are normalised to lower-case
letters and compressed in short chunks, because in a long text, matches within the text itself would outweigh
dictionary matches. Every chunk of every text is scored.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    row_number,
    sort_array,
    struct,
    when,
)

from starsift.llm.staging import text_or_empty
from starsift.llm.workers import once_per_worker
from starsift.session import pickle_module_by_value

pickle_module_by_value(__name__)

UNDETERMINED = "und"
DICTIONARY_BYTES = 64 << 10
PASSAGE_BYTES = 256
CHUNK_BYTES = 2 << 10
MAX_LANGUAGES = 500
# To be accepted, a prediction must beat the second-best compressed size by this fraction, and so by at least a byte.
MIN_MARGIN = 0.02
LEVEL, MIN_MATCH = 5, 4

# Very short inputs are stored uncompressed with any dictionary. Compressible padding makes matches affect the size.
_PADDING = bytes(48)
_KEEP_LETTERS = bytes(
    value if value >= 0x80 or chr(value).isalpha() else ord(" ") for value in range(256)
)
_PASSAGE_SCHEMA = pa.schema(
    {"lang": pa.string(), "draw": pa.int64(), "passage": pa.binary()}
)
_PREDICTION_TYPE = pa.struct(
    {"best_lang": pa.string(), "margin": pa.float64(), "confidence": pa.float64()}
)


def _chunk_text(text: str, size: int) -> list[bytes]:
    """Normalise a text to lower-case words and split it into ``size``-byte chunks. Text without letters has none."""
    if not any(map(str.isalpha, text)):
        return []
    data = b" ".join(
        [b"", *text.lower().encode().translate(_KEEP_LETTERS).split(), b""]
    )
    return [data[start : start + size] for start in range(0, len(data), size)]


def _sample_passages(
    batches: Iterator[pa.RecordBatch], sample_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ``sample_size`` distinct passages with the smallest hashes for each language in a partition."""
    samples: dict[str, dict[int, bytes]] = defaultdict(dict)
    for batch in batches:
        for language, text in zip(batch["lang"].to_pylist(), batch["text"]):
            passages = _chunk_text(text.as_py(), PASSAGE_BYTES)
            samples[language].update(
                (xxhash.xxh3_64_intdigest(passage) >> 1, passage)
                for passage in passages
            )
            if len(samples[language]) > 8 * sample_size:
                samples[language] = dict(
                    heapq.nsmallest(sample_size, samples[language].items())
                )
    for language, passages in samples.items():
        hashes = heapq.nsmallest(sample_size, passages)
        yield pa.record_batch(
            [[language] * len(hashes), hashes, [passages[h] for h in hashes]],
            schema=_PASSAGE_SCHEMA,
        )


class _CompressionClassifier:
    """Per-worker classifier with one compressor for each language."""

    def __init__(self, dictionaries: dict[str, bytes]) -> None:
        self._languages = list(dictionaries)
        max_dict_size = max(map(len, dictionaries.values()), default=0)
        params = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, source_size=CHUNK_BYTES, dict_size=max_dict_size, min_match=MIN_MATCH
        )
        self._compressors = []
        for language in self._languages:
            dictionary = zstandard.ZstdCompressionDict(
                dictionaries[language], zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=params)
            self._compressors.append(
                zstandard.ZstdCompressor(
                    dict_data=dictionary, compression_params=params
                )
            )

    def guess(self, text: str) -> tuple[str, float, float]:
        chunks = [chunk + _PADDING for chunk in _chunk_text(text, CHUNK_BYTES)]
        if not chunks or not self._languages:
            return UNDETERMINED, 0.0, 0.0
        sizes = [
            sum(map(len, map(compressor.compress, chunks)))
            for compressor in self._compressors
        ]
        best_size, *other_sizes = sorted(sizes)
        margin = 1 - best_size / other_sizes[0] if other_sizes else 1.0
        confidence = 1 / (1 + sum(0.5 ** (size - best_size) for size in other_sizes))
        return self._languages[sizes.index(best_size)], margin, confidence


@dataclass(frozen=True)
class LanguageModel:
    """A raw-content dictionary for each language, ordered from most to least common language."""

    dictionaries: dict[str, bytes]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        dictionary_bytes: int = DICTIONARY_BYTES,
        max_languages: int = MAX_LANGUAGES,
    ) -> LanguageModel:
        """Build dictionaries from ``text`` and ``lang``, ignoring rows with a null language or no letters.

        Each dictionary is a hash-based sample of at most ``dictionary_bytes`` from the language's distinct
        passages, so it is unaffected by duplicates and partitioning. Raises ValueError if there are more than
        ``max_languages`` languages, which bounds the data collected and broadcast.
        """
        sample_size = max(dictionary_bytes // PASSAGE_BYTES, 1)
        labelled = documents.where(col("lang").isNotNull()).select(
            "lang", text_or_empty().alias("text")
        )
        passages = labelled.mapInArrow(
            lambda batches: _sample_passages(batches, sample_size),
            "lang string, draw long, passage binary",
        )
        ranked = passages.distinct().withColumn(
            "rank", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        sorted_passages = sort_array(collect_list(struct("draw", "passage")))["passage"]
        # The mean gap between a language's smallest hashes shrinks as its number of passages grows.
        mean_gap = F.max("draw") / count("*")
        samples = (
            ranked.where(col("rank") <= sample_size)
            .groupBy("lang")
            .agg(mean_gap, sorted_passages)
            .take(max_languages + 1)
        )
        if len(samples) > max_languages:
            raise ValueError(
                f"The column lang holds more than {max_languages} languages"
            )
        samples.sort(key=lambda sample: (sample[1], sample[0]))
        return cls(
            {
                language: b"".join(sampled_passages)
                for language, _, sampled_passages in samples
            }
        )

    def identify(
        self, documents: DataFrame, min_margin: float = MIN_MARGIN
    ) -> DataFrame:
        """Add ``best_lang``, its ``margin`` and ``confidence``, and the accepted ``language``.

        ``best_lang`` has the smallest compressed size, with ties going to the most common language. ``margin`` is
        the relative size reduction over the second best. For ``confidence``, each byte saved doubles the odds.
        ``language`` is ``und`` if the margin is below ``min_margin``. If the text has no letters or the model is
        empty, both language columns are ``und`` and both scores are zero.

        All rows, including duplicates, and all other columns are preserved. Existing columns with these four
        names are overwritten.
        """
        dictionaries = self.dictionaries
        get_classifier = once_per_worker(
            documents.sparkSession, lambda: _CompressionClassifier(dictionaries)
        )

        @arrow_udf("best_lang string, margin double, confidence double")
        def predict_language(texts: pa.Array) -> pa.Array:
            return pa.array(
                [get_classifier().guess(text.as_py()) for text in texts],
                _PREDICTION_TYPE,
            )

        prediction = predict_language(text_or_empty())
        language = when(
            prediction["margin"] >= min_margin, prediction["best_lang"]
        ).otherwise(UNDETERMINED)
        return documents.withColumns(
            {
                **{name: prediction[name] for name in _PREDICTION_TYPE.names},
                "language": language,
            }
        )
