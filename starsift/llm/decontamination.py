"""Finds benchmark passages in training documents by winnowing, with built-in functions only.

Every run of ``gram`` words is hashed, and of each ``span - gram + 1`` consecutive hashes the least is kept as a
fingerprint. Two texts that share ``span`` words share such a run of hashes, and so a fingerprint. Fingerprints
are joined, and each hit is extended word by word in both directions, which also rules out hash collisions.
(Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting", 2003.)
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    array_position,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    explode_outer,
    flatten,
    get,
    least,
    lit,
    pmod,
    regexp_extract_all,
    reverse,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from starsift.functions.arrays import evaluated_once
from starsift.llm.staging import document_key, filter_by_keys, staged, text_or_empty
from starsift.operators.joins import MAX_BROADCAST_BYTES, join_lookup

# A word is a run of digits, small ASCII letters and characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SPAN_WORDS = 10
GRAM_WORDS = 5
# The bitmap of the benchmark's fingerprints has at most this many rows of 64 bits, whatever the benchmark's size.
BITMAP_ROWS = 1 << 21


def _words() -> Column:
    return regexp_extract_all(
        translate(text_or_empty(), ascii_uppercase, ascii_lowercase), lit(WORD), 0
    )


def _winnow_fingerprints(texts: DataFrame, gram: int) -> DataFrame:
    """Winnow the column ``words`` so that every run of ``span`` words holds a fingerprint.

    Each fingerprint comes with the words that such a run could cover: those ``before`` it, nearest first, and
    those from it ``onward``. The ``first`` row of a text is marked; a text that is too short has only that one.
    """
    words, span, hashes, start = map(col, ("words", "span", "hashes", "start"))
    width = span - least(span, lit(gram)) + 1

    def gram_hash(word: Column, index: Column) -> Column:
        return xxhash64(
            span,
            word,
            *[when(span > step, get(words, index + step)) for step in range(1, gram)],
        )

    starts = when(size(words) >= span, sequence(lit(0), size(words) - span))
    windows = texts.withColumn("hashes", transform(words, gram_hash)).withColumn(
        "start", explode_outer(starts)
    )

    # The minimum can only move if the hash that just left the window, or the one that just entered, is the least.
    first = coalesce(start == 0, lit(True))
    changed = least(get(hashes, start - 1), get(hashes, start + width - 1))
    moved = coalesce(
        changed <= array_min(F.slice(hashes, start + 1, width - 1)), lit(True)
    )

    window = F.slice(hashes, start + 1, width)
    position = (start + array_position(window, array_min(window)) - 1).cast("int")
    reach = least(position, width - 1)
    found = {
        "first": first,
        "fingerprint": array_min(window),
        "position": position,
        "before": reverse(F.slice(words, position - reach + 1, reach)),
        "onward": F.slice(words, position + 1, span),
    }
    return (
        windows.where(first | moved).withColumns(found).drop("words", "hashes", "start")
    )


def _prefilter_by_bitmap(fingerprints: DataFrame, items: DataFrame) -> DataFrame:
    """The first row of each text, and the fingerprints that a bitmap of those of the ``items`` does not rule out."""
    row = pmod(shiftright("fingerprint", 6), lit(BITMAP_ROWS))
    bit = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod("fingerprint", lit(64)).cast("int")
    )
    bitmap = items.groupBy(row.alias("row")).agg(bit_or(bit).alias("bits"))
    marked = fingerprints.withColumn("row", row).join(broadcast(bitmap), "row", "left")
    return marked.where(col("first") | (col("bits").bitwiseAND(bit) != 0)).drop(
        "row", "bits"
    )


def _common_prefix_length(ours: str, theirs: str, limit: int) -> Column:
    """How many leading words two lists of at most ``limit`` words have in common."""
    same = [
        coalesce(get(ours, index) == get(theirs, index), lit(False))
        for index in range(limit)
    ]
    return coalesce(
        *[when(~agrees, index) for index, agrees in enumerate(same)], lit(limit)
    )


def _runs(positions: Column) -> Column:
    """Ascending positions as ranges from ``start`` to before ``end``."""
    starts = F.filter(
        positions, lambda at, index: ~get(positions, index - 1).eqNullSafe(at - 1)
    )
    lasts = F.filter(
        positions, lambda at, index: ~get(positions, index + 1).eqNullSafe(at + 1)
    )
    return zip_with(
        starts,
        lasts,
        lambda start, last: struct(start.alias("start"), (last + 1).alias("end")),
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    span: int = SPAN_WORDS,
    gram: int = GRAM_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Every word of every document that lies in a run of ``span`` words of a ``benchmark`` item.

    An item (``item_id``, ``text``) of fewer words has to occur whole, and one without words matches nothing.
    Returns ``key``, ``doc_id``, ``n_words``, ``n_hit``, the sorted ``item_ids``, the hit ``spans`` as ranges of
    word positions, and ``contaminated``. Rows equal in id and text give one result row. An item without an id
    contaminates but is not listed. A null text has no words, and a long one is searched whole. Other columns are
    ignored. No documents give no rows, and no items no hits.

    Texts are never shuffled. If the benchmark's fingerprints measure too large to broadcast, the few fingerprints
    of the documents that pass a bitmap of them are shuffled instead, with the common ones salted.
    """
    if not 1 <= gram <= span:
        raise ValueError("gram must lie between 1 and span")
    items = benchmark.select("item_id", evaluated_once(_words()).alias("words")).where(
        size("words") > 0
    )
    items = _winnow_fingerprints(
        items.withColumn("span", least(size("words"), lit(span))), gram
    )
    items = items.withColumnsRenamed({"before": "item_before", "onward": "item_onward"})
    items = staged(items.drop("first", "position").distinct())
    # Shorter items need narrower windows, so documents are winnowed once for each of at most ``span`` lengths.
    lengths = items.agg(collect_set("span")).first()[0] or [span]

    texts = documents.select(
        document_key("text").alias("key"), "doc_id", _words().alias("words")
    )
    texts = texts.withColumn("n_words", size("words")).withColumn(
        "span", explode_outer(lit(lengths))
    )
    plausible = _prefilter_by_bitmap(_winnow_fingerprints(texts, gram), items)
    pairs = join_lookup(
        plausible,
        items.drop("span"),
        "fingerprint",
        "left",
        col("key"),
        max_broadcast_bytes,
    )

    start = col("position") - _common_prefix_length(
        "before", "item_before", span - gram
    )
    end = col("position") + _common_prefix_length("onward", "item_onward", span)
    is_hit = col("end") - col("start") >= col("span")
    hits = (
        pairs.select(
            "key",
            "doc_id",
            "n_words",
            "span",
            "item_id",
            start.alias("start"),
            end.alias("end"),
        )
        .groupBy("key", "doc_id", "n_words")
        .agg(
            collect_set(when(is_hit, struct("start", "end"))).alias("hits"),
            sort_array(collect_set(when(is_hit, col("item_id")))).alias("item_ids"),
        )
    )
    positions = flatten(
        transform("hits", lambda hit: sequence(hit["start"], hit["end"] - 1))
    )
    return hits.withColumn("positions", sort_array(array_distinct(positions))).select(
        "key",
        "doc_id",
        col("n_words").cast("bigint"),
        size("positions").cast("bigint").alias("n_hit"),
        "item_ids",
        _runs(col("positions")).alias("spans"),
        (size("positions") > 0).alias("contaminated"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, span: int = SPAN_WORDS
) -> DataFrame:
    """The rows of ``documents``, unchanged, that share no run of ``span`` words with the benchmark."""
    found = find_contamination(documents, benchmark, span, min(GRAM_WORDS, span))
    return filter_by_keys(
        documents,
        document_key("text"),
        staged(found.where("contaminated").select("key")),
        "left_anti",
    )
