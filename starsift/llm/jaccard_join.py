"""Clusters documents by the Jaccard similarity of their word shingles, with no false negatives.

1. **Filter.** Each set gets one signature per segment (see :mod:`starsift.llm.segments`). A set with more unshared
   signatures than its maximum allowed distance cannot have a match. This prunes most of a corpus.
2. **Index.** The remaining sets are deduplicated. Each segment is indexed in full and with each single shingle deleted.
3. **Allocate.** A set that may differ by ``d`` shingles needs ``d + 1`` probes. Each segment provides two: one for
   exact matches and one for segments at distance one. The set uses the probes with the shortest posting lists,
   which skips passages shared by many documents.
4. **Verify.** Each set is compared with its pivot, the most central set found by its probes. A near-duplicate
   cluster is therefore connected with one comparison per member. The remaining candidates are compared in
   tiles of bounded size, which return only the edges of a spanning forest.

Hot signatures are pre-aggregated, or split across tasks by adaptive query execution.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_union,
    arrow_udf,
    bitwise_not,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from starsift.functions.arrays import array_literal
from starsift.llm.components import connected_components
from starsift.llm.segments import Partitioning, shingle_set
from starsift.llm.set_tiles import LEFT, RIGHT, spanning_links
from starsift.llm.staging import (
    document_key,
    join_totals,
    filter_by_keys,
    staged,
    text_or_empty,
)
from starsift.llm.workers import slices
from starsift.operators.joins import join_lookup
from starsift.session import pickle_module_by_value
from starsift.sources.folders import Folder

pickle_module_by_value(__name__)

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Target number of shingles per tile side. Each set counts as its own size plus SET_OVERHEAD.
BLOCK_SHINGLES = 1 << 18
SET_OVERHEAD = 256

_BAND = pa.struct(
    {"band": pa.int32(), "distance": pa.int32(), "signatures": pa.list_(pa.int64())}
)
_SKETCH = pa.struct(
    {"size": pa.int64(), "digest": pa.binary(), "bands": pa.list_(_BAND)}
)
SKETCH = "size long, digest binary, bands array<struct<band: int, distance: int, signatures: array<long>>>"
_POSTING = pa.schema(
    {
        "entry": pa.int64(),
        "segment": pa.int64(),
        "signature": pa.int64(),
        "whole": pa.bool_(),
    }
)
POSTING = "entry long, segment long, signature long, whole boolean"
# Each shingle expands to several index rows, so indexing tasks get much less data than a typical input split.
SHINGLES_PER_TASK = 1 << 18
SHINGLES_PER_BATCH = 1 << 15


def _build_band_entries(
    documents: DataFrame, width: int, partitioning: Partitioning
) -> DataFrame:
    """Return one row per document and band, with a unique ``entry`` id. ``place`` 0 represents the document itself."""

    def compute_sketch(text: bytes) -> tuple:
        shingles = shingle_set(text, width)
        if not len(shingles):
            return 0, None, [(None, None, [])]
        bands = partitioning.bands(len(shingles))
        bands = [
            (band, distance, partitioning.signatures(shingles, band)[0])
            for band, distance in bands
        ]
        return len(shingles), xxhash.xxh3_128_digest(shingles), bands

    @arrow_udf(SKETCH)
    def sketch_udf(texts: pa.Array) -> pa.Array:
        return pa.array([compute_sketch(text.as_py()) for text in texts], _SKETCH)

    sketches = documents.select(
        "key", "doc_id", sketch_udf("text").alias("sketch")
    ).select("key", "doc_id", "sketch.*")
    entries = sketches.select(
        "key",
        "doc_id",
        "size",
        "digest",
        posexplode_outer("bands").alias("place", "band"),
    )
    return entries.select(
        monotonically_increasing_id().alias("entry"), *entries.columns[:-1], "band.*"
    )


def _filter_candidates(entries: DataFrame) -> DataFrame:
    """Return a representative ``key``, the ``digest`` and the unpruned ``bands`` of each distinct candidate set."""
    signatures = entries.select("entry", explode("signatures").alias("signature"))
    signature_counts = signatures.groupBy("signature").agg(
        count("*").alias("holders"), F.min("entry").alias("entry")
    )
    unique_counts = signature_counts.where(col("holders") == 1).groupBy("entry").count()
    candidates = entries.join(unique_counts, "entry", "left").where(
        coalesce("count", lit(0)) <= col("distance")
    )
    deduplicated = candidates.groupBy("digest", "band", "distance").agg(
        *[F.min(name).alias(name) for name in ("entry", "key")]
    )
    bands = collect_list(struct("entry", "band", "distance")).alias("bands")
    return deduplicated.groupBy("digest").agg(
        F.min("key").alias("key"), F.min("entry").alias("set"), bands
    )


def _build_shingle_sets(
    documents: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Compute ``shingles`` for each candidate ``set``. Only these are stored; the rest are cheaper to recompute."""

    @arrow_udf("array<long>")
    def shingles_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [shingle_set(text.as_py(), width) for text in texts], pa.list_(pa.int64())
        )

    candidate_docs = join_lookup(
        documents, candidates.select("key", "set", "bands"), "key", "inner", col("key")
    )
    sets = candidate_docs.dropDuplicates(["set"]).select(
        "set", "bands", shingles_udf("text").alias("shingles")
    )
    return sets.withColumn("size", size("shingles"))


def _build_postings(sets: DataFrame, partitioning: Partitioning) -> DataFrame:
    """Build the inverted index of full-segment signatures (``whole``) and their single-shingle deletion variants."""

    def build_entry_postings(
        entry: int, band: int, shingles: np.ndarray
    ) -> list[np.ndarray]:
        full_signatures, segments = partitioning.signatures(shingles, band)
        positions = np.arange(len(full_signatures) + len(shingles))
        return [
            np.full(len(positions), entry),
            np.concatenate([positions[: len(full_signatures)], segments]),
            np.concatenate([full_signatures, full_signatures[segments] - shingles]),
            positions < len(full_signatures),
        ]

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["shingles"].value_lengths().to_numpy()
            for chunk in (batch[rows] for rows in slices(sizes, SHINGLES_PER_BATCH)):
                postings = [
                    build_entry_postings(
                        band["entry"], band["band"], shingles.values.to_numpy()
                    )
                    for bands, shingles in zip(
                        chunk["bands"].to_pylist(), chunk["shingles"]
                    )
                    for band in bands
                ]
                yield pa.record_batch(
                    [np.concatenate(column) for column in zip(*postings)],
                    schema=_POSTING,
                )

    num_partitions = (sets.agg(F.sum("size")).first()[0] or 0) // SHINGLES_PER_TASK + 1
    return (
        sets.select("bands", "shingles")
        .repartition(num_partitions)
        .mapInArrow(index_partition, POSTING)
    )


def _posting_list_lengths(postings: DataFrame) -> DataFrame:
    """Count full-segment and deletion postings per signature, keeping only signatures that can produce a match."""
    counts = (
        count_if("whole").alias("wholes"),
        count_if(~col("whole")).alias("shortened"),
    )
    return (
        postings.groupBy("signature")
        .agg(*counts)
        .where("wholes > 0 AND wholes + shortened > 1")
    )


def _posting_list_key(signature: Column, whole: Column | bool) -> Column:
    return xxhash64(signature, lit(whole))


def _allocate_probes(
    postings: DataFrame, lengths: DataFrame, sets: DataFrame, partitioning: Partitioning
) -> DataFrame:
    """Select the lowest-cost probes for each ``set`` and band.

    Returns the posting lists to probe (``probes``), those containing the set (``lists``) and a centrality score
    (``central``). Sets whose probes find no other set are dropped. This is safe because both sets of a similar
    pair always find each other.
    """
    whole = col("whole")
    signature = col("signature")
    segments = (
        postings.join(lengths, "signature")
        .repartition("entry")
        .groupBy("entry", "segment")
        .agg(
            F.sum(when(whole, col("wholes") - 1).otherwise(0)).alias("equal"),
            F.sum(when(whole, col("shortened")).otherwise(col("wholes"))).alias(
                "one_away"
            ),
            collect_list(
                when(whole & (col("wholes") > 1), _posting_list_key(signature, True))
            ).alias("equal_lists"),
            collect_list(
                when(col("shortened") > 0, _posting_list_key(signature, ~whole))
            ).alias("one_away_lists"),
            collect_list(_posting_list_key(signature, whole)).alias("lists"),
        )
    )

    def build_probe(cost: Column, level: int, lists_col: str) -> Column:
        return struct(
            cost.alias("cost"),
            lit(level).alias("level"),
            "segment",
            col(lists_col).alias("lists"),
        )

    # A segment's distance-one probe requires its exact-match probe, so it must never sort ahead of it.
    probe_options = array(
        build_probe(col("equal"), 1, "equal_lists"),
        build_probe(greatest("equal", "one_away"), 2, "one_away_lists"),
    )
    entries = segments.groupBy("entry").agg(
        sort_array(flatten(collect_list(probe_options))).alias("offers"),
        flatten(collect_list("lists")).alias("lists"),
        F.sum("equal").alias("equal"),
    )
    # Segments that match no other set are absent from ``offers``, and each counts as two zero-cost probes.
    segment_count = get(array_literal(partitioning.segments, "bigint"), "band")
    num_probes = col("distance") + 1 - (2 * segment_count - size("offers"))
    probes = flatten(
        F.slice("offers", 1, greatest(num_probes, lit(0)).cast("int"))["lists"]
    )
    allocations = entries.join(sets.select("set", inline("bands")), "entry").select(
        "set",
        probes.alias("probes"),
        "lists",
        (col("equal") / segment_count).alias("central"),
    )
    return allocations.where(size("probes") > 0)


def _is_similar(threshold: Fraction) -> Column:
    """Check whether ``shingles`` and ``theirs`` meet the Jaccard threshold, using integer arithmetic."""
    overlap = size(array_intersect("shingles", "theirs")).cast("bigint")
    total_size = size("shingles").cast("bigint") + size("theirs")
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= total_size * threshold.numerator
    )


def _compare_with_pivots(
    allocations: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compare each set with its pivot, returning ``set``, ``shingles``, ``size``, ``pivot`` and a ``similar`` flag."""
    members = allocations.select(
        explode("lists").alias("list"), struct("central", "set").alias("rank")
    )
    leaders = members.groupBy("list").agg(F.max("rank").alias("rank"))
    probed_ranks = join_totals(
        allocations.select("set", explode("probes").alias("list")), leaders, "list"
    ).drop("list")
    self_ranks = allocations.select("set", struct("central", "set").alias("rank"))
    pivots = (
        probed_ranks.union(self_ranks)
        .groupBy("set")
        .agg(F.max("rank")["set"].alias("pivot"))
    )

    pivot_sets = sets.select(col("set").alias("pivot"), col("shingles").alias("theirs"))
    pairs = pivots.join(sets, "set").join(pivot_sets, "pivot")
    return pairs.select(
        "set", "shingles", "size", "pivot", _is_similar(threshold).alias("similar")
    )


def _group_id() -> Column:
    """Return one of two group ids per pivot: even for sets similar to the pivot, odd for the rest."""
    return col("pivot") * 2 + (~col("similar")).cast("int")


def _candidate_group_pairs(grouped: DataFrame) -> DataFrame:
    """Return group pairs (``left <= right``) where each group probes a posting list containing a set of the other."""
    probes = grouped.select(
        col("group").alias("source"), explode("probes").alias("list")
    ).distinct()
    members = grouped.select(
        col("group").alias("target"), explode("lists").alias("list")
    ).distinct()
    matches = probes.join(members, "list")
    pairs = matches.groupBy(
        least("source", "target").alias("left"),
        greatest("source", "target").alias("right"),
    )
    is_mutual = bool_or(col("source") <= col("target")) & bool_or(
        col("source") >= col("target")
    )
    return pairs.agg(is_mutual.alias("mutual")).where("mutual").drop("mutual")


def _assign_blocks(
    members: DataFrame, group_pairs: DataFrame, block_size: int
) -> DataFrame:
    """Assign each candidate ``group`` a ``pool``, a ``first`` block within that pool and a number of ``blocks``.

    A large group gets its own pool. Small groups are pooled by the largest group in their candidate pairs, so a
    near-duplicate cluster with many groups produces a few tiles instead of one per pair.
    """
    weight = F.sum(col("size") + SET_OVERHEAD).alias("weight")
    sizes = members.groupBy("group").agg(weight, count("*").alias("sets"))
    endpoints = array("left", "right")
    adjacency = group_pairs.withColumn("source", explode(endpoints)).select(
        "source", explode(endpoints).alias("group")
    )
    largest = (
        join_totals(adjacency, sizes, "group")
        .groupBy("source")
        .agg(F.max(struct("weight", "group"))["group"])
    )

    is_small = col("weight") <= block_size / 2
    pool = when(is_small, bitwise_not("largest")).otherwise(col("group"))
    pooled = sizes.join(largest.toDF("group", "largest"), "group").withColumn(
        "pool", pool
    )
    pools = pooled.groupBy("pool").agg(
        ceil(F.sum("weight") / block_size).alias("blocks")
    )
    return join_totals(pooled, pools, "pool").select(
        "group",
        "pool",
        when(is_small, pmod(xxhash64("group"), "blocks")).otherwise(0).alias("first"),
        when(is_small, 1).otherwise(least("blocks", "sets")).alias("blocks"),
    )


def _block_key(offset: Column) -> Column:
    return struct("pool", (col("first") + offset).alias("number"))


def _build_tiles(group_pairs: DataFrame, layout: DataFrame) -> DataFrame:
    """Expand group pairs into tiles of one or two blocks, returning the ``sides`` for each ``tile`` and ``block``."""
    for side in ("left", "right"):
        joined = group_pairs.join(layout.withColumnRenamed("group", side), side)
        exploded = joined.withColumn(
            "number", explode(sequence(lit(0), col("blocks") - 1))
        )
        group_pairs = (
            exploded.withColumn(side, _block_key(col("number")))
            .select("left", "right")
            .distinct()
        )
    tiles = group_pairs.select(
        sort_array(array_distinct(array("left", "right"))).alias("tile")
    ).distinct()
    sides = (
        when(size("tile") == 1, LEFT | RIGHT)
        .when(col("place") == 0, LEFT)
        .otherwise(RIGHT)
    )
    return tiles.select("tile", posexplode("tile").alias("place", "block")).withColumn(
        "sides", sides
    )


def _find_similarity_edges(
    allocations: DataFrame,
    comparisons: DataFrame,
    threshold: Fraction,
    block_size: int,
    folder: Folder,
) -> DataFrame:
    """Return edges between sets that yield the same connected components as the full similarity graph."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        return spanning_links(tile, threshold)

    node = when(col("similar"), col("pivot")).otherwise(col("set"))
    members = comparisons.select(
        "set", "shingles", "size", _group_id().alias("group"), node.alias("node")
    )
    # Groups with an even id are already connected through their pivot, so they need no self-comparison.
    candidate_pairs = _candidate_group_pairs(
        allocations.join(members.select("set", "group"), "set")
    )
    group_pairs = staged(candidate_pairs.where("left < right OR left % 2 = 1"), folder)
    layout = staged(_assign_blocks(members, group_pairs, block_size), folder)
    block_members = members.join(layout, "group").withColumn(
        "block", _block_key(pmod(xxhash64("set"), "blocks"))
    )
    tile_members = block_members.join(_build_tiles(group_pairs, layout), "block")
    tiles = tile_members.select("tile", "sides", "node", "shingles").groupBy("tile")
    return tiles.applyInArrow(verify_tile, "node long, other long").union(
        members.where("node != set").select("set", "node")
    )


class _CandidateTables(NamedTuple):
    """Intermediate tables built before verification, and the ``folder`` they are staged in."""

    entries: DataFrame
    screened: DataFrame
    sets: DataFrame
    allocated: DataFrame
    threshold: Fraction
    folder: Folder


@contextmanager
def _stage_candidates(
    documents: DataFrame, width: int, threshold: float
) -> Iterator[_CandidateTables]:
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "threshold must lie above 0 and up to 1, and width be at least 1"
        )
    partitioning = Partitioning(Fraction(threshold).limit_denominator(10**6))
    texts = documents.select(
        document_key("text").alias("key"),
        "doc_id",
        text_or_empty().cast("binary").alias("text"),
    )

    with Folder.temporary(documents.sparkSession, "jaccard") as folder:
        entries = staged(_build_band_entries(texts, width, partitioning), folder)
        candidates = staged(_filter_candidates(entries), folder)
        sets = staged(_build_shingle_sets(texts, candidates, width), folder)
        postings = _build_postings(sets, partitioning)
        allocations = staged(
            _allocate_probes(
                postings,
                staged(_posting_list_lengths(postings), folder),
                sets,
                partitioning,
            ),
            folder,
        )
        yield _CandidateTables(
            entries, candidates, sets, allocations, partitioning.threshold, folder
        )


def _with_class_representative(entries: DataFrame, classes: DataFrame) -> DataFrame:
    """Return each document with its ``class``, class representative (``first``) and class size (``members``).

    Documents whose digest is not in ``classes`` get a singleton class.
    """
    rows = entries.where(col("place") == 0).join(classes, "digest", "left")
    rows = rows.select(
        "key", "doc_id", "size", coalesce("class", "entry").alias("class")
    )
    representative = F.min(struct(col("doc_id").isNull(), "doc_id", "key")).alias(
        "first"
    )
    return join_totals(
        rows,
        rows.groupBy("class").agg(representative, count("*").alias("members")),
        "class",
    )


def similar_pairs(
    documents: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the mapping from documents to sets.

    A set is identified by ``class_key``, the key of its representative row. Each pair appears once, as ``class_key``,
    ``other_key`` and ``jaccard``. The mapping has ``key``, ``doc_id`` and ``class_key``. Exact duplicates add no pairs,
    but a near-duplicate cluster adds quadratically many; :func:`find_near_duplicates` avoids materializing them.
    """
    with _stage_candidates(documents, width, threshold) as tables:
        classes = _with_class_representative(
            tables.entries, tables.screened.select("digest", col("set").alias("class"))
        )
        rows = staged(
            classes.select(
                "key", "doc_id", "class", col("first.key").alias("class_key")
            )
        )
        class_keys = (
            rows.where("key = class_key")
            .select(col("class").alias("set"), "class_key")
            .distinct()
        )
        left_sets = tables.sets.join(class_keys, "set").select(
            "set", "class_key", "shingles"
        )

        candidates = _candidate_group_pairs(
            tables.allocated.withColumnRenamed("set", "group")
        ).where("left < right")
        right_sets = left_sets.toDF("other", "other_key", "theirs")
        pairs = (
            candidates.toDF("set", "other")
            .join(left_sets, "set")
            .join(right_sets, "other")
        )
        jaccard = size(array_intersect("shingles", "theirs")) / size(
            array_union("shingles", "theirs")
        )
        edges = pairs.where(_is_similar(tables.threshold)).select(
            "class_key", "other_key", jaccard.alias("jaccard")
        )
        return staged(edges), rows.drop("class")


def find_near_duplicates(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Assign each document to a connected component of near-duplicates.

    Returns ``key``, ``doc_id``, ``n_shingles``, ``component_id``, ``component_size`` and ``is_first``.
    Documents are connected if their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``threshold``; shingles are compared by 64-bit hash. ``component_id`` is the smallest id in the component, or null
    if all ids are null. ``is_first`` flags the document with that id, with ties broken by the smallest key.

    A text shorter than ``width`` words is a single shingle. Null texts and texts with no words match nothing, and
    long texts are not truncated. Duplicate rows each get a result row. Other columns are ignored, and empty input
    produces no rows.
    """
    with _stage_candidates(documents, width, threshold) as (
        entries,
        candidates,
        sets,
        allocations,
        exact_threshold,
        folder,
    ):
        comparisons = staged(
            _compare_with_pivots(allocations, sets, exact_threshold), folder
        )
        edges = staged(
            _find_similarity_edges(
                allocations, comparisons, exact_threshold, block, folder
            ),
            folder,
        )
        components = candidates.join(
            connected_components(edges, folder).withColumnRenamed("node", "set"),
            "set",
            "left",
        )
        classes = components.select(
            "digest", coalesce("component", "set").alias("class")
        )
        result = _with_class_representative(entries, classes).select(
            "key",
            "doc_id",
            col("size").alias("n_shingles"),
            col("first.doc_id").alias("component_id"),
            col("members").alias("component_size"),
            (col("key") == col("first.key")).alias("is_first"),
        )
        return staged(result)


def drop_near_duplicates(
    documents: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the row with the smallest id from each near-duplicate cluster, unchanged.

    Null ids sort last. Rows with the same id and text are deduplicated, but texts with no words are all kept.
    """
    key = document_key("text")
    duplicates = find_near_duplicates(documents, width, threshold).where(
        col("component_size") > 1
    )
    duplicate_keys = staged(
        duplicates.groupBy("key", "is_first").count().where("NOT is_first OR count > 1")
    )
    unique_docs = filter_by_keys(
        documents, key, duplicate_keys.select("key"), "left_anti"
    )
    tied_keys = duplicate_keys.where("is_first").select("key")
    if tied_keys.isEmpty():
        return unique_docs
    # Rows with the same id and text share a key, so shuffle only those rows to keep one per key.
    tied_rows = filter_by_keys(documents, key, tied_keys, "left_semi").select(
        struct("*").alias("row"), key.alias("key")
    )
    return unique_docs.union(tied_rows.dropDuplicates(["key"]).select("row.*"))
