"""Euclidean similarity join for sparse vectors, using prefix filtering to avoid a cross join.

A vector's *mass* is its squared L2 norm. Any mass in buckets that the other vector lacks contributes in
full to their squared distance, so each vector has a *budget*: an upper bound on its unmatched mass.

With buckets sorted by ascending frequency, the first bucket that two vectors share must occur before
either exceeds its budget. Each vector is therefore indexed by its first few buckets, and only vectors in
the same posting list are compared. This is the prefix filter of Bayardo, Ma and Srikant, "Scaling Up All
Pairs Similarity Search" (WWW 2007).

With a fixed number of buckets, these groups would grow with the table. Oversized groups are therefore split
on the second shared bucket, then the third, by the same argument. Finally, large groups are sliced and small
ones packed into tiles of bounded size. No pair within the budgets is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    try_divide,
    when,
    xxhash64,
)

from starsift.functions.arrays import count_below
from starsift.operators.joins import join_lookup
from starsift.operators.sampling import union_all
from starsift.operators.tiles import close_pairs
from starsift.session import materialize

# Approximate cost of one extra posting, measured in vector comparisons.
COMPARISONS_PER_POSTING = 5_000
MAX_SHARED_BUCKETS = 5

# Tolerance added to budgets so that rounding errors can add a posting but never drop one.
BUDGET_MARGIN = 1e-4
TILE_SIDE = 5_000
# Groups smaller than this share a tile, since the per-tile overhead outweighs their comparisons.
MIN_TILE_VECTORS = 300


def _rank_buckets_by_frequency(vectors: DataFrame) -> np.ndarray:
    """Return each bucket's rank by ascending frequency, indexed by bucket."""
    counts = (
        vectors.select(explode("buckets").alias("bucket"))
        .groupBy("bucket")
        .count()
        .toArrow()
    )
    buckets = counts["bucket"].to_numpy()
    ranks = np.zeros(buckets.max(initial=0) + 1, dtype=int)
    ranks[buckets[np.lexsort((buckets, counts["count"].to_numpy()))]] = np.arange(
        len(buckets)
    )
    return ranks


def _sort_buckets_by_frequency(vectors: DataFrame) -> DataFrame:
    """Sort each vector's buckets by ascending frequency and add the cumulative mass as ``running_mass``."""
    ranks = _rank_buckets_by_frequency(vectors)
    field_names = ["buckets", "values", "running_mass"]

    def reorder(bucket_lists: pa.Array, value_lists: pa.Array) -> pa.Array:
        lengths = bucket_lists.value_lengths().to_numpy()
        offsets = np.append(0, lengths.cumsum())
        row_indices = np.repeat(np.arange(len(lengths)), lengths)
        buckets = bucket_lists.flatten().to_numpy()
        values = value_lists.flatten().to_numpy()
        order = np.argsort(row_indices * len(ranks) + ranks[buckets])
        cum_mass = np.append(0, np.cumsum(values[order] ** 2, dtype=np.longdouble))
        columns = [
            buckets[order],
            values[order],
            (cum_mass[1:] - cum_mass[offsets[row_indices]]).astype(float),
        ]
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(offsets, column) for column in columns],
            field_names,
        )

    reorder_udf = arrow_udf(
        reorder, "buckets array<int>, values array<double>, running_mass array<double>"
    )
    return vectors.select(
        *vectors.drop(*field_names).columns,
        inline(array(reorder_udf("buckets", "values"))),
    )


def _with_prefix_choices(postings: DataFrame) -> DataFrame:
    """Add ``choices``, the number of candidates for the next shared bucket. "No further bucket" counts as the last."""
    prefix_length = 1 + count_below(
        col("running_mass"), col("shared_mass") + col("budget") + BUDGET_MARGIN
    )
    return postings.withColumn("choices", greatest(prefix_length - col("next"), lit(0)))


def _expand_prefixes(postings: DataFrame) -> DataFrame:
    """Explode each posting into one row per subgroup within the vector's budget."""
    position = col("position")
    value = coalesce(get("values", position), lit(0.0))
    updates = {
        "group": xxhash64("group", coalesce(get("buckets", position), lit(-1))),
        "shared_mass": col("shared_mass") + value * value,
        "next": position + 1,
    }
    positions = explode(sequence("next", col("next") + col("choices") - 1))
    return _with_prefix_choices(
        postings.withColumn("position", positions).withColumns(updates).drop("position")
    )


def _group_sizes(postings: DataFrame, may_split: bool) -> DataFrame:
    """Count ``vectors``, ``lefts`` and ``rights`` per group with a candidate pair; flag those to split as ``crowded``."""
    left_count = count_if("is_left")
    right_count = count_if("is_right")
    should_split = (F.min("choices") > 0) & (
        try_divide(left_count, F.sum("choices")) * right_count > COMPARISONS_PER_POSTING
    )
    sizes = postings.groupBy("group").agg(
        count("*").alias("vectors"),
        left_count.alias("lefts"),
        right_count.alias("rights"),
        (should_split & may_split).alias("crowded"),
    )
    return sizes.where((col("vectors") > 1) & (least("lefts", "rights") > 0))


def _assign_tiles(postings: DataFrame, small_group_rows: int) -> DataFrame:
    """Replicate each vector to every ``tile`` it must be compared in, and flag its join sides in that tile.

    Each side of a group is hash-partitioned into slices, and a tile pairs one slice from each side.
    """
    is_left, is_right, own_slice, other_slice = map(
        col, ("is_left", "is_right", "own", "other")
    )

    def num_slices(left_side: Column) -> Column:
        return ceil(when(left_side, col("lefts")).otherwise(col("rights")) / TILE_SIDE)

    # A self-join compares each pair of slices once, with the lower index on the left.
    as_left = is_left & (~is_right | (own_slice <= other_slice))
    as_right = is_right & (~is_left | (own_slice >= other_slice))
    tile = (
        when(
            col("vectors") < MIN_TILE_VECTORS,
            pmod("group", lit(small_group_rows // MIN_TILE_VECTORS + 1)),
        )
        .when(as_left, xxhash64("group", own_slice, other_slice))
        .otherwise(xxhash64("group", other_slice, own_slice))
    )
    return (
        postings.withColumn("own", pmod(xxhash64("id"), num_slices(is_left)))
        .withColumn("other", explode(sequence(lit(0), num_slices(~is_left) - 1)))
        .withColumns({"tile": tile, "is_left": as_left, "is_right": as_right})
        .select(
            "tile", "is_left", "is_right", "id", "payload", "reach", "buckets", "values"
        )
    )


def _build_tiles(vectors: DataFrame) -> DataFrame:
    """Group the vectors by prefix, iteratively split oversized groups, and assign the groups to tiles."""
    initial_state = {"group": lit(0), "shared_mass": lit(0.0), "next": lit(0)}
    sorted_vectors = _with_prefix_choices(
        materialize(_sort_buckets_by_frequency(vectors)).withColumns(initial_state)
    )
    postings = _expand_prefixes(sorted_vectors).where(col("next") <= size("buckets"))

    tiles = []
    for depth in range(1, MAX_SHARED_BUCKETS + 1):
        groups = materialize(
            _group_sizes(postings, may_split=depth < MAX_SHARED_BUCKETS)
        )
        small_group_size = when(col("vectors") < MIN_TILE_VECTORS, col("vectors"))
        any_oversized, small_group_rows = groups.agg(
            bool_or("crowded"), F.sum(small_group_size)
        ).first()
        postings_with_sizes = join_lookup(postings, groups, "group", "inner", col("id"))
        tiles.append(
            _assign_tiles(
                postings_with_sizes.where(~col("crowded")), small_group_rows or 0
            )
        )
        if not any_oversized:
            break
        postings = _expand_prefixes(
            materialize(postings_with_sizes.where("crowded").select(*postings.columns))
        )
    return union_all(tiles)


def prefix_join(vectors: DataFrame) -> DataFrame:
    """Find vector pairs within ``reach``, including every pair that shares a bucket and stays within both budgets.

    ``vectors`` is scanned twice and must contain:

    * ``id``, unique per join side, and a pass-through ``payload``;
    * ``buckets`` and their positive ``values``;
    * ``is_left`` and ``is_right``: exactly one is true, or both in a self-join;
    * ``reach``, the maximum squared distance for a left vector's matches;
    * ``budget``, the maximum mass the vector may have in buckets that its match lacks.

    Returns the ``id`` and ``payload`` of both vectors, prefixed with ``left_`` and ``right_``, their ``distance``
    and an ``overlap`` flag. Pairs are not deduplicated, and in a self-join may appear in either order.
    """
    return close_pairs(_build_tiles(vectors))
