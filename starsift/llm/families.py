"""Keeps one text per near-duplicate cluster, so that a text's weight does not depend on how often it was posted.

A single minimum shingle hash cannot identify a cluster: each copy with an edit in that shingle would form a new one,
leaving large clusters overrepresented. Instead, each text gets a MinHash signature. Texts that match on an LSH band
share a bucket, and each is compared only with its bucket leaders, which keeps the work linear in cluster size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrow_udf,
    col,
    explode,
    size,
    xxhash64,
)

from starsift.llm.segments import shingle_set
from starsift.llm.staging import join_totals, filter_by_keys, staged
from starsift.session import pickle_module_by_value
from starsift.sources.folders import Folder

pickle_module_by_value(__name__)

# Looser than the settings used to drop duplicates, since two edited copies differ by the edits made to both.
SHINGLE_WORDS = 3
SIMILARITY_THRESHOLD = 0.5
BANDS, MINIMA_PER_BAND = 32, 3
NUM_MINHASHES = BANDS * MINIMA_PER_BAND
SHINGLE_BATCH_SIZE = 1 << 12

_MULTIPLIERS = np.array(
    [xxhash.xxh3_64_intdigest(bytes([seed])) | 1 for seed in range(NUM_MINHASHES)],
    np.uint64,
)


def _minhash_signature(text: bytes) -> np.ndarray:
    """Compute the minimum shingle hash for each hash function."""
    shingles = shingle_set(text, SHINGLE_WORDS).view(np.uint64)
    min_hashes = np.full(NUM_MINHASHES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), SHINGLE_BATCH_SIZE):
        min_hashes = np.minimum(
            min_hashes,
            np.outer(_MULTIPLIERS, shingles[start : start + SHINGLE_BATCH_SIZE]).min(
                axis=1
            ),
        )
    return (min_hashes >> np.uint64(33)).astype(np.int32)


def _copies(signatures: DataFrame) -> DataFrame:
    """Return the ``key`` of each text that is a near-duplicate of one of its LSH bucket leaders."""
    bands = [
        F.slice("sketch", index * MINIMA_PER_BAND + 1, MINIMA_PER_BAND)
        for index in range(BANDS)
    ]
    buckets = signatures.select(
        "member",
        explode(array(*[xxhash64("lang", band) for band in bands])).alias("bucket"),
    )
    leaders = buckets.groupBy("bucket").agg(
        F.min("member").alias("leader"), F.max("member").alias("last")
    )
    candidates = join_totals(buckets, leaders.where("leader < last"), "bucket")
    pairs = candidates.where("member > leader").select("member", "leader").distinct()

    leader_signatures = signatures.select(
        col("member").alias("leader"), col("sketch").alias("theirs")
    )
    overlap = size(array_intersect("sketch", "theirs"))
    return (
        pairs.join(signatures, "member")
        .join(leader_signatures, "leader")
        .where(overlap >= SIMILARITY_THRESHOLD * NUM_MINHASHES)
        .select("key")
    )


def deduplicate_by_minhash(texts: DataFrame, folder: Folder) -> DataFrame:
    """Return the distinct rows of ``texts``, dropping near-duplicates of an earlier-ranked row in the same ``lang``.

    ``texts`` has ``key``, ``doc_id``, ``lang`` and a binary ``text``; rows are ranked by key hash. Near-duplicates
    have a Jaccard similarity of at least ``SIMILARITY_THRESHOLD``, estimated from their MinHash signatures.
    Tables are staged in ``folder``.
    """

    @arrow_udf("array<int>")
    def minhash_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            [_minhash_signature(text.as_py()) for text in batch], pa.list_(pa.int32())
        )

    signatures = texts.select(
        "key",
        "lang",
        xxhash64("key").alias("member"),
        minhash_udf("text").alias("sketch"),
    )
    duplicate_keys = staged(_copies(staged(signatures.distinct(), folder)), folder)
    return staged(
        filter_by_keys(texts, col("key"), duplicate_keys, "left_anti").distinct(),
        folder,
    )
