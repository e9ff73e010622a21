"""Deterministic random sampling.

Random values are derived from a hash of the row key, so they are stable across task retries and repartitioning.
``rand`` and ``sample`` guarantee neither.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, shiftrightunsigned, when, xxhash64

from starsift.functions.arrays import array_literal, count_below

SEED = 42
DOUBLE_BITS = 53
# Counts beyond this many standard deviations from the Poisson mean are too unlikely to sample at double precision.
POISSON_TAIL_CUTOFF = 8


def random_bits(salt: str, seed: int, *key_cols: Column) -> Column:
    """Return 64 pseudorandom bits per key. Different salts produce independent values."""
    return xxhash64(lit(f"{salt}:{seed}"), *key_cols)


def uniform(salt: str, seed: int, *key_cols: Column) -> Column:
    """Return a uniform sample in [0, 1) for each key."""
    return shiftrightunsigned(
        random_bits(salt, seed, *key_cols), 64 - DOUBLE_BITS
    ) / float(2**DOUBLE_BITS)


def weighted_choice(sample: Column, weights: Mapping[str, float]) -> Column:
    """Map a uniform ``sample`` to a key of ``weights``, with probability proportional to its weight."""
    total = sum(weights.values())
    if total <= 0 or min(weights.values()) < 0:
        raise ValueError(f"Weights must not be negative or all zero: {dict(weights)}")
    *cum_weights, (last_name, _) = zip(weights, accumulate(weights.values()))
    return coalesce(
        *[when(sample < bound / total, name) for name, bound in cum_weights],
        lit(last_name),
    )


def poisson(mean: float, salt: str, seed: int, *key_cols: Column) -> Column:
    """Return a Poisson-distributed count per key with the given ``mean``, for sampling with replacement."""
    half_width = POISSON_TAIL_CUTOFF * math.sqrt(mean) + 10
    counts = range(max(int(mean - half_width), 0), int(mean + half_width))
    cdf = accumulate(
        math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
        for count in counts
    )
    return (
        count_below(array_literal(cdf, "double"), uniform(salt, seed, *key_cols))
        + counts.start
    )
