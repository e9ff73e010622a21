"""Distributed connected components for graphs too large for a single task.

Large-star and small-star steps alternate until every component is a star centred on its minimum node: each node
connects its larger neighbours, then its smaller ones, to its minimum neighbour. Neither step increases the edge
count, and even long chains converge in a few iterations.
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from starsift.llm.staging import join_totals, staged
from starsift.sources.folders import Folder


def _min_neighbours(edges: DataFrame, key_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(key_col)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    joined_df = join_totals(edges, _min_neighbours(edges, "low"), "low", "left")
    return joined_df.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    joined_df = join_totals(edges, _min_neighbours(edges, "high"), "high")
    relinked_node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined_df.select(
        relinked_node.alias("high"), col("least").alias("low")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees.where((col("is_high") == 1) & (col("degree") > 1)).count() == 0


def connected_components(raw_edges: DataFrame, staging_dir: Folder) -> DataFrame:
    """Map each ``node`` to its ``component``, the minimum connected node id. The minimum nodes themselves are omitted.

    ``raw_edges`` has two columns of node ids, in either order, and may contain duplicates. Each iteration is
    materialized to ``staging_dir``.
    """
    node_cols = raw_edges.columns
    edges = raw_edges.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    ).where("high > low")
    while not _has_converged(edges):
        edges = staged(_small_star(_large_star(edges)), staging_dir)
    return edges.toDF("node", "component")
