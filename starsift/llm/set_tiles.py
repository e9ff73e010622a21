"""Exact similarity comparison of two bounded blocks of sets using incidence matrix multiplication."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starsift.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Bit flags for the ``sides`` column. Both are set when a block is compared with itself.
LEFT, RIGHT = 1, 2
SHINGLE_BATCH_SIZE = 4096


def _intersection_sizes(
    sets: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each pair of ``left`` and ``right`` sets. Self-pairs may be undercounted."""
    shingles = sets.flatten().to_numpy()
    sort_order = np.argsort(shingles)
    frequencies = np.unique(shingles, return_counts=True)[1]
    # Only shingles that occur more than once need a matrix column.
    set_indices = pc.list_parent_indices(sets).to_numpy()[
        sort_order[np.repeat(frequencies > 1, frequencies)]
    ]
    num_columns = np.count_nonzero(frequencies > 1)
    column_indices = np.repeat(np.arange(num_columns), frequencies[frequencies > 1])

    intersection_sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, num_columns, SHINGLE_BATCH_SIZE):
        batch_slice = slice(
            *np.searchsorted(column_indices, [start, start + SHINGLE_BATCH_SIZE])
        )
        incidence = np.zeros(
            (len(sets), min(SHINGLE_BATCH_SIZE, num_columns - start)), np.float32
        )
        incidence[set_indices[batch_slice], column_indices[batch_slice] - start] = 1
        intersection_sizes += (incidence[left] @ incidence[right].T).astype(np.int64)
    return intersection_sizes


def _component_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, given edges from ``src`` to ``dst``."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots


def spanning_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return a forest with the same connected components as the tile's similar pairs, and fewer edges than rows.

    Each input row holds ``shingles``, the ``sides`` of the tile it belongs to, and its graph ``node`` id.
    """
    sets = tile["shingles"].combine_chunks()
    sides = tile["sides"].to_numpy()
    left = np.flatnonzero(sides & LEFT)
    right = np.flatnonzero(sides & RIGHT)
    set_sizes = pc.list_value_length(sets).to_numpy().astype(np.int64)
    intersection_sizes = _intersection_sizes(sets, left, right)
    union_sizes = set_sizes[left, None] + set_sizes[right] - intersection_sizes
    left_matches, right_matches = np.nonzero(
        intersection_sizes * threshold.denominator >= union_sizes * threshold.numerator
    )

    nodes, node_indices = np.unique(tile["node"].to_numpy(), return_inverse=True)
    roots = nodes[
        _component_roots(
            len(nodes),
            node_indices[left[left_matches]],
            node_indices[right[right_matches]],
        )
    ]
    return pa.table({"node": nodes[roots != nodes], "other": roots[roots != nodes]})
