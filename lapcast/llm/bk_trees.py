"""Vectorized Burkhard-Keller trees (BK-trees) over 64-bit fingerprints, for use on executors.

Each edge is labelled with the Hamming distance from the parent to every node in the child's
subtree. By the triangle inequality, a query at distance d from a node can have matches within
radius r only under the edges from d - r to d + r.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from lapcast.llm import batches

_EDGES_PER_NODE = 65
_VISITS_PER_BATCH = 1 << 16


def build_trees(nodes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one tree per row of distinct fingerprints, rooted at the row's first fingerprint.

    Returns each node's slot: 65 times its parent's index in the row plus its edge, or -1 for roots.
    """
    roots = offsets[batches.offsets_to_row_indices(offsets)]
    slots = np.full(len(nodes), -1, np.int32)
    pending = np.flatnonzero(np.arange(len(nodes)) != roots)
    parents = roots[pending]
    while len(pending):
        target_slots = parents * _EDGES_PER_NODE + np.bitwise_count(
            nodes[pending] ^ nodes[parents]
        )
        unique_slots, first_idx, inverse = np.unique(
            target_slots, return_index=True, return_inverse=True
        )
        inserted = pending[first_idx]
        slots[inserted] = unique_slots - roots[inserted] * _EDGES_PER_NODE
        pending = np.delete(pending, first_idx)
        parents = np.delete(inserted[inverse], first_idx)
    return slots


def search(
    nodes: np.ndarray,
    slots: np.ndarray,
    offsets: np.ndarray,
    queries: np.ndarray,
    query_tree_idx: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the query and node indices of all matches within ``radius``, in bounded batches."""
    slots = np.where(
        slots < 0,
        -1,
        slots + offsets[batches.offsets_to_row_indices(offsets)] * _EDGES_PER_NODE,
    )
    children = np.argsort(slots)
    slots = slots[children]

    stack = [(np.arange(len(queries)), offsets[query_tree_idx])]
    while stack:
        query_idx, node_idx = stack.pop()
        if len(node_idx) > _VISITS_PER_BATCH:
            stack.append((query_idx[_VISITS_PER_BATCH:], node_idx[_VISITS_PER_BATCH:]))
            query_idx = query_idx[:_VISITS_PER_BATCH]
            node_idx = node_idx[:_VISITS_PER_BATCH]
        distance = np.bitwise_count(queries[query_idx] ^ nodes[node_idx]).astype(
            np.int64
        )
        yield query_idx[distance <= radius], node_idx[distance <= radius]

        start = np.searchsorted(
            slots, node_idx * _EDGES_PER_NODE + np.maximum(distance - radius, 0)
        )
        stop = np.searchsorted(
            slots,
            node_idx * _EDGES_PER_NODE
            + np.minimum(distance + radius + 1, _EDGES_PER_NODE),
        )
        if (stop > start).any():
            child_idx = children[batches.concat_ranges(start, stop - start)]
            stack.append((query_idx.repeat(stop - start), child_idx))


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place, compressing paths so members point to their set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
