"""Vectorized construction and search of multiple BK-trees over 64-bit fingerprints.

A node's children are keyed by their Hamming distance to it. By the triangle inequality, a query at
distance d from a node can have matches only below the edges d - radius to d + radius.
"""

from collections.abc import Iterator

import numpy as np

from clickledger.llm.arrays import segment_ids, concat_ranges

# A tree is an array of nodes. The root comes first and has parent -1.
NODE_DTYPE = np.dtype([("fingerprint", "<u8"), ("parent", "<i4"), ("edge", "u1")])

_NUM_DISTANCES = 65
_VISIT_BATCH_SIZE = 65_536


def build_trees(fingerprints: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Build one tree per segment of distinct fingerprints between `bounds` and return the nodes.

    All fingerprints are inserted together, one level at a time. If several reach the same unused
    edge, the first becomes the child node.
    """
    roots = bounds[segment_ids(bounds)]
    nodes = np.zeros(len(fingerprints), NODE_DTYPE)
    nodes["fingerprint"], nodes["parent"] = fingerprints, -1
    pending = np.flatnonzero(np.arange(len(nodes)) != roots)
    parents = roots[pending]
    while len(pending):
        distances = np.bitwise_count(fingerprints[pending] ^ fingerprints[parents])
        _, first_indices, edge_ids = np.unique(
            parents * _NUM_DISTANCES + distances, True, True
        )
        inserted = pending[first_indices]
        nodes["parent"][inserted], nodes["edge"][inserted] = (
            parents[first_indices] - roots[inserted],
            distances[first_indices],
        )
        is_pending = pending != inserted[edge_ids]
        pending = pending[is_pending]
        parents = inserted[edge_ids][is_pending]
    return nodes


def search_trees(
    nodes: np.ndarray,
    bounds: np.ndarray,
    queries: np.ndarray,
    tree_ids: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search each query's tree, yielding batches of matching (query indices, node indices)."""
    fingerprints = nodes["fingerprint"].copy()
    children = np.flatnonzero(nodes["parent"] >= 0)
    edge_keys = (
        (bounds[segment_ids(bounds)] + nodes["parent"]) * _NUM_DISTANCES + nodes["edge"]
    )[children]
    children, edge_keys = children[np.argsort(edge_keys)], np.sort(edge_keys)
    stack = [(np.arange(len(queries)), bounds[tree_ids])]
    while stack:
        query_ids, node_ids = stack.pop()
        if len(query_ids) > _VISIT_BATCH_SIZE:
            stack.append((query_ids[_VISIT_BATCH_SIZE:], node_ids[_VISIT_BATCH_SIZE:]))
            query_ids, node_ids = (
                query_ids[:_VISIT_BATCH_SIZE],
                node_ids[:_VISIT_BATCH_SIZE],
            )
        distances = np.bitwise_count(
            queries[query_ids] ^ fingerprints[node_ids]
        ).astype(np.int64)
        yield query_ids[distances <= radius], node_ids[distances <= radius]
        starts, ends = (
            np.searchsorted(
                edge_keys, node_ids * _NUM_DISTANCES + np.clip(limit, 0, _NUM_DISTANCES)
            )
            for limit in (distances - radius, distances + radius + 1)
        )
        if (counts := ends - starts).any():
            stack.append(
                (np.repeat(query_ids, counts), children[concat_ranges(starts, counts)])
            )
