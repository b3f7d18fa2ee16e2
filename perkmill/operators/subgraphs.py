"""In-memory graph algorithms that each task runs on a bounded subset of the edges.

This module is shipped to the executors, so it imports nothing from the package.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

EDGE_BATCH_SIZE = 2_000_000


def flatten_to_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce edges to star graphs, linking each node to the minimum node of its local component."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= EDGE_BATCH_SIZE:
            yield _to_star_edges(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _to_star_edges(pa.Table.from_batches(buffer))


def cycles_among(edges: pa.Table) -> pa.Table:
    """Find the strongly connected components with more than one node.

    Returns each ``node`` with its component's minimum node as ``component``. Uses Kosaraju's
    algorithm: traverse the transposed graph in reverse DFS postorder.
    """
    successors = defaultdict(list)
    predecessors = defaultdict(list)
    for source, target in zip(edges["source"].to_pylist(), edges["target"].to_pylist()):
        successors[source].append(target)
        predecessors[target].append(source)
    visited: set[Hashable] = set()
    postorder = [
        node
        for start in successors
        for node in _dfs_postorder(start, successors, visited)
    ]
    visited.clear()
    nodes, components = [], []
    for start in reversed(postorder):
        members = list(_dfs_postorder(start, predecessors, visited))
        if len(members) > 1:
            nodes += members
            components += [min(members)] * len(members)
    id_type = edges["source"].type
    return pa.table(
        {"node": pa.array(nodes, id_type), "component": pa.array(components, id_type)}
    )


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    nodes = pc.unique(pa.chunked_array(edges[0].chunks + edges[1].chunks)).sort()
    left, right = (
        pc.index_in(endpoints, nodes).to_numpy() for endpoints in edges.columns
    )
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    non_roots = np.flatnonzero(parent != np.arange(len(nodes)))
    return pa.record_batch(
        [nodes.take(non_roots), nodes.take(parent[non_roots])], edges.column_names
    )


def _dfs_postorder(
    start: Hashable, neighbours: Mapping, visited: set
) -> Iterator[Hashable]:
    """Yield the unvisited nodes reachable from ``start`` in depth-first postorder."""
    if start in visited:
        return
    visited.add(start)
    stack = [(start, iter(neighbours.get(start, ())))]
    while stack:
        next_node = next((node for node in stack[-1][1] if node not in visited), None)
        if next_node is None:
            yield stack.pop()[0]
        else:
            visited.add(next_node)
            stack.append((next_node, iter(neighbours.get(next_node, ()))))
