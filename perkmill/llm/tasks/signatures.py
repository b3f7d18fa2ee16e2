"""Prefix filtering with k-wise shingle signatures, and exact Jaccard comparison of set blocks.

Based on Wang et al., "Local Similarity Search for Unstructured Text". Shingles are sorted by
ascending frequency and grouped into frequency classes, each hash-partitioned into cells. In class
k, a signature is any combination of k shingles from one cell. A set that shares no signature with a
prefix contains at most k - 1 of the prefix's shingles per cell and is missing the rest, so the
prefix is extended until such a set would be missing too many to meet the similarity threshold.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa

from perkmill.llm.tasks.arrays import (
    from_binaries,
    sizes_to_offsets,
    find_run_boundaries,
)
from perkmill.llm.tasks.shingles import unpack_nodes
from perkmill.operators.subgraphs import flatten_to_stars

SETS_SCHEMA = """
    node long, size long, shingles array<long>, signatures array<long>, reaches array<long>"""

PAIRS_SCHEMA = pa.schema(
    {
        "set_id": "int64",
        "doc_id": "int64",
        "copies": "int64",
        "other_set_id": "int64",
        "other_doc_id": "int64",
        "other_copies": "int64",
        "similarity": "double",
    }
)

_COLUMN_BATCH_SIZE = 2048


def compute_set_signatures(
    shared_shingles: pa.Table,
    sizes: pa.Table,
    threshold: Fraction,
    class_limits: Sequence[int],
) -> pa.Table:
    """Return shared shingles and signatures for nodes that share enough to meet the threshold."""
    nodes = unpack_nodes(shared_shingles)
    node_order = np.argsort(nodes, kind="stable")
    bounds = find_run_boundaries(nodes[node_order])
    nodes = nodes[node_order[bounds[:-1]]]
    sizes = sizes.sort_by("node")
    set_sizes = sizes["size"].to_numpy()[
        np.searchsorted(sizes["node"].to_numpy(), nodes)
    ]
    numer, denom = threshold.as_integer_ratio()
    candidates = np.flatnonzero(np.diff(bounds) * denom >= set_sizes * numer)

    shingles = from_binaries(shared_shingles["shingles"], np.int64)
    frequencies = from_binaries(shared_shingles["frequencies"], np.int32)
    node_shingles, node_signatures = [], []
    for i in candidates:
        rows = node_order[bounds[i] : bounds[i + 1]]
        rows = rows[np.lexsort((shingles[rows], frequencies[rows]))]
        classes = 1 + np.searchsorted(class_limits, frequencies[rows])
        signature_iter = signatures(
            shingles[rows].tolist(), classes.tolist(), int(set_sizes[i]), threshold
        )
        node_shingles.append(shingles[rows])
        node_signatures.append(np.array(list(signature_iter), np.int64).reshape(-1, 2))
    return pa.table(
        {
            "node": nodes[candidates],
            "size": set_sizes[candidates],
            "shingles": _to_list_array(node_shingles),
            "signatures": _to_list_array([pairs[:, 0] for pairs in node_signatures]),
            "reaches": _to_list_array([pairs[:, 1] for pairs in node_signatures]),
        }
    )


def signatures(
    shared_shingles: list[int], classes: list[int], size: int, threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield ``(signature, reach)`` pairs for a set of ``size`` shingles, given its shared shingles.

    The *reach* is the maximum size of a matching set for which this is the first common signature.
    Cells depend on the size band of the smaller set in a pair, so signatures are generated for
    every band that could contain a smaller matching set.
    """
    numer, denom = threshold.as_integer_ratio()
    min_overlap = -(-size * numer // denom)
    for band in range(min_overlap.bit_length(), size.bit_length() + 1):
        cell_count, max_class = _band_layout(band, threshold)
        cells = defaultdict(list)
        max_overlap = len(shared_shingles)
        for shingle, k in zip(shared_shingles, classes):
            if max_overlap < min_overlap:
                break
            k = min(k, max_class)
            cell_shingles = cells[k, shingle % cell_count]
            max_match_size = max_overlap * (numer + denom) // numer - size
            for combination in combinations(cell_shingles, k - 1):
                yield (band + shingle + sum(combination)) % 2**63, max_match_size
            max_overlap -= len(cell_shingles) >= k - 1
            cell_shingles.append(shingle)


def link_blocks(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Compare two blocks of sets exactly and return star edges connecting matching components."""
    left_rows, right_rows, _ = _find_similar_pairs(tile, threshold)
    component = tile["component"].to_numpy()
    edges = pa.record_batch(
        {"source": component[left_rows], "target": component[right_rows]}
    )
    return pa.Table.from_batches(flatten_to_stars([edges]))


def pair_blocks(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Compare two blocks of sets exactly and return every matching pair, smaller ID first."""
    tile = tile.sort_by([("doc_id", "ascending"), ("node", "ascending")])
    left, right, similarity = _find_similar_pairs(tile, threshold)
    metadata = tile.select(["node", "doc_id", "copies"])
    first = metadata.take(np.minimum(left, right))
    second = metadata.take(np.maximum(left, right))
    return pa.table([*first.columns, *second.columns, similarity], schema=PAIRS_SCHEMA)


def _find_similar_pairs(
    tile: pa.Table, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and Jaccard similarity of each distinct cross-component match."""
    block, size, component = (
        tile[name].to_numpy() for name in ("block", "size", "component")
    )
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    overlaps = _intersection_sizes(tile["shingles"].combine_chunks(), left, right)
    unions = size[left, None] + size[right] - overlaps
    numer, denom = threshold.as_integer_ratio()
    is_match = (overlaps * denom >= unions * numer) & (
        component[left, None] != component[right]
    )
    i, j = np.nonzero(np.triu(is_match, 1) if low == high else is_match)
    return left[i], right[j], overlaps[i, j] / unions[i, j]


@cache
def _band_layout(band: int, threshold: Fraction) -> tuple[int, int]:
    """Return the cells per class and the highest class where every set has a long enough prefix.

    The cell count leaves few prefix shingles in each cell, which limits the number of combinations.
    """
    min_size = 2 ** (band - 1)
    cell_count = max(1, math.ceil((1 - threshold) * min_size))
    max_class = 1
    while cell_count * math.comb(max_class + 1, 2) < threshold * min_size:
        max_class += 1
    return cell_count, max_class


def _intersection_sizes(
    sets: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes for all ``left``/``right`` pairs using binary matrix products."""
    shingles = sets.flatten().to_numpy()
    order = np.argsort(shingles)
    frequencies = np.diff(find_run_boundaries(shingles[order]))
    rows = sets.value_parent_indices().to_numpy()[
        order[np.repeat(frequencies > 1, frequencies)]
    ]
    frequencies = frequencies[frequencies > 1]
    offsets = sizes_to_offsets(frequencies)
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(frequencies), _COLUMN_BATCH_SIZE):
        counts = frequencies[start : start + _COLUMN_BATCH_SIZE]
        columns = np.repeat(np.arange(len(counts)), counts)
        matrix = np.zeros((len(sets), len(counts)), np.float32)
        matrix[rows[offsets[start] : offsets[start] + len(columns)], columns] = 1
        overlaps += (matrix[left] @ matrix[right].T).astype(np.int64)
    return overlaps


def _to_list_array(rows: list[np.ndarray]) -> pa.Array:
    offsets = sizes_to_offsets([len(row) for row in rows]).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([np.zeros(0, np.int64), *rows])
    )
