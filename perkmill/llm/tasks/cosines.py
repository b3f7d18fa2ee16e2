"""Voronoi cell assignment and cosine comparison of two bounded vector blocks within a cell."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from perkmill.llm.tasks.arrays import sizes_to_offsets
from perkmill.operators.subgraphs import flatten_to_stars

_SCORES_AT_ONCE = 2**21
_ROUNDING_TOLERANCE = 1e-7


def assign_cells(
    batches: Iterable[pa.RecordBatch], centroids: np.ndarray, margin: float
) -> Iterator[pa.RecordBatch]:
    """Add ``home`` (nearest centroid) and ``cells`` (home plus cells bordering within ``margin``).

    Vectors whose dimension does not match the centroids are assigned to cell 0.
    """
    chunk_size = max(1, _SCORES_AT_ONCE // len(centroids))
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            dim_matches = chunk["dimension"].to_numpy() == centroids.shape[1]
            membership = np.zeros((len(chunk), len(centroids)), bool)
            membership[~dim_matches, 0] = True
            home_cells = np.zeros(len(chunk), np.int32)
            if dim_matches.any():
                vectors, norms = _vectors_and_norms(
                    chunk["embedding"].filter(dim_matches)
                )
                home_cells[dim_matches], membership[dim_matches] = (
                    _compute_cell_assignments(
                        vectors / norms[:, None], centroids, margin
                    )
                )
            offsets = sizes_to_offsets(membership.sum(axis=1)).astype(np.int32)
            cells = pa.ListArray.from_arrays(
                offsets, np.nonzero(membership)[1].astype(np.int32)
            )
            yield chunk.append_column("home", pa.array(home_cells)).append_column(
                "cells", cells
            )


def link_blocks(tile: pa.Table, threshold: float) -> pa.Table:
    """Return a tile's matched nodes with match count (``n_links``) and component root (``reached``).

    The lower block is compared with the ``is_high`` block, and with itself if ``meets_itself``.
    """
    tile = tile.sort_by("is_high")
    nodes = tile["node"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    n_links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for left, right, is_match in _iter_match_chunks(tile, threshold):
        n_links[left] += is_match @ copy_counts[right]
        n_links[right] += copy_counts[left] @ is_match
        left_indices, right_indices = np.nonzero(
            is_match & (roots[left, None] != roots[right])
        )
        edges = pa.record_batch(
            {"row": roots[left][left_indices], "root": roots[right][right_indices]}
        )
        for star_edges in flatten_to_stars([edges]):
            roots[star_edges["row"].to_numpy()] = star_edges["root"].to_numpy()
        roots = roots[roots]
    return pa.table(
        {"node": nodes, "reached": nodes[roots], "n_links": n_links}
    ).filter(n_links > 0)


def _iter_match_chunks(
    tile: pa.Table, threshold: float
) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Yield the left slice, right slice and match matrix for each chunk of the lower block.

    Two vectors assigned to each other's home cells are matched only in the lower-numbered one.
    """
    cell = tile["cell"][0].as_py()
    is_self_join = tile["meets_itself"][0].as_py()
    home_cells = tile["home"].to_numpy()
    cells = tile["cells"].combine_chunks()
    vectors, norms = _vectors_and_norms(tile["embedding"].combine_chunks())
    n_lower = np.sum(~tile["is_high"].to_numpy())
    chunk_size = max(1, _SCORES_AT_ONCE // len(tile))
    for start in range(0, n_lower, chunk_size):
        left = slice(start, min(start + chunk_size, n_lower))
        right = slice(start if is_self_join else n_lower, None)
        cosines = vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        is_match = (
            np.triu(cosines >= threshold, 1) if is_self_join else cosines >= threshold
        )
        if is_match.any():
            in_earlier_cell = _cell_membership_matrix(
                cells[left], home_cells[right]
            ) & (home_cells[right] < cell)
            yield left, right, is_match & ~in_earlier_cell


def _vectors_and_norms(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return non-zero vectors of equal dimension as a float64 matrix, along with its row norms.

    Each row is scaled by a power of two, which preserves cosines but avoids overflow and underflow.
    """
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1)


def _compute_cell_assignments(
    vectors: np.ndarray, centroids: np.ndarray, margin: float
) -> tuple[np.ndarray, np.ndarray]:
    scores = vectors @ centroids.T
    home_cells, inverse = np.unique(scores.argmax(axis=1), return_inverse=True)
    centroid_distances = np.sqrt(
        np.maximum(0, 2 - 2 * centroids[home_cells] @ centroids.T)
    )
    # The distance to a cell boundary is the score gap divided by the distance between centroids.
    gaps = scores.max(axis=1, keepdims=True) - scores
    return (
        home_cells[inverse],
        gaps <= margin * centroid_distances[inverse] + _ROUNDING_TOLERANCE,
    )


def _cell_membership_matrix(cells: pa.ListArray, home_cells: np.ndarray) -> np.ndarray:
    """Return a matrix where ``[i, j]`` is true if ``cells[i]`` contains ``home_cells[j]``."""
    cell_ids = cells.flatten().to_numpy()
    membership = np.zeros((len(cells), max(cell_ids.max(), home_cells.max()) + 1), bool)
    membership[cells.value_parent_indices().to_numpy(), cell_ids] = True
    return membership[:, home_cells]
