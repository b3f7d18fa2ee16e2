"""Branch-and-bound top-k search over a block of integer vectors, scanned by dimension."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from perkmill.llm.tasks.arrays import sizes_to_offsets

Window = tuple[int, int]

_PRUNING_STEPS = 8


class ColumnBlock:
    """Vectors in columnar layout, for anchors with component magnitudes up to ``anchor_max_abs``."""

    def __init__(self, vectors: np.ndarray, anchor_max_abs: int):
        self.least = vectors.min(axis=0)
        self.most = vectors.max(axis=0)
        self.reach = anchor_max_abs * int(np.maximum(-self.least, self.most).sum()) + 1
        self.columns = np.ascontiguousarray(
            vectors.T, _select_exact_dtype(2 * self.reach)
        )
        self.values_read = 0

    def best_within(
        self,
        anchor: np.ndarray,
        candidates: np.ndarray,
        windows: Sequence[Window],
        k: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices and scores of the top ``k`` candidates within each score window.

        ``candidates`` is a boolean row mask. Window bounds are inclusive. Ties go to earlier rows.
        """
        windows = np.clip(windows, -self.reach, self.reach).tolist()
        rows, scores = self._survivors(anchor, candidates, windows, k)
        for low, high in windows:
            in_window = np.flatnonzero((scores >= low) & (scores <= high))
            top_indices = in_window[np.argsort(-scores[in_window], kind="stable")[:k]]
            yield rows[top_indices], scores[top_indices]

    def _survivors(
        self, anchor: np.ndarray, active: np.ndarray, windows: Sequence[Window], k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and exact scores of the rows that remain after pruning."""
        order = np.argsort(-np.abs(anchor), kind="stable")[: np.count_nonzero(anchor)]
        bounds = (anchor * self.least)[order], (anchor * self.most)[order]
        min_remaining = _suffix_sums(np.minimum(*bounds))
        max_remaining = _suffix_sums(np.maximum(*bounds))
        weights = anchor.astype(self.columns.dtype)
        n_rows = len(active)
        rows = np.arange(n_rows)
        scores = np.zeros(n_rows, self.columns.dtype)
        step = max(1, -(-len(order) // _PRUNING_STEPS))
        for start in range(0, len(order), step):
            dims = order[start : start + step]
            values = self.columns[dims if len(rows) == n_rows else np.ix_(dims, rows)]
            scores += weights[dims] @ values
            self.values_read += values.size
            end = start + len(dims)
            active = _prune_candidates(
                scores, active, min_remaining[end], max_remaining[end], windows, k
            )
            # Scanning full columns is cheaper than gathering values until few rows remain.
            if 4 * np.count_nonzero(active) < len(active):
                rows = rows[active]
                scores = scores[active]
                active = active[active]
        return rows[active], scores[active].astype(np.int64)


def search_tile(
    anchors: pa.Table, block: pa.Table, k: int, exclusion_col: str
) -> pa.Table:
    """Return the top ``k`` rows per anchor window that differ from the anchor in ``exclusion_col``."""
    block = block.sort_by("vec_id")
    windows = anchors["windows"].combine_chunks()
    hits = (
        list(_iter_matches(anchors, block, k, exclusion_col))
        if len(anchors) and len(block)
        else []
    )
    rows, scores = np.concatenate([np.zeros((2, 0), np.int64), *hits], axis=1)
    window_indices = np.repeat(
        np.arange(len(hits)), np.array([len(hit[0]) for hit in hits], int)
    )
    anchor_indices = windows.value_parent_indices().take(window_indices)
    return pa.table(
        {
            "row": anchors["row"].take(anchor_indices),
            "vec_id": anchors["vec_id"].take(anchor_indices),
            "window": windows.flatten().take(window_indices),
            "found_id": block["vec_id"].take(rows),
            "score": scores,
        }
    )


def _iter_matches(
    anchors: pa.Table, block: pa.Table, k: int, exclusion_col: str
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    vectors = _to_matrix(anchors["vector"])
    column_block = ColumnBlock(
        _to_matrix(block["vector"]), int(np.abs(vectors).max(initial=0))
    )
    keys = pa.concat_arrays(
        [*anchors[exclusion_col].chunks, *block[exclusion_col].chunks]
    )
    anchor_codes, block_codes = np.split(
        keys.dictionary_encode().indices.to_numpy(), [len(anchors)]
    )
    for vector, code, windows in zip(
        vectors, anchor_codes, anchors["windows"].to_pylist()
    ):
        bounds = [(window["low"], window["high"]) for window in windows]
        yield from column_block.best_within(vector, block_codes != code, bounds, k)


def _prune_candidates(
    scores: np.ndarray,
    active: np.ndarray,
    min_remaining: int,
    max_remaining: int,
    windows: Sequence[Window],
    k: int,
) -> np.ndarray:
    """Return a mask of active rows whose partial ``scores`` may still reach a window's top ``k``."""
    is_feasible = np.zeros(len(scores), bool)
    min_score = int(scores.min(initial=0))
    max_score = int(scores.max(initial=0))
    for low, high in windows:
        if high - low >= max_remaining - min_remaining:
            guaranteed = scores[
                active
                & (scores >= low - min_remaining)
                & (scores <= high - max_remaining)
            ]
            if len(guaranteed) >= k:
                low = int(np.partition(guaranteed, -k)[-k]) + min_remaining
        if low - max_remaining <= min_score and max_score <= high - min_remaining:
            return active
        is_feasible |= (scores >= low - max_remaining) & (
            scores <= high - min_remaining
        )
    return active & is_feasible


def _suffix_sums(values: np.ndarray) -> list[int]:
    """Return ``sum(values[i:])`` for each index ``i``, followed by a trailing zero."""
    return sizes_to_offsets(values[::-1])[::-1].tolist()


def _select_exact_dtype(limit: int) -> type:
    """Return the fastest dtype that represents all integers up to ``limit`` exactly."""
    return np.float32 if limit < 2**24 else np.float64 if limit < 2**53 else np.int64


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    values = vectors.combine_chunks().flatten().to_numpy().astype(np.int64)
    return values.reshape(len(vectors), len(values) // len(vectors))
