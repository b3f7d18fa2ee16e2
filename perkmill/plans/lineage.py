"""Lineage truncation that tolerates executor loss.

Intermediate results are written as Parquet to the cluster's shared storage. Unlike a cached or
checkpointed RDD, Parquet gives the planner accurate size statistics and supports column pruning.
"""

from __future__ import annotations

from contextvars import copy_context
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from perkmill.sources.folders import ScratchFolder, new_scratch_path


def materialize(rows: DataFrame, label: str = "step") -> DataFrame:
    """Eagerly write ``rows`` to scratch storage and return a DataFrame that reads the result."""
    return _write_and_read_back(rows, new_scratch_path(rows.sparkSession, label))


def materialize_observed(
    rows: DataFrame, label: str, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also evaluate aggregate SQL ``metrics`` in the same pass."""
    observation = Observation()
    metric_cols = [F.expr(f"{metric} AS {name}") for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_cols), label), observation.get


def materialize_counted(
    rows: DataFrame, label: str, where: str = "true"
) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also count the rows matching ``where`` in the same pass."""
    materialized_df, metrics = materialize_observed(
        rows, label, matches=f"count_if({where})"
    )
    return materialized_df, metrics["matches"]


class LoopState:
    """Materialized state passed between loop iterations. Storing a state deletes the previous one.

    States belong to the scratch scope enclosing the loop, so an iteration can have its own scope.
    """

    def __init__(self, label: str):
        self._label = label
        self._scope = copy_context()
        self._folder: ScratchFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, which may read the previous state, then delete that state."""
        folder = self._scope.run(ScratchFolder, rows.sparkSession, self._label)
        materialized_df = _write_and_read_back(rows, folder.path)
        if self._folder is not None:
            self._folder.remove()
        self._folder = folder
        return materialized_df

    def store_counted(
        self, rows: DataFrame, where: str = "true"
    ) -> tuple[DataFrame, int]:
        """Like :meth:`store`, but also count the rows matching ``where`` in the same pass."""
        observation = Observation()
        materialized_df = self.store(
            rows.observe(observation, F.expr(f"count_if({where}) AS matches"))
        )
        return materialized_df, observation.get["matches"]


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
