"""Ingest venue CSV exports, distinguishing malformed numbers from missing values."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from perkmill.config import GEO, GeoSettings
from perkmill.operators.keyed import union_all
from perkmill.plans.concurrent import run_concurrently
from perkmill.plans.lineage import materialize_observed
from perkmill.sources.files import PARSE_ERROR_COLUMN, read_csv_with_errors
from perkmill.sources.folders import scratch_scope
from perkmill.sources.schemas import INPUT_SCHEMAS
from perkmill.sources.tables import AppendTable

logger = logging.getLogger(__name__)

_VENUE_SCHEMA = INPUT_SCHEMAS["restaurants"]
_EXPORT_SCHEMA = _VENUE_SCHEMA.replace("id bigint", "id bigint NOT NULL")
_REJECT_SCHEMA = (
    f"verdict string, {_VENUE_SCHEMA}, bad_value string, record string, file string"
)


class IngestionCounts(NamedTuple):
    """Counts of loaded and rejected records for one export."""

    loaded: int
    rejected: int


class VenueIngestion:
    """Route valid records to ``venues`` and bad ones, with raw text and error, to ``rejects``."""

    def __init__(
        self,
        spark: SparkSession,
        venue_path: str,
        reject_path: str,
        settings: GeoSettings = GEO,
    ):
        self.spark = spark
        self.settings = settings
        self.venues = AppendTable(spark, venue_path, _VENUE_SCHEMA)
        self.rejects = AppendTable(spark, reject_path, _REJECT_SCHEMA)

    def load(self, export_path: str, batch_name: str) -> IngestionCounts:
        """Append each CSV record at ``export_path`` to either ``venues`` or ``rejects``.

        Empty strings become null. Missing, non-finite and out-of-range coordinates are loaded as
        is. Idempotent per ``batch_name``: a rerun only completes writes left unfinished by a crash.
        """
        parsed = read_csv_with_errors(
            self.spark, export_path, _EXPORT_SCHEMA, self.settings.csv_line_breaks
        )
        flattened = parsed.select(
            *self.venues.schema.names, f"{PARSE_ERROR_COLUMN}.*"
        ).replace("", None)
        with scratch_scope(self.spark):
            records, metrics = materialize_observed(
                flattened,
                "records",
                loaded="count_if(verdict IS NULL)",
                rejected="count(verdict)",
            )
            run_concurrently(
                self.spark,
                lambda: self.rejects.append(
                    records.filter("verdict IS NOT NULL"), batch_name
                ),
                lambda: self.venues.append(
                    records.filter("verdict IS NULL"), batch_name
                ),
            )
        counts = IngestionCounts(**metrics)
        logger.info("%s has %d venues and %d malformed records", export_path, *counts)
        return counts

    def records(self) -> DataFrame:
        """Return the union of both tables, with ``verdict`` set to ``loaded`` for valid rows."""
        loaded = self.venues.read().selectExpr("'loaded' AS verdict", "*")
        return union_all([loaded, self.rejects.read().drop("record", "file")])
