"""Optimizer barriers that prevent re-evaluation of expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Like ``withColumn``, but evaluate ``value`` once per row regardless of downstream use.

    Predicate pushdown inlines projected expressions into the filter, so a JSON document would be
    parsed again for every reference. Spark never inlines generator output, and filters on other
    columns are still pushed down to the scan.
    """
    return rows.withColumn(name, F.explode_outer(F.array(value)))
