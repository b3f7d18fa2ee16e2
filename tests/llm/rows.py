"""Builders for small corpus DataFrames used in tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.llm.plain import EDGE_CASE_TEXTS
from tests.support import create_df

# The edge-case texts, plus null ids, duplicate ids and duplicate rows.
EDGE_CASE_DOCS = [
    *enumerate(EDGE_CASE_TEXTS),
    (3, "one"),
    (3, "other text"),
    (None, "one"),
    (None, "no id"),
]

# Names that the operators use for output or intermediate columns.
_CONFLICTING_COLUMNS = """
    node size bucket shingle component row rank draw tie origin epoch position blocks tokens quota
    score kept failed n_words whole parts counts words at digest payload original host path rule
    verdict anchor items cell cells block copies dimension n_links head body start _slice _key_hash
""".split()


def create_df_with_extra_columns(
    spark: SparkSession, schema: str, rows=()
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose column name collisions."""
    df = create_df(spark, schema, rows).repartition(3)
    return df.withColumns(
        {name: F.lit("x") for name in _CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, rows=()) -> DataFrame:
    return create_df_with_extra_columns(spark, "doc_id long, text string", rows)
