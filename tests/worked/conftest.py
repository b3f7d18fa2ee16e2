"""Fixtures for small, hand-computed test cases. All people, places and references are fictional."""

from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from perkmill.sources.inputs import input_path
from perkmill.sources.schemas import INPUT_SCHEMAS
from tests.support import create_arrow_table, collect_tuples


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given tables (all others empty), returning dates and times as strings."""

    def normalize_value(value):
        if isinstance(value, (Decimal, float)):
            return round(float(value), 6)
        return (
            str(value).removesuffix(" 00:00:00") if isinstance(value, date) else value
        )

    def run_query(query, *columns, **tables):
        for name in INPUT_SCHEMAS:
            pq.write_table(
                create_arrow_table(name, tables.pop(name, [])),
                input_path(str(tmp_path), name),
            )
        assert not tables
        return [
            tuple(map(normalize_value, row))
            for row in collect_tuples(query(spark, str(tmp_path)), *columns)
        ]

    return run_query
