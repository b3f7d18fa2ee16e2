"""Strict JSON parsing and simple JSON serialisation."""

from __future__ import annotations

import json
import secrets
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from perkmill.plans.barriers import with_column_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

_SENTINEL = f"k{secrets.token_hex(12)}"


def with_strict_json(
    df: DataFrame, output_col: str, text: Column, dtype: str
) -> DataFrame:
    """Parse one complete JSON value of type ``dtype`` into the struct field ``<output_col>.value``.

    The struct is null when the text is null, empty, truncated, of another type or has trailing
    content. ``from_json`` alone ignores trailing text and returns partial results for malformed
    documents. The text is therefore wrapped in an array and followed by a sentinel element, which
    the parser reaches only after a complete value. The array's key and the sentinel use a random
    token, so the input cannot pass the check by closing the array or opening another. The first
    leaf field of ``dtype`` must be a string.
    """
    array_path = f"{output_col}.{_SENTINEL}"
    sentinel_value, leaf_sql = _build_sentinel_value(
        DataType.fromDDL(dtype), f"get({array_path}, 1)"
    )
    wrapped_json = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f",{json.dumps(sentinel_value)}]}}")
    )
    parsed = F.from_json(
        wrapped_json, f"{_SENTINEL} array<{dtype}>, damage string", _STRICT_JSON_OPTIONS
    )
    is_valid = f"{output_col}.damage IS NULL AND {leaf_sql} = '{_SENTINEL}'"
    first_item = F.expr(f"IF({is_valid}, struct({array_path}[0] AS value), NULL)")
    return with_column_once(df, output_col, parsed).withColumn(output_col, first_item)


def json_of_strings(fields: Mapping[str, str]) -> Column:
    """Build a JSON object from keys and SQL expressions, with string or explicit null values."""
    pairs = ", ".join(
        f"'{key}', CAST({value} AS string)" for key, value in fields.items()
    )
    return F.expr(f"to_json(named_struct({pairs}), map('ignoreNullFields', 'false'))")


def _build_sentinel_value(dtype: DataType, value_sql: str) -> tuple[object, str]:
    """Return a ``dtype`` value with the sentinel in its first leaf, and SQL to access that leaf."""
    if isinstance(dtype, StructType):
        nested_value, leaf_sql = _build_sentinel_value(
            dtype[0].dataType, f"{value_sql}.{dtype[0].name}"
        )
        return {dtype[0].name: nested_value}, leaf_sql
    if isinstance(dtype, ArrayType):
        nested_value, leaf_sql = _build_sentinel_value(
            dtype.elementType, f"get({value_sql}, 0)"
        )
        return [nested_value], leaf_sql
    return _SENTINEL, value_sql
