"""Deduplication, validation and joins by key, using partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkmill.plans.skew import find_hot_keys, compatible_hash_sql, skew_join

# Bloom filter size in 64-bit words. False positive rate: 1 in 80 at 2M keys, 1 in 5 at 10M keys.
_FILTER_WORDS = 2**19


class KeyConflictError(ValueError):
    """Raised when a table contains different rows for a key that must be unique."""


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, sorted by the SQL expressions in ``order_by``, nulls first."""
    return _select_row_per_key(rows, keys, order_by, F.min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, sorted by the SQL expressions in ``order_by``."""
    return _select_row_per_key(rows, keys, order_by, F.max_by)


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: str, n: int
) -> DataFrame:
    """Return the first ``n`` rows per key by the SQL ``order_by``, numbered from 1 in ``place``.

    Spark applies the limit in every input partition before the shuffle.
    """
    row_number = F.expr(
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return rows.withColumn("place", row_number).filter(f"place <= {n}")


def having_key(rows: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``right`` (left semi join)."""
    return skew_join(rows, right.select(*keys).distinct(), keys, "left_semi")


def having_rare_key(
    rows: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi join like :func:`having_key`, optimized for cases where few rows match.

    A broadcast Bloom filter drops most non-matching rows before the shuffle. Its size is bounded
    regardless of the size of ``right``. An exact join follows, so ``right`` is read twice.
    """
    key_hash = compatible_hash_sql(rows, keys)
    word_index = f"pmod({key_hash}, {_FILTER_WORDS})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (32, 40)
    )
    bloom_filter = right.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({mask}) AS _bits")
    )
    may_match = F.expr(f"_word = {word_index} AND (({mask}) & ~_bits) = 0")
    return having_key(
        rows.join(F.broadcast(bloom_filter), may_match, "left_semi"), right, keys
    )


def anti_join(rows: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``right``. Null keys never match."""
    return skew_join(rows, right.select(*keys).distinct(), keys, "left_anti")


def with_match_flag(
    rows: DataFrame, right: DataFrame, keys: Sequence[str], flag: str
) -> DataFrame:
    """Add the boolean column ``flag``, indicating whether the row's key exists in ``right``."""
    right_keys = right.selectExpr(*keys, f"true AS {flag}").distinct()
    return skew_join(rows, right_keys, keys).withColumn(flag, F.isnotnull(flag))


def skew_left_join(rows: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a left join that also handles hot keys in ``right``.

    Spark cannot split skewed partitions on the right side of a left join. A key that is hot there
    is guaranteed to match, so its rows can use an inner join. Key types must match on both sides.
    """
    right = right.dropna(subset=list(keys))
    is_hot, hot_rows = find_hot_keys(right, keys)
    if not hot_rows:
        return skew_join(rows, right, keys)
    hot_right = right.filter(is_hot)
    non_hot_joined = skew_join(
        anti_join(rows, hot_right, keys), right.filter(~is_hot), keys
    )
    return non_hot_joined.unionByName(
        skew_join(rows.filter(is_hot), hot_right, keys, "inner")
    )


def get_rows_to_upsert(
    incoming: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    version_exprs: Sequence[str],
) -> DataFrame:
    """Return the latest incoming row per key, unless the stored version is the same or newer."""
    version_sql = _struct_sql(version_exprs)
    stored_versions = stored.selectExpr(*keys, f"{version_sql} AS _held")
    return (
        last_per_key(incoming, keys, version_exprs)
        .join(stored_versions, list(keys), "left")
        .filter(f"_held IS NULL OR {version_sql} > _held")
        .drop("_held")
    )


def require_one_value_per_key(rows: DataFrame, keys: Sequence[str], table: str) -> None:
    """Raise :class:`KeyConflictError` if rows share a key but are not exact duplicates."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*rows.columns, *map(F.isnull, rows.columns))
    conflict_count = (
        rows.withColumn("_content", row_hash)
        .groupBy(*keys)
        .agg(F.expr("min(_content) != max(_content) AS _conflict"))
        .filter("_conflict")
        .count()
    )
    if conflict_count:
        raise KeyConflictError(
            f"{table} has {conflict_count} conflicting values of {', '.join(keys)}"
        )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    values_sql = ", ".join(f"`{name}`" for name in rows.columns if name not in keys)
    selected_row = agg_func(
        F.expr(f"struct({values_sql})"), F.expr(_struct_sql(order_by))
    )
    return (
        rows.groupBy(*keys).agg(selected_row.alias("_row")).selectExpr(*keys, "_row.*")
    )


def _struct_sql(expressions: Sequence[str]) -> str:
    return f"struct({', '.join(expressions)})"
