"""Business rule and city lookups, stored together in the ``lookup_entries`` table."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from perkmill.operators.keyed import require_one_value_per_key
from perkmill.plans.skew import skew_join
from perkmill.sources.inputs import read_input

MAX_BROADCAST_ROWS = 200_000

# Up to this many codes, a literal IN list is cheaper than a join.
_MAX_LISTED_CODES = 500


class Lookups:
    """Lookup tables, joined by broadcast when they are small and by shuffle otherwise."""

    def __init__(
        self, entries_df: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
    ):
        self.entries = entries_df
        self.max_broadcast_rows = max_broadcast_rows

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Lookups:
        """Read the lookup tables from ``data_dir``."""
        return cls(read_input(spark, data_dir, "lookup_entries"))

    def of(self, kind: str, *exprs: str) -> DataFrame:
        """Select the SQL expressions ``exprs`` from the entries of the ``kind`` lookup."""
        return self.entries.filter(f"kind = '{kind}'").selectExpr(*exprs)

    def entry(self, kind: str, code: str) -> Row | None:
        """Return the entry for ``code`` in the ``kind`` lookup, or None if there is none."""
        return self.of(kind, "*").filter(F.col("code") == code).first()

    def attach(self, df: DataFrame, lookup_df: DataFrame, *join_keys: str) -> DataFrame:
        """Left-join ``df`` to ``lookup_df``, which must be no larger than its source entries."""
        if self._fits_broadcast:
            return df.join(F.broadcast(lookup_df), list(join_keys), "left")
        return skew_join(df, lookup_df, join_keys)

    def flag(self, df: DataFrame, kind: str, code_col: str, flag_col: str) -> DataFrame:
        """Add a boolean ``flag_col`` indicating whether ``code_col`` is in the ``kind`` lookup."""
        codes = sorted(
            {code for entry_kind, code in self._first_keys if entry_kind == kind}
        )
        if self._fits_broadcast and len(codes) <= _MAX_LISTED_CODES:
            return df.withColumn(flag_col, F.col(code_col).isin(codes).eqNullSafe(True))
        codes_df = self.of(
            kind, f"code AS {code_col}", f"true AS {flag_col}"
        ).distinct()
        return self.attach(df, codes_df, code_col).withColumn(
            flag_col, F.isnotnull(flag_col)
        )

    def has_codes_of(self, other: Lookups, *kinds: str) -> bool:
        """Return whether ``other`` has the same codes for ``kinds``, ignoring all other columns."""
        left_df, right_df = (
            lookups.entries.filter(F.col("kind").isin(*kinds)).select("kind", "code")
            for lookups in (self, other)
        )
        return left_df.exceptAll(right_df).union(right_df.exceptAll(left_df)).isEmpty()

    def validate(self) -> None:
        """Fail if a rule lookup has duplicate keys, which would cause join fan-out."""
        rules_df = self.entries.filter("kind != 'city'").selectExpr(
            "kind",
            "code",
            "IF(kind = 'partner_rate', product_name, NULL) AS product_name",
            "monotonically_increasing_id() AS entry_id",
        )
        require_one_value_per_key(rules_df, rules_df.columns[:-1], "lookup_entries")

    @property
    def _fits_broadcast(self) -> bool:
        return len(self._first_keys) <= self.max_broadcast_rows

    @cached_property
    def _first_keys(self) -> list[Row]:
        """The entries' non-null ``(kind, code)`` pairs, limited to ``max_broadcast_rows + 1``."""
        return (
            self.entries.select("kind", "code")
            .dropna()
            .take(self.max_broadcast_rows + 1)
        )
