"""Query entry points that run ledger jobs against a data directory. Writes go to a scratch path."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from perkmill.ledger import reports
from perkmill.ledger.directory import ReferenceIndex
from perkmill.ledger.rows import IS_ACCRUAL, IS_REVERSAL
from perkmill.ledger.store import LedgerTable
from perkmill.plans.lineage import materialize
from perkmill.sources.folders import new_scratch_path
from perkmill.sources.inputs import read_input, read_inputs

SECOND_LOAD_FROM = date(2025, 9, 1)


def ledger_month_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger partitioned by month, append reversals as late data, and summarise it.

    The reversals are loaded twice to simulate a scheduler retry.
    """
    ledger = read_input(spark, data_dir, "cashback_ledger")
    table = LedgerTable(spark, new_scratch_path(spark, "ledger"))
    table.append(ledger.filter(f"NOT {IS_REVERSAL}"), "purchases")
    for _ in range(2):
        table.append(ledger.filter(IS_REVERSAL), "reversals")
    table_name = f"ledger_by_month_{uuid.uuid4().hex}"
    table.register(table_name)
    try:
        return materialize(
            reports.summarise_by_month(spark.table(table_name)), "summary"
        )
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def ledger_reference_directory(
    spark: SparkSession, data_dir: str, second_load_start: date = SECOND_LOAD_FROM
) -> DataFrame:
    """Load the ledger incrementally while maintaining the reference-to-month index.

    Older accruals are loaded first. The remaining rows are then loaded twice to simulate a retry
    after a crash.
    """
    ledger = read_input(spark, data_dir, "cashback_ledger")
    base_dir = new_scratch_path(spark, "books")
    index = ReferenceIndex(
        LedgerTable(spark, f"{base_dir}/ledger"), f"{base_dir}/references"
    )
    is_first_load = (
        f"({IS_ACCRUAL} AND tran_datetime < timestamp_ntz'{second_load_start}') IS TRUE"
    )
    index.load(ledger.filter(is_first_load), "early")
    for _ in range(2):
        index.load(ledger.filter(f"NOT ({is_first_load})"), "later")
    return index.entries.read()


def ledger_monthly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Produce every client's monthly statement with a running balance."""
    return reports.build_monthly_statements(
        read_input(spark, data_dir, "cashback_ledger")
    )


def ledger_partner_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cashback cost and reach by month, partner and product, with subtotals."""
    return reports.build_partner_rollup(read_input(spark, data_dir, "cashback_ledger"))


def ledger_cap_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the advertised cashback withheld due to caps, by month and channel."""
    return reports.compute_cap_savings(read_input(spark, data_dir, "cashback_ledger"))


def ledger_tier_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute cashback cost to each client's tier as of the purchase date."""
    return reports.compute_tier_cost(
        *read_inputs(spark, data_dir, "cashback_ledger", "loyalty_indicators")
    )


def ledger_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchase references with duplicate accruals, excess refunds or orphan reversals."""
    return reports.audit_references(read_input(spark, data_dir, "cashback_ledger"))
