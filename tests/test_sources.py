"""Test round trips, failure recovery and idempotency for stored tables, files and the database."""

import uuid

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from perkmill.ledger.queries import ledger_month_store
from perkmill.ledger.store import LedgerTable
from perkmill.plans.lineage import LoopState, materialize
from perkmill.sources.files import read_csv, write_csv, write_partitioned
from perkmill.sources.folders import HadoopFolder, new_scratch_path, scratch_scope
from perkmill.sources.tables import AppendTable, KeyedTable
from tests.cashback_world import stored
from tests.support import (
    assert_rows_equal,
    data_dir,
    create_df,
    get_query_plan,
    collect_tuples,
)

KEY_VALUE_SCHEMA = "key int, value string"


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    path = new_scratch_path(spark, "anything")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert path.startswith(checkpoint_dir)
    assert path != new_scratch_path(spark, "anything")


def test_scratch_scope_deletes_only_paths_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        folder = HadoopFolder(spark, new_scratch_path(spark, "passing"))
        outer_df.write.parquet(folder.path)
        assert folder.names()
    assert (folder.names(), outer_df.count()) == ([], 3)


def test_loop_state_retains_only_latest_checkpoint(spark):
    state = LoopState("counting")
    first_df = state.store(spark.range(3))
    folder = HadoopFolder(spark, first_df.inputFiles()[0].rpartition("/")[0])
    with scratch_scope(spark):
        second_df = state.store(first_df.selectExpr("id + 1 AS id"))
    assert (folder.names(), collect_tuples(second_df)) == ([], [(1,), (2,), (3,)])


def test_ledger_month_store_leaves_catalog_unchanged(spark):
    tables_before = spark.catalog.listTables()
    assert ledger_month_store(spark, data_dir("sf0.001")).count() > 0
    assert spark.catalog.listTables() == tables_before


class TestAppendTable:
    def test_compaction_reduces_files_read(self, spark, tmp_path):
        table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, compact_after=4)
        rows = [(key, "v") for key in range(8)]
        for row in rows:
            table.append(create_df(spark, KEY_VALUE_SCHEMA, [row]).coalesce(1))
        assert (
            collect_tuples(table.read()) == rows and len(table.read().inputFiles()) == 4
        )
        assert collect_tuples(spark.read.parquet(str(tmp_path)), "key", "value") == rows

    def test_named_load_is_idempotent(self, spark, tmp_path):
        table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
        assert table.read().count() == 0
        for name in ("first", "first", "second"):
            table.append(
                create_df(spark, KEY_VALUE_SCHEMA, [(1, name), (1, name)]), name
            )
        assert collect_tuples(table.read()) == [(1, "first")] * 2 + [(1, "second")] * 2
        assert collect_tuples(table.read("second")) == [(1, "second")] * 2

    def test_failed_load_commits_nothing_and_can_be_retried(self, spark, tmp_path):
        table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
        df = spark.range(8, numPartitions=4).selectExpr(
            "int(id) AS key", "'x' AS value"
        )
        with pytest.raises(SparkRuntimeException):
            table.append(df.filter("assert_true(key < 7) IS NULL"), "load")
        assert table.read().count() == 0
        table.append(df, "load")
        assert spark.read.parquet(str(tmp_path)).count() == 8

    def test_rejects_path_traversal_in_load_name(self, spark, tmp_path):
        with pytest.raises(ValueError):
            AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).append(
                create_df(spark, KEY_VALUE_SCHEMA), "../elsewhere"
            )

    def test_ledger_supports_catalog_reads_and_month_partition_pruning(
        self, spark, tmp_path
    ):
        table = LedgerTable(spark, str(tmp_path))
        name = f"ledger_{uuid.uuid4().hex}"
        for timestamp in ("2025-06-30 23:59", None, "2025-06-01"):
            table.append(
                create_df(spark, "cashback_ledger", [stored("R", 5, timestamp)])
            )
            table.register(name)
        assert collect_tuples(spark.table(name), "month_key") == [
            ("2025-06",),
            ("2025-06",),
            ("undated",),
        ]
        assert "PartitionFilters: [isnotnull(month_key" in get_query_plan(
            table.read().filter("month_key = ''")
        )


def test_keyed_table_keeps_latest_rows_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_after=3)
    expected = {0: "opening"}
    for step in range(7):
        table.start_with(create_df(spark, KEY_VALUE_SCHEMA, [(0, "opening")]))
        changes = {1: f"step {step}", 2 + step % 3: None if step % 2 else "even"}
        table.upsert(create_df(spark, KEY_VALUE_SCHEMA, changes.items()))
        expected.update(changes)
        assert_rows_equal(table.read(), expected.items())
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) <= 3
    assert collect_tuples(
        table.read(matching=create_df(spark, "key int", [(1,), (1,)]))
    ) == [(1, "step 6")]


class TestFiles:
    def test_csv_round_trip_preserves_arbitrary_strings(self, spark, tmp_path):
        values = [
            "",
            None,
            " padded ",
            'a "b", c',
            "back\\",
            '\\"',
            "\\N",
            "null",
            "#",
            "é😀",
            "x" * 50_000,
        ]
        values += ["one\ntwo", "one\r\ntwo", "one\rtwo", "\n", '"', '""', "\t"]
        df = create_df(spark, KEY_VALUE_SCHEMA, enumerate(values))
        write_csv(df.repartition(2), str(tmp_path / "csv"))
        assert_rows_equal(
            read_csv(spark, str(tmp_path / "csv"), KEY_VALUE_SCHEMA), enumerate(values)
        )

    def test_read_csv_matches_columns_by_name_or_infers_schema(self, spark, tmp_path):
        (tmp_path / "a.csv").write_bytes(b"stars,value,key\r\n4.5,x,007\r\n")
        assert collect_tuples(
            read_csv(spark, f"{tmp_path}/*.csv", KEY_VALUE_SCHEMA)
        ) == [("4.5", "x", 7)]
        assert collect_tuples(read_csv(spark, str(tmp_path))) == [(4.5, "x", 7)]
        with pytest.raises(ValueError, match="lacks the columns city"):
            read_csv(spark, str(tmp_path), "city string")

    def test_skewed_partition_is_written_by_multiple_tasks(self, spark, tmp_path):
        df = spark.range(3000).withColumn(
            "cell", F.expr("IF(id < 2000, 'hot', string(id % 5))")
        )
        write_partitioned(df, str(tmp_path / "out"), "cell")
        assert len(list(tmp_path.glob("out/cell=hot/*.parquet"))) > 3

    def test_refuses_to_overwrite_directory_with_unrelated_files(self, spark, tmp_path):
        (tmp_path / "notes.txt").write_text("keep me")
        with pytest.raises(FileExistsError):
            write_partitioned(
                create_df(spark, KEY_VALUE_SCHEMA, [(1, "a")]),
                str(tmp_path),
                "value",
                "overwrite",
            )
        assert (tmp_path / "notes.txt").exists()
