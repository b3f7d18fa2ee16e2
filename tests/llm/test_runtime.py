"""Test that processing in batches and blocks bounds disk and memory usage."""

from pathlib import Path

from perkmill.llm.frames import block_count_sql
from perkmill.llm.runtime import store_in_batches
from tests.support import assert_rows_equal


def test_store_in_batches_combines_rows_and_cleans_up_shuffle_files(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir.getPath()) for local_dir in disk_manager.localDirs()]
    leftover_counts = []

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    def build_batch(batch_index):
        batch_df = spark.range(
            100 * batch_index, 100 * batch_index + 100, 1, 1
        ).repartition(2, "id")
        leftover_counts.append(len(list_shuffle_files() - initial_files))
        return batch_df

    initial_files = list_shuffle_files()
    stored_df = store_in_batches(spark, build_batch, 6, "numbers")
    assert_rows_equal(stored_df, [(i,) for i in range(600)])
    # Spark cleans up shuffles asynchronously, so the latest shuffle file may still exist.
    assert max(leftover_counts) <= 1


def test_block_count_grows_with_vector_dimension(spark):
    dimensions_df = spark.sql(
        "SELECT explode(array(0, 64, 4096, 3000000)) AS dimension"
    )
    block_counts_df = dimensions_df.selectExpr(
        "dimension", block_count_sql("10000", 8192)
    )
    assert_rows_equal(block_counts_df, [(0, 2), (64, 2), (4096, 20), (3000000, 10000)])
