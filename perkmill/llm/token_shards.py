"""Store a tokenized corpus as binary shards of bit-packed blocks, sorted by ascending ``doc_id``.

The output directory contains the shards (see ``tasks.shard_file``) and a Parquet ``manifest`` that
lists them. Each task attempt uses unique file names and Spark commits the manifest, so orphaned
files from failed or speculative attempts are never read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkmill.llm.runtime import commit_manifest, create_output_dir, ship_package
from perkmill.llm.tasks.arrays import split_text_batches
from perkmill.llm.tasks.shard_file import ShardReader, ShardWriter
from perkmill.llm.tasks.storage import create_file, open_file, unique_file_name
from perkmill.llm.tokenizing import Vocabulary
from perkmill.plans.sizing import fixed_partition_count
from perkmill.sources.folders import HadoopFolder

_MANIFEST_SCHEMA = "part long, number long, file string, n_tokens long"


def write_token_shards(
    docs: DataFrame, path: str, vocabulary: Vocabulary, shard_tokens: int = 2**28
) -> None:
    """Tokenize ``text`` and write shards of about ``shard_tokens`` tokens to a new directory.

    Each row is one document and is never split across shards. Null text is treated as empty. Null
    ``doc_id`` values sort first, and ties are broken by a hash of the text. Other columns are
    ignored. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    encode = vocabulary.for_tasks(spark)
    output_dir = create_output_dir(spark, path)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        batch_iter = split_text_batches(batches)
        for shard_index, first_batch in enumerate(batch_iter):
            file_name = (
                f"{partition_id:06d}-{shard_index:04d}-{unique_file_name('.ids')}"
            )
            with create_file(f"{output_dir}/{file_name}") as file:
                writer = ShardWriter(file)
                for batch in chain([first_batch], batch_iter):
                    writer.add(batch["doc_id"], *encode(batch["text"]))
                    if writer.n_tokens >= shard_tokens:
                        break
                writer.finish()
            entry = {
                "part": partition_id,
                "number": shard_index,
                "file": file_name,
                "n_tokens": writer.n_tokens,
            }
            yield pa.RecordBatch.from_pylist([entry])

    # Salt with the input partition id so that duplicate rows can span several range partitions.
    sorted_docs = (
        docs.selectExpr("bigint(doc_id) AS doc_id", "text")
        .selectExpr("*", "xxhash64(text) AS tie", "spark_partition_id() AS origin")
        .repartitionByRange("doc_id", "tie", "origin")
        .sortWithinPartitions("doc_id", "tie")
    )
    commit_manifest(
        sorted_docs.select("doc_id", "text").mapInArrow(
            write_partition, _MANIFEST_SCHEMA
        ),
        path,
    )


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` per document."""
    ship_package(spark)
    base_uri = HadoopFolder(spark, path).uri()

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{base_uri}/{shard['file']}") as file:
                yield from ShardReader(file).documents(shard["start"])

    # An unpartitioned window is acceptable here because there is only one row per shard.
    start = F.expr("sum(n_tokens) OVER (ORDER BY part, number) - n_tokens AS start")
    shards = (
        spark.read.schema(_MANIFEST_SCHEMA)
        .parquet(f"{path}/manifest")
        .select("file", start)
    )
    return shards.repartition(fixed_partition_count(spark)).mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )
