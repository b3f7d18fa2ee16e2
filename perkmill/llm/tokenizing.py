"""Tokenize documents using a tokenizer file from the ``tokenizers`` library.

Token ids are serialized as little-endian unsigned 32-bit integers, in one binary value per row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from perkmill.llm.runtime import ship_package
from perkmill.llm.tasks.arrays import sizes_to_offsets, split_text_batches, to_binaries
from perkmill.llm.tasks.encoder import encoder_for

EncodeFn = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file on the submitting machine and the end-of-document token id.

    No other special tokens are added, and special token strings in the input are encoded as plain
    text. Null text is treated as empty, so it encodes to just ``end_id``.
    """

    path: str
    end_id: int

    def for_tasks(self, spark: SparkSession) -> EncodeFn:
        """Return an executor-side function that encodes texts into token ids and row offsets."""
        ship_package(spark)
        tokenizer_json = spark.sparkContext.broadcast(
            Path(self.path).read_text(encoding="utf-8")
        )
        end_id = self.end_id
        return lambda texts: encoder_for(tokenizer_json.value).encode(texts, end_id)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, *columns: str) -> DataFrame:
    """Return ``columns`` and ``n_tokens``, the token count of ``text`` including the end token."""
    encode = vocabulary.for_tasks(docs.sparkSession)

    def add_token_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            _, offsets = encode(batch["text"])
            yield batch.select(columns).append_column(
                "n_tokens", pa.array(np.diff(offsets))
            )

    schema = StructType(list(docs.select(*columns).schema)).add("n_tokens", "long")
    return docs.select(*columns, "text").mapInArrow(add_token_counts, schema)


def token_pieces(docs: DataFrame, vocabulary: Vocabulary, max_length: int) -> DataFrame:
    """Split each document into chunks of ``max_length`` tokens; only the last may be shorter.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids``. Each row is a separate document, even if its ``doc_id`` is null or duplicated.
    """
    encode = vocabulary.for_tasks(docs.sparkSession)

    def chunk_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            token_ids, offsets = encode(batch["text"])
            chunk_counts = -(-np.diff(offsets) // max_length)
            row_indices = np.repeat(np.arange(len(batch)), chunk_counts)
            chunk_indices = (
                np.arange(len(row_indices))
                - sizes_to_offsets(chunk_counts)[row_indices]
            )
            bounds = np.append(
                offsets[row_indices] + chunk_indices * max_length, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * max_length,
                    "length": np.diff(bounds),
                    "ids": to_binaries(token_ids, bounds),
                }
            )

    return docs.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
        chunk_documents, "doc_id long, piece int, start long, length long, ids binary"
    )
