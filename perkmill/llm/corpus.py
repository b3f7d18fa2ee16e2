"""Corpus table access and settings shared by the queries and the pipeline."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from perkmill.llm.mixing import MixTarget
from perkmill.llm.quality_classifier import RuleEnsemble, fit_rule_ensemble
from perkmill.llm.tokenizing import Vocabulary
from perkmill.sources.inputs import input_path

SEQUENCE_TOKENS = 4096
MIN_QUALITY_SCORE = 0.3
MIX_TARGET = MixTarget(entropy=0.9999, max_epochs=4)

# 20% holdout split. These documents' labels are never used for training.
IS_HELD_OUT = "(crc32(string(doc_id)) % 5 = 0) IS TRUE"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages``, ``conversations`` or ``embeddings``."""
    return spark.read.parquet(input_path(data_dir, table))


def word_vocabulary(folder: str | None = None) -> Vocabulary:
    """Return the training sequence vocabulary from ``folder`` (default: ``TOKENIZER_DIR``)."""
    return Vocabulary(_tokenizer_path(folder, "word_bpe_49k.json"), end_id=1)


def byte_vocabulary(folder: str | None = None) -> Vocabulary:
    """Return the lossless token shard vocabulary from ``folder`` (default: ``TOKENIZER_DIR``)."""
    return Vocabulary(_tokenizer_path(folder, "byte_bpe_50k.json"), end_id=2)


def train_quality_model(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Train the quality model on the labelled documents in ``data_dir``, excluding the holdout."""
    labels_df = read_table(spark, data_dir, "labels").filter(f"NOT ({IS_HELD_OUT})")
    return fit_rule_ensemble(read_table(spark, data_dir, "documents"), labels_df)


def _tokenizer_path(folder: str | None, filename: str) -> str:
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder of {filename}, or set TOKENIZER_DIR")
    return os.path.join(folder, filename)
