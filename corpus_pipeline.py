"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but
the last return unmodified rows of ``docs`` and preserve its schema. Empty input gives empty output.

A stage's result is evaluated lazily, when the caller writes it, so each stage leaves the session
tuned for reading long texts. :func:`run` restores the original settings on exit.
"""

from __future__ import annotations

import math
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from perkmill.llm import corpus
from perkmill.llm.jaccard_join import drop_near_duplicates
from perkmill.llm.mixing import plan_mixture
from perkmill.llm.packing import assemble_sequences, pack_documents
from perkmill.llm.quality_rules import filter_by_thresholds
from perkmill.llm.runtime import text_read_settings, tune_text_reads
from perkmill.llm.tokenizing import count_tokens
from perkmill.plans.lineage import LoopState
from perkmill.session import build_session, changed_settings
from perkmill.sources.folders import scratch_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by the prose quality thresholds. Null and empty texts are dropped."""
    tune_text_reads(spark)
    return filter_by_thresholds(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality model accepts. Null text is scored as empty text.

    The model is trained on the unfiltered labelled documents in ``sf_dir``, which still include
    the low-quality examples.
    """
    tune_text_reads(spark)
    return corpus.train_quality_model(spark, sf_dir).keep(
        docs, corpus.MIN_QUALITY_SCORE
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents at 80% Jaccard similarity over five-word shingles.

    The lowest id in each cluster is kept, and duplicate rows are collapsed to one. Null and empty
    texts never match another document, so they are retained.
    """
    tune_text_reads(spark)
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. Null counts as a source of its own."""
    tune_text_reads(spark)
    token_counts = count_tokens(docs, corpus.word_vocabulary(), "doc_id", "source")
    mixture = plan_mixture(token_counts, corpus.MIX_TARGET)
    return mixture.apply(
        docs.selectExpr("struct(*) AS row", "doc_id", "source")
    ).select("row.*")


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids and training sequence position of every row, including duplicates.

    Upsampled copies are packed into different sequences. Null text is treated as empty.
    """
    tune_text_reads(spark)
    vocabulary = corpus.word_vocabulary()
    epochs = math.ceil(corpus.MIX_TARGET.max_epochs)
    return pack_documents(docs, vocabulary, corpus.SEQUENCE_TOKENS, copies_apart=epochs)


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("near_duplicates", near_duplicates),
    ("source_mixing", source_mixing),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written to Parquet. Its scratch files and the previous stage's output
    are then deleted.
    """
    docs = corpus.read_table(spark, sf_dir, "documents")
    stage_outputs = LoopState("stage")
    with changed_settings(spark, text_read_settings(spark)):
        for _, stage in STAGES:
            with scratch_scope(spark):
                docs = stage_outputs.store(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write one row of token ids per training sequence."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder with documents and labels"
    )
    parser.add_argument("--output", required=True, help="new folder for the sequences")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("corpus pipeline")
    assemble_sequences(run(spark, args.data)).write.parquet(args.output)


if __name__ == "__main__":
    main()
