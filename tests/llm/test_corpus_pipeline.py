"""Tests for the output and edge-case handling of each corpus pipeline stage."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from perkmill.llm import corpus
from perkmill.llm.__main__ import main
from perkmill.llm.runtime import text_read_settings
from perkmill.plans.lineage import materialize
from tests.llm import plain
from tests.llm.rows import EDGE_CASE_DOCS, create_df_with_extra_columns
from tests.support import create_arrow_table, assert_rows_equal, collect_tuples

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Write a synthetic corpus: clean texts from id 0, then junk, numeric tables and near-duplicates."""
    rng = random.Random(0)
    clean = [plain.generate_words(rng, rng.randrange(80, 160)) for _ in range(100)]
    junk = [[f"{word}###" for word in plain.generate_words(rng, 80)] for _ in range(20)]
    numeric = [
        [f"{word} {rng.random():.4f}" for word in plain.generate_words(rng, 50)]
        for _ in range(40)
    ]
    near_duplicates = [[*words, "postscript"] for words in clean[:20]]
    rows = [
        (doc_id, " ".join(words), "web" if doc_id % 5 else None)
        for doc_id, words in enumerate(clean + junk + numeric + near_duplicates)
    ]
    labels = [(doc_id, int(doc_id < 100)) for doc_id in range(160)]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        create_arrow_table(DOCUMENTS_SCHEMA, rows), corpus_dir / "documents.parquet"
    )
    pq.write_table(
        create_arrow_table("doc_id long, quality int", labels),
        corpus_dir / "labels.parquet",
    )
    return str(corpus_dir)


@pytest.fixture(autouse=True)
def untuned_session(spark):
    """Unset the Spark read settings that a stage leaves behind when called directly."""
    unset_keys = list(text_read_settings(spark))
    yield
    for key in unset_keys:
        spark.conf.unset(key)


def test_each_stage_produces_expected_output(spark, planted):
    docs_df, ids_by_stage = corpus.read_table(spark, planted, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, planted))
        assert docs_df.columns == ["doc_id", "text", "source"]
        ids_by_stage[name] = [doc_id for (doc_id,) in collect_tuples(docs_df, "doc_id")]
    assert ids_by_stage["quality_rules"] == [*range(100), *range(120, 180)]
    assert ids_by_stage["quality_classifier"] == [*range(100), *range(160, 180)]
    assert ids_by_stage["near_duplicates"] == [*range(100)]
    sample_counts = Counter(ids_by_stage["source_mixing"])
    assert all(
        sample_counts[doc_id] <= 1 if doc_id % 5 else sample_counts[doc_id] >= 1
        for doc_id in range(100)
    )
    assert max(sample_counts.values()) > 1 and len(sample_counts) < 90

    expected = plain.pieces(
        corpus.word_vocabulary(), collect_tuples(docs_df, "doc_id", "text"), 4096
    )
    packed_df = corpus_pipeline.run(spark, planted)
    assert_rows_equal(packed_df.select(*PIECE_COLUMNS), expected)
    assert len(set(collect_tuples(packed_df, "sequence_id", "doc_id"))) == len(expected)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_does_not_modify_edge_case_rows(spark, planted, name, stage):
    text = " ".join(plain.generate_words(random.Random(1), 100))
    docs_df = create_df_with_extra_columns(
        spark, DOCUMENTS_SCHEMA, [*EDGE_CASE_DOCS, (None, text, None)]
    )
    result_df = stage(spark, docs_df, planted)
    assert result_df.columns == docs_df.columns
    rows = collect_tuples(result_df)
    assert set(rows) <= set(collect_tuples(docs_df)) and text in [
        row[1] for row in rows
    ]


def test_stages_produce_expected_output_for_edge_case_rows(spark, planted):
    clean_doc = (50, " ".join(plain.generate_words(random.Random(1), 100)))
    rows = [*EDGE_CASE_DOCS, clean_doc]
    vocabulary = corpus.word_vocabulary()
    docs_df = create_df_with_extra_columns(spark, DOCUMENTS_SCHEMA, rows)

    def run_stage(stage):
        return collect_tuples(stage(spark, docs_df, planted), "doc_id", "text")

    ten_word_multilingual_doc = EDGE_CASE_DOCS[7]
    assert run_stage(corpus_pipeline.quality_rules) == [
        ten_word_multilingual_doc,
        clean_doc,
    ]
    scored = collect_tuples(
        corpus.train_quality_model(spark, planted).score(docs_df),
        "doc_id",
        "text",
        "score",
    )
    accepted = [row[:2] for row in scored if row[2] >= corpus.MIN_QUALITY_SCORE]
    assert run_stage(corpus_pipeline.quality_classifier) == accepted
    assert run_stage(corpus_pipeline.source_mixing) == collect_tuples(rows)
    packed_df = corpus_pipeline.best_fit_packing(spark, docs_df, planted)
    assert_rows_equal(
        packed_df.select(*PIECE_COLUMNS), plain.pieces(vocabulary, rows, 4096)
    )


def test_stage_applies_read_settings_without_overriding_user_config(spark, planted):
    spark.conf.set("spark.sql.parquet.columnarReaderBatchSize", "1000")
    corpus_pipeline.quality_rules(
        spark, create_df_with_extra_columns(spark, DOCUMENTS_SCHEMA), planted
    )
    assert spark.conf.get("spark.sql.parquet.columnarReaderBatchSize") == "1000"
    assert spark.conf.get("parquet.hadoop.vectored.io.enabled") == "false"


def test_cli_runs_query(spark, planted, tmp_path):
    main(["quality_rules", f"--data={planted}", f"--output={tmp_path / 'out'}"])
    assert spark.read.parquet(str(tmp_path / "out")).filter("NOT kept").count() == 20


def test_empty_input_writes_no_sequences_and_preserves_config(spark, tmp_path):
    settings_before = text_read_settings(spark)
    pq.write_table(
        create_arrow_table(DOCUMENTS_SCHEMA, []), tmp_path / "documents.parquet"
    )
    pq.write_table(
        create_arrow_table("doc_id long, quality int", []), tmp_path / "labels.parquet"
    )
    corpus_pipeline.main([f"--data={tmp_path}", f"--output={tmp_path / 'out'}"])
    assert spark.read.parquet(str(tmp_path / "out")).count() == 0
    assert settings_before and text_read_settings(spark) == settings_before
