"""Queries that run the corpus operators on the full tables in a data directory."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkmill.llm import corpus, web_archives
from perkmill.llm.chats import format_chats
from perkmill.llm.corpus import read_table
from perkmill.llm.embedding_dedup import group_similar_embeddings
from perkmill.llm.jaccard_join import JaccardSettings, find_near_duplicate_groups
from perkmill.llm.language_id import fit_language_model
from perkmill.llm.mixing import plan_mixture
from perkmill.llm.packing import pack_documents
from perkmill.llm.quality_rules import BASE_THRESHOLDS, apply_thresholds
from perkmill.llm.runtime import store
from perkmill.llm.token_shards import read_token_shards, write_token_shards
from perkmill.llm.tokenizing import count_tokens
from perkmill.llm.url_filter import (
    ListEntry,
    MiningSettings,
    apply_url_list,
    classify_urls,
    mine_rules,
)
from perkmill.sources.folders import new_scratch_path

URL_LIST = (
    ListEntry("allow", "org", "/"),
    ListEntry("block", "example.org", "/es/"),
    ListEntry("block", "example.org", "/en/1"),
    ListEntry("allow", "com", "/fr/"),
    ListEntry("block", "com", "/de/"),
)


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 4-word shingles and a Jaccard threshold of 0.85."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(
        docs, JaccardSettings(shingle_words=4, threshold=0.85)
    )


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture with a near-uniform distribution over sources."""
    docs = read_table(spark, data_dir, "documents")
    token_counts = store(
        count_tokens(docs, corpus.word_vocabulary(), "doc_id", "source"), "counts"
    )
    return plan_mixture(token_counts, corpus.MIX_TARGET).apply(token_counts)


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the position of each document chunk."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(
        docs, corpus.word_vocabulary(), corpus.SEQUENCE_TOKENS, with_ids=False
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return their record metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    pages = read_table(spark, data_dir, "pages")
    web_archives.write_archives(pages, archive_dir, captured=datetime.now(timezone.utc))
    index_entries = web_archives.read_index(
        web_archives.list_archives(spark, archive_dir)
    )
    records = web_archives.read_records(index_entries)
    metadata = records.withColumn(
        "payload_bytes", F.length("payload").cast("long")
    ).drop("payload")
    return web_archives.resolve_revisits(metadata, "payload_bytes").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def chat_snapshot_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as training text, dropping any that are a prefix of a longer one."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify page URLs with the allow/block list, using mined rules for unlisted URLs."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    examples = apply_url_list(pages, URL_LIST).selectExpr(
        "url", "verdict = 'block' AS blocked"
    )
    rules = mine_rules(examples, MiningSettings(min_hosts=3))
    return classify_urls(pages, URL_LIST, rules).drop("url")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it meets the prose quality thresholds."""
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    base_stats = F.lit([threshold.statistic for threshold in BASE_THRESHOLDS])
    return apply_thresholds(
        read_table(spark, data_dir, "documents"), report=stat_cols
    ).select(
        "doc_id",
        *stat_cols,
        F.arrays_overlap("failed", base_stats).alias("base_failed"),
        "kept",
        "failed",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a rule model trained without the held-out labels."""
    scored = corpus.train_quality_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return scored.selectExpr(
        "doc_id",
        f"{corpus.IS_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {corpus.MIN_QUALITY_SCORE}D) AS predicted",
    )


def token_shard_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to token shards, read them back and return their positions and checksums."""
    shard_dir = new_scratch_path(spark, "shards")
    write_token_shards(
        read_table(spark, data_dir, "documents"), shard_dir, corpus.byte_vocabulary()
    )
    return read_token_shards(spark, shard_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings within each label at a cosine threshold of 0.98."""
    return group_similar_embeddings(
        read_table(spark, data_dir, "embeddings"), threshold=0.98
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans, holding out a third from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = "(crc32(string(doc_id)) % 3 = 1) IS TRUE"
    predictions = fit_language_model(docs.filter(f"NOT ({is_held_out})")).identify(docs)
    return predictions.selectExpr(
        "doc_id", f"{is_held_out} AS held_out", "* EXCEPT (doc_id)"
    )
