"""Test that cached encoding matches the reference tokenizer and token shards round-trip."""

import random
import shutil
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from perkmill.llm import corpus, queries
from perkmill.llm.tasks import encoder
from perkmill.llm.tasks.pfor import decode_blocks, encode_blocks
from perkmill.llm.tasks.shard_file import ShardReader, ShardWriter
from perkmill.llm.token_shards import read_token_shards, write_token_shards
from perkmill.llm.tokenizing import Vocabulary
from perkmill.session import changed_settings
from tests.llm import plain
from tests.llm.rows import EDGE_CASE_DOCS, documents
from tests.support import assert_rows_equal, data_dir, collect_tuples


def assert_encodes_like_the_tokenizer(vocabulary):
    rng = random.Random(0)
    fragments = [
        *"  \n\n\t\rab1.'é\u0301\u00a0\u0085\u2003\u3000\x1c€",
        "'s",
        "the",
        "Σ",
    ]
    cached_encoder = encoder.Encoder(Path(vocabulary.path).read_text(encoding="utf-8"))
    for _ in range(3):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(1500)
        ]
        texts += plain.EDGE_CASE_TEXTS
        ids, offsets = cached_encoder.encode(
            pa.array(["skipped", *texts])[1:], vocabulary.end_id
        )
        actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
        assert actual == [plain.encode_text(vocabulary, text) for text in texts]


@pytest.mark.parametrize("vocabulary", [corpus.byte_vocabulary, corpus.word_vocabulary])
def test_encoder_matches_tokenizer_when_word_cache_overflows(vocabulary, monkeypatch):
    monkeypatch.setattr(encoder, "CACHE_BYTES", 100_000)
    assert_encodes_like_the_tokenizer(vocabulary())


@pytest.mark.parametrize("vocabulary", [corpus.byte_vocabulary, corpus.word_vocabulary])
def test_encodes_batch_without_words(vocabulary):
    cached_encoder = encoder.Encoder(
        Path(vocabulary().path).read_text(encoding="utf-8")
    )
    for texts in ([None], ["", None], [" "], ["word"], [""]):
        ids, _ = cached_encoder.encode(
            pa.array(texts, pa.string()), vocabulary().end_id
        )
        assert ids.tolist() == sum(
            (plain.encode_text(vocabulary(), text) for text in texts), []
        )


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    tokenizer = Tokenizer.from_file(corpus.byte_vocabulary().path)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    assert_encodes_like_the_tokenizer(Vocabulary(str(tmp_path / "prefixed.json"), 0))


@settings(max_examples=150, deadline=None)
@given(st.integers(0, 2**32), st.lists(st.integers(0, 32), min_size=1, max_size=6))
def test_blocks_round_trip_at_every_bit_width(seed, bit_widths):
    rng = np.random.default_rng(seed)
    ids = np.concatenate([rng.integers(0, 2**width, 128) for width in bit_widths])
    outlier_mask = rng.random(len(ids)) < rng.choice([0, 0.05, 0.3])
    ids[outlier_mask] = rng.integers(0, 2 ** rng.integers(1, 33), outlier_mask.sum())
    assert np.array_equal(decode_blocks(*encode_blocks(ids.astype(np.uint32))), ids)


def test_outlier_is_patched_without_increasing_block_bit_width():
    ids = 1000 + np.arange(128, dtype=np.uint32) % 4
    ids[5] = 1000 + (7 << 2) + 1
    content, offsets = encode_blocks(ids)
    header = (1000).to_bytes(4, "little") + bytes([2, 1, 1])
    packed_byte = 0b11100100
    patch = [5, 7]
    assert content.tobytes() == header + bytes([packed_byte] * 32 + patch)
    assert offsets.tolist() == [0, 41]


def test_shard_reader_supports_range_reads_and_rejects_truncated_shard():
    ids = np.arange(1000, dtype=np.uint32) ** 2
    sink = pa.BufferOutputStream()
    writer = ShardWriter(sink)
    writer.add(pa.array([1, 2]), ids[:300], np.array([0, 100, 300]))
    writer.add(pa.array([3]), ids[300:], np.array([0, 700]))
    writer.finish()
    content = sink.getvalue()
    for start, end in [(0, 1), (127, 129), (256, 384), (290, 1000)]:
        assert np.array_equal(
            ShardReader(pa.BufferReader(content)).ids(start, end), ids[start:end]
        )
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(pa.BufferReader(content[:-1]))


def test_edge_case_rows_round_trip_in_order_and_orphan_files_are_ignored(
    spark, tmp_path
):
    vocabulary = corpus.byte_vocabulary()
    output_dir = tmp_path / "token shards"
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_shards(
            documents(spark, EDGE_CASE_DOCS),
            str(output_dir),
            vocabulary,
            shard_tokens=10,
        )
    shard_paths = sorted(output_dir.glob("*.ids"))
    shutil.copy(shard_paths[0], output_dir / "000000-0000-lost-attempt.ids")
    rows = collect_tuples(
        read_token_shards(spark, str(output_dir)), "start", "n_tokens", "doc_id", "ids"
    )
    starts, lengths, doc_ids, _ = map(list, zip(*rows))
    expected = [
        (doc_id, plain.pack_token_ids(plain.encode_text(vocabulary, text)))
        for doc_id, text in EDGE_CASE_DOCS
    ]
    assert_rows_equal([row[2:] for row in rows], expected)
    assert len(shard_paths) > 1 and starts == [0, *accumulate(lengths[:-1])]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]


def test_empty_input_round_trips_and_existing_output_is_rejected(spark, tmp_path):
    write_token_shards(documents(spark), str(tmp_path), corpus.byte_vocabulary())
    assert read_token_shards(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_shards(documents(spark), str(tmp_path), corpus.byte_vocabulary())


def test_token_shard_query_matches_tokenizer(spark):
    expected, start = [], 0
    for doc_id, text in collect_tuples(plain.table("documents"), "doc_id", "text"):
        ids = plain.encode_text(corpus.byte_vocabulary(), text)
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(plain.pack_token_ids(ids)))
        )
        start += len(ids)
    assert_rows_equal(queries.token_shard_round_trip(spark, data_dir()), expected)
