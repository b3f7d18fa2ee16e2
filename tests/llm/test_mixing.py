"""Test that data mixtures satisfy the entropy target, epoch limit and per-source token quotas."""

import math
import random
import struct
from collections import Counter, defaultdict
from itertools import count

import pytest
import xxhash

from perkmill.llm import corpus, queries
from perkmill.llm.mixing import MixTarget, choose_exponent, plan_mixture
from tests.llm import plain
from tests.llm.rows import create_df_with_extra_columns
from tests.support import data_dir, collect_tuples

COUNTS_SCHEMA = "doc_id long, source string, n_tokens long"
TOKEN_TOTALS = [900_000, 50_000, 50_000, 2_000]


def weights(exponent, totals=TOKEN_TOTALS):
    return [
        tokens**exponent / sum(total**exponent for total in totals) for tokens in totals
    ]


def normalized_entropy(exponent):
    return -sum(weight * math.log(weight) for weight in weights(exponent)) / math.log(
        len(TOKEN_TOTALS)
    )


def test_exponent_meets_entropy_target():
    exponent = choose_exponent(
        Counter(TOKEN_TOTALS), MixTarget(entropy=0.7, max_epochs=1000)
    )
    assert normalized_entropy(exponent) == pytest.approx(0.7)


def test_max_epochs_takes_precedence_over_entropy_target():
    exponent = choose_exponent(
        Counter(TOKEN_TOTALS), MixTarget(entropy=1, max_epochs=3)
    )
    assert sum(TOKEN_TOTALS) * weights(exponent)[-1] / TOKEN_TOTALS[
        -1
    ] == pytest.approx(3)


@pytest.mark.parametrize("histogram", [{}, {10: 1}, {10: 3}, {100: 1, 101: 1}])
def test_balanced_corpus_is_not_reweighted(histogram):
    assert choose_exponent(histogram, MixTarget()) == 1


def test_rejects_budget_exceeding_epoch_limit():
    with pytest.raises(ValueError, match="cannot fill"):
        choose_exponent({10: 2}, MixTarget(budget=100, max_epochs=4))


def test_each_source_fills_quota_with_full_epochs_and_one_partial_epoch(spark):
    rng = random.Random(0)
    sources = rng.choices(["web", "books", None, "code"], [80, 12, 6, 2], k=4000)
    rows = [
        (doc_id, source, rng.randint(1, 100)) for doc_id, source in enumerate(sources)
    ]
    counts_df = create_df_with_extra_columns(spark, COUNTS_SCHEMA, rows)
    mixture = plan_mixture(
        counts_df, MixTarget(budget=150_000, entropy=0.9), block_tokens=200
    )
    mixed_rows = collect_tuples(
        mixture.apply(counts_df), "position", "source", "doc_id", "epoch", "n_tokens"
    )

    totals = {
        source: sum(row[2] for row in rows if row[1] == source)
        for source in set(sources)
    }
    for source, weight in zip(totals, weights(mixture.exponent, totals.values())):
        sampled_rows = [row for row in mixed_rows if row[1] == source]
        assert 0 <= 150_000 * weight - sum(row[4] for row in sampled_rows) <= 101
        full_epochs = int(150_000 * weight // totals[source])
        sample_counts = Counter(row[2] for row in sampled_rows)
        assert {sample_counts[row[0]] for row in rows if row[1] == source} <= {
            full_epochs,
            full_epochs + 1,
        }
        first_half_tokens = sum(row[4] for row in sampled_rows if row[0] < 0.5)
        assert first_half_tokens == pytest.approx(75_000 * weight, rel=0.2)
    assert len({row[2:4] for row in mixed_rows}) == len(mixed_rows)
    assert max(row[3] for row in mixed_rows) == 3
    repartitioned_mix_df = mixture.apply(counts_df.repartition(5, "n_tokens"))
    assert (
        collect_tuples(
            repartitioned_mix_df, "position", "source", "doc_id", "epoch", "n_tokens"
        )
        == mixed_rows
    )


def test_mixture_handles_edge_case_rows(spark):
    rows = [
        (1, "a", 5),
        (1, "a", 5),
        (None, "a", None),
        (2, None, 10),
        (3, "b", 0),
        (4, "b", -1),
    ]
    counts_df = create_df_with_extra_columns(spark, COUNTS_SCHEMA, rows)
    mixed_df = plan_mixture(counts_df, MixTarget(budget=40)).apply(counts_df)
    assert mixed_df.columns == counts_df.columns
    assert collect_tuples(mixed_df, "doc_id", "source", "n_tokens") == collect_tuples(
        rows[:4] * 2
    )


def test_empty_input_returns_empty_mixture(spark):
    counts_df = create_df_with_extra_columns(spark, COUNTS_SCHEMA)
    assert plan_mixture(counts_df).apply(counts_df).count() == 0


def test_logs_when_tiny_source_makes_entropy_target_unreachable(spark, caplog):
    counts_df = create_df_with_extra_columns(
        spark, COUNTS_SCHEMA, [(1, "web", 9000), (2, "books", 900), (3, "stray", 1)]
    )
    assert plan_mixture(counts_df).entropy < 0.5
    assert "a source of 1 tokens would repeat more than 4 times" in caplog.text


def test_excludes_document_larger_than_source_quota(spark):
    counts_df = create_df_with_extra_columns(
        spark, COUNTS_SCHEMA, [(1, "a", 90), (2, "b", 25)]
    )
    mixed_df = plan_mixture(counts_df, MixTarget(budget=110, entropy=1)).apply(
        counts_df
    )
    assert collect_tuples(mixed_df, "doc_id", "epoch") == [(2, 0), (2, 1)]


def seeded_hash(*values):
    """Reproduce Spark's ``xxhash64(0, *values)`` for string and long values."""
    state = xxhash.xxh64_intdigest(bytes(4), 42)
    for value in (value for value in values if value is not None):
        encoded = value.encode() if isinstance(value, str) else struct.pack("<q", value)
        state = xxhash.xxh64_intdigest(encoded, state)
    return state - (state >> 63 << 64)


def sample_sequentially(source, doc_lengths, quota):
    n_blocks = math.ceil(sum(doc_lengths.values()) / 2**16)
    for epoch in count():
        block_hashes = {
            key: seeded_hash(source, epoch, seeded_hash(key) % n_blocks)
            for key in doc_lengths
        }
        for _, _, doc_id in sorted(
            (block_hash, seeded_hash(key), key)
            for key, block_hash in block_hashes.items()
        ):
            quota -= doc_lengths[doc_id]
            if quota < 0:
                return
            yield doc_id, epoch


def test_temperature_mix_query_matches_sequential_sampling(spark):
    lengths_by_source = defaultdict(dict)
    for row in plain.table("documents"):
        ids = plain.encode_text(corpus.word_vocabulary(), row["text"])
        lengths_by_source[row["source"]][row["doc_id"]] = len(ids)
    totals = [sum(doc_lengths.values()) for doc_lengths in lengths_by_source.values()]
    exponent = choose_exponent(Counter(totals), corpus.MIX_TARGET)
    expected = [
        sample
        for (source, doc_lengths), weight in zip(
            lengths_by_source.items(), weights(exponent, totals)
        )
        for sample in sample_sequentially(
            source, doc_lengths, int(weight * sum(totals))
        )
    ]
    assert 0 < exponent < 1 and {epoch for _, epoch in expected} == {0, 1}
    assert collect_tuples(
        queries.temperature_mix(spark, data_dir()), "doc_id", "epoch"
    ) == sorted(expected)
