"""Tests that the Jaccard join returns the same pairs and groups as an all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from perkmill.llm import jaccard_join, queries
from perkmill.llm.jaccard_join import (
    JaccardSettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_texts,
)
from perkmill.llm.tasks import shingles
from perkmill.llm.tasks.signatures import signatures
from tests.llm import plain
from tests.llm.rows import EDGE_CASE_DOCS, documents
from tests.support import assert_rows_equal, data_dir, collect_tuples


def generate_near_duplicate_corpus(seed):
    """Generate near-threshold clusters, a chain of successive edits and texts sharing a passage."""
    rng = random.Random(seed)

    def apply_random_edits(words, n_edits):
        words = list(words)
        for _ in range(n_edits):
            i = rng.randrange(len(words))
            words[i : i + rng.randrange(2)] = rng.choices(
                "uvwxyz", k=rng.randrange(1, 3)
            )
        return words

    passage, texts = plain.generate_words(rng, 60), []
    for length in (3, 9, 20, 33, 66, 130, 260):
        base = plain.generate_words(rng, length)
        texts += [
            apply_random_edits(base, rng.randrange(1, 2 + length // 25))
            for _ in range(40)
        ]
    texts += [
        passage + plain.generate_words(rng, rng.randrange(2, 25)) for _ in range(80)
    ]
    chain = plain.generate_words(rng, 100)
    texts += [chain := apply_random_edits(chain, 1) for _ in range(60)]
    texts += rng.choices(texts, k=30)
    return list(zip(rng.sample(range(100, 10_000), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(
    ("width", "percent", "tuning"),
    [
        (4, 85, {}),
        (5, 80, {"class_limits": (2, 8), "cold_frequency": 5, "block_shingles": 2000}),
        (
            2,
            55,
            {"class_limits": (1, 1), "bucket_shingles": 1000, "block_shingles": 5000},
        ),
    ],
)
def test_groups_match_brute_force(spark, width, percent, tuning):
    docs = generate_near_duplicate_corpus(width) + EDGE_CASE_DOCS
    join_settings = JaccardSettings(width, percent / 100, **tuning)
    result_df = find_near_duplicate_groups(documents(spark, docs), join_settings)
    assert_rows_equal(result_df, plain.find_jaccard_groups(docs, width, percent))


def test_pairs_and_link_counts_match_brute_force(spark):
    docs = generate_near_duplicate_corpus(7) + EDGE_CASE_DOCS
    shingle_sets = [(doc_id, plain.shingles(text, 4)) for doc_id, text in docs]
    doc_counts = Counter(shingle_set for _, shingle_set in shingle_sets if shingle_set)
    min_id_by_set = {}
    for doc_id, shingle_set in sorted(
        shingle_sets, key=lambda row: (row[0] is None, row[0])
    ):
        min_id_by_set.setdefault(shingle_set, doc_id)

    def is_similar(left, right):
        return bool(left) and 100 * len(left & right) >= 80 * len(left | right)

    expected_pairs = [
        (
            left_id,
            doc_counts[left],
            right_id,
            doc_counts[right],
            len(left & right) / len(left | right),
        )
        for (left, left_id), (right, right_id) in combinations(min_id_by_set.items(), 2)
        if is_similar(left, right)
    ]
    expected_counts = [
        (
            doc_id,
            len(left),
            sum(n for right, n in doc_counts.items() if is_similar(left, right))
            - bool(left),
        )
        for doc_id, left in shingle_sets
    ]
    small_block_settings = JaccardSettings(
        4, 0.8, class_limits=(2, 8), block_shingles=3000
    )
    result = find_similar_texts(documents(spark, docs), small_block_settings)
    assert len(expected_pairs) > 500
    assert_rows_equal(result.pairs.drop("set_id", "other_set_id"), expected_pairs)
    assert_rows_equal(result.link_counts().drop("set_id"), expected_counts)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(40)]
    docs = [(1, words[:20]), (2, words[:17]), (3, words[20:]), (4, words[20:36])]
    docs = documents(spark, [(doc_id, " ".join(text)) for doc_id, text in docs])
    result_df = find_near_duplicate_groups(docs, JaccardSettings(1, 0.85))
    assert collect_tuples(result_df) == [(1, 20, 1), (2, 17, 1), (3, 20, 3), (4, 16, 4)]


@settings(max_examples=300, deadline=None)
@given(st.integers(0, 2**32), st.integers(1, 300), st.integers(30, 100))
def test_sets_at_threshold_share_signature_after_size_filter(
    seed, overlap, threshold_pct
):
    rng = random.Random(seed)
    threshold = Fraction(threshold_pct, 100)
    n_unshared = overlap * 100 // threshold_pct - overlap
    n_left_only = rng.randint(0, n_unshared)

    def generate_shingles(count):
        return [(rng.randint(1, 3), rng.getrandbits(62)) for _ in range(count)]

    shared = generate_shingles(overlap)
    left = sorted(shared + generate_shingles(n_left_only))
    right = sorted(shared + generate_shingles(n_unshared - n_left_only))

    def get_eligible_signatures(shingle_set, other_set):
        classes, hashes = map(list, zip(*shingle_set))
        candidates = signatures(hashes, classes, len(shingle_set), threshold)
        return {
            signature
            for signature, max_size in candidates
            if max_size >= len(other_set)
        }

    assert get_eligible_signatures(left, right) & get_eligible_signatures(right, left)


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    text = " ".join(plain.generate_words(random.Random(1), 100))
    rows = [
        (7, text),
        (7, text),
        (9, f"{text} more"),
        (None, text),
        (7, "b"),
        (1, None),
        (2, None),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "text"), [(1, None), (2, None), (7, "b"), (7, text)]
    )


def test_null_and_blank_texts_form_singleton_groups(spark):
    docs_df = documents(spark, [(1, None), (2, ""), (3, " \n"), (4, None)])
    assert collect_tuples(find_near_duplicate_groups(docs_df)) == [
        (doc_id, 0, doc_id) for doc_id in range(1, 5)
    ]


def test_groups_large_cluster_without_all_pairs_comparison(spark, monkeypatch):
    row_counts = Counter()
    original_store = jaccard_join.store

    def store_spy(df, label):
        df = original_store(df, label)
        row_counts[label] += df.count()
        return df

    monkeypatch.setattr(jaccard_join, "store", store_spy)
    words = plain.generate_words(random.Random(0), 150)
    texts = [
        " ".join([*words[: n % 150], f"own{n}", *words[n % 150 + 1 :]])
        for n in range(3000)
    ]
    result_df = find_near_duplicate_groups(documents(spark, list(enumerate(texts))))
    assert collect_tuples(result_df.select("component_id").distinct()) == [(0,)]
    assert row_counts["links"] < 10 * len(texts) and row_counts["unsettled"] == 0


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark)).count() == 0
    assert find_similar_texts(documents(spark)).link_counts().collect() == []


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        JaccardSettings(threshold=0)


def test_query_matches_brute_force(spark):
    docs = [(row["doc_id"], row["text"]) for row in plain.table("documents")]
    assert_rows_equal(
        queries.ngram_jaccard_join(spark, data_dir()),
        plain.find_jaccard_groups(docs, 4, 85),
    )


def test_frequency_estimate_counts_boilerplate_that_is_rare_per_batch():
    boilerplate = " ".join(f"word{i}" for i in range(200))
    estimates = Counter()
    for batch_id in range(500):
        texts = [f"{boilerplate} own{batch_id}.{i}" for i in range(3)]
        batch = pa.record_batch(
            {"doc_id": [0, 1, 2], "text_key": [0, 1, 2], "text": texts}
        )
        for row in pa.Table.from_batches(shingles.census([batch], 1)).to_pylist():
            estimates[row["shingle"]] += row["frequency"] or 0
    shared = shingles.build_shingle_sets(pa.array([boilerplate]), 1).shingles.tolist()
    assert sum(estimates[shingle] for shingle in shared) / 200 == pytest.approx(
        1500, rel=0.2
    )
