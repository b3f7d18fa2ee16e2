"""Test quality rule statistics and rule ensemble accuracy on held-out documents."""

import math
import random
import unicodedata
import zlib

import pytest

from perkmill.llm import corpus, queries
from perkmill.llm.quality_classifier import (
    Condition,
    fit_rule_ensemble,
    extract_tree_rules,
)
from perkmill.llm.quality_rules import Threshold, apply_thresholds, filter_by_thresholds
from perkmill.llm.text_statistics import STOP_WORDS
from perkmill.plans.lineage import materialize
from tests.llm import plain
from tests.llm.rows import EDGE_CASE_DOCS, create_df_with_extra_columns, documents
from tests.support import assert_rows_equal, data_dir, get_query_plan, collect_tuples

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
LABELS_SCHEMA = "doc_id long, quality int"


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "b ", "A\n", "\n", "#|\t", "🙂 ", "\r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(300)]
    docs = [*enumerate(texts), *EDGE_CASE_DOCS]
    result_df = apply_thresholds(documents(spark, docs), report=COUNT_COLUMNS)
    expected = [(doc_id, *plain.compute_quality_counts(text)) for doc_id, text in docs]
    assert_rows_equal(result_df.select("doc_id", *COUNT_COLUMNS), expected)


def test_each_threshold_flags_matching_low_quality_text(spark):
    # The low-quality examples are synthetic.
    words = plain.generate_words(random.Random(0), 100)
    lines = [" ".join(words[start : start + 10]) for start in range(0, 100, 10)]
    cases = [
        (" ".join(words), ""),
        (" ".join(words[:10]), ""),
        (" ".join(words[:45] + words[:5]), ""),
        (" ".join(words[:44] + words[:5]), "repeat_word_ratio"),
        (" ".join(words[:9]), "n_words"),
        (None, "n_words mean_word_length"),
        (" ".join(word * 6 for word in words[:20]), "mean_word_length"),
        (" | ".join(words), "symbol_ratio"),
        (" ".join(words).upper(), "capital_ratio"),
        (" ".join(word for word in words if len(word) == 5), "stop_word_ratio"),
        ("\nmenu\nmenu\n".join(lines), "dup_line_ratio"),
        ("\n".join(f" - {line}" for line in lines), "bullet_line_ratio"),
        ("...\n".join(lines), "ellipsis_line_ratio"),
    ]
    docs_df = create_df_with_extra_columns(spark, "text string", cases)
    assert_rows_equal(
        apply_thresholds(docs_df).selectExpr("text", "array_join(failed, ' ')"), cases
    )
    filtered_df = filter_by_thresholds(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(
        filtered_df.select("text", "kept"), [(text, "x") for text, _ in cases[:3]]
    )


def test_filter_runs_in_single_pass_and_splits_text_once(spark):
    plan = get_query_plan(
        filter_by_thresholds(materialize(documents(spark, EDGE_CASE_DOCS)))
    )
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))
    assert plan.count("split(") == 1


def test_handles_empty_input_and_thresholds_and_rejects_unknown_statistics(spark):
    assert apply_thresholds(documents(spark)).count() == 0
    assert filter_by_thresholds(documents(spark, EDGE_CASE_DOCS), []).count() == len(
        EDGE_CASE_DOCS
    )
    with pytest.raises(ValueError, match="unknown statistics: beauty"):
        apply_thresholds(documents(spark), [Threshold("beauty", least=1)])


def test_quality_rules_query_matches_brute_force_and_agrees_with_labels(spark):
    actual = queries.quality_rules(spark, data_dir()).toArrow().to_pylist()
    counts = [
        (row["doc_id"], *plain.compute_quality_counts(row["text"]))
        for row in plain.table("documents")
    ]
    expected = [(*row, row[1] < 10 or 100 * row[5] > 20 * row[1]) for row in counts]
    assert_rows_equal(
        collect_tuples(actual, "doc_id", *COUNT_COLUMNS, "base_failed"), expected
    )
    assert not any(row["kept"] and row["base_failed"] for row in actual)
    labels = {row["doc_id"]: row["quality"] for row in plain.table("labels")}
    labelled_rows = [row for row in actual if labels.get(row["doc_id"]) is not None]
    correct = [
        row["kept"] == labels[row["doc_id"]]
        for row in labelled_rows
        if not row["base_failed"]
    ]
    assert sum(correct) >= 0.98 * len(correct)


def test_extracts_rule_for_each_tree_path():
    debug_string = """Tree
  If (feature 0 <= 9.5)
   If (feature 0 <= 1.0E-3)
    Predict: 0.0
   Else (feature 0 > 1.0E-3)
    Predict: 1.0
  Else (feature 0 > 9.5)
   Predict: 1.0
"""
    is_short = Condition("n_words", "<=", 9.5)
    is_long = Condition("n_words", ">", 9.5)
    is_empty = Condition("n_words", "<=", 0.001)
    is_nonempty = Condition("n_words", ">", 0.001)
    assert list(extract_tree_rules(debug_string)) == [
        (is_short,),
        (is_empty,),
        (is_short, is_nonempty),
        (is_long,),
    ]


def test_ensemble_learns_conjunction_from_bounded_sample(spark):
    rng, docs, labels = random.Random(0), [], {}
    for doc_id in range(100, 900):
        is_short = rng.random() < 0.5
        is_uppercase = rng.random() < 0.5
        text = " ".join(
            plain.generate_words(rng, rng.randrange(10, 30) + 60 * (not is_short))
        )
        docs.append((doc_id, text.upper() if is_uppercase else text))
        labels[doc_id] = int(not (is_short and is_uppercase))
    edge_case_labels = [(None, 1), (0, None), (1, 7), (2, 0), (2, 1), (3, 1), (5000, 0)]
    train_labels = [label for label in labels.items() if label[0] < 700]
    docs_df = documents(spark, docs + docs[:20] + EDGE_CASE_DOCS)
    labels_df = create_df_with_extra_columns(
        spark, LABELS_SCHEMA, train_labels + train_labels[:20] + edge_case_labels
    )
    model = fit_rule_ensemble(docs_df, labels_df, max_examples=400)

    scores = collect_tuples(model.score(docs_df), "doc_id", "score")
    assert len(scores) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    held_out_correct = [
        (score > 0.5) == labels[key] for key, score in scores if key and key >= 700
    ]
    assert sum(held_out_correct) >= 0.98 * len(held_out_correct)
    assert any(len(rule) > 1 for rule in model.weights) and len(model.weights) < 40
    assert "Python" not in get_query_plan(model.score(docs_df))


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 0), (2, 1)], 0.5)]
)
def test_ensemble_falls_back_to_prior_without_training_signal(spark, labels, score):
    docs_df = documents(spark, [(1, "same"), (2, "same")])
    model = fit_rule_ensemble(
        docs_df, create_df_with_extra_columns(spark, LABELS_SCHEMA, labels)
    )
    assert_rows_equal(model.score(docs_df).select("score"), [(score,), (score,)])
    assert model.keep(documents(spark), 0.3).count() == 0


def test_quality_scores_query_is_accurate_on_held_out_documents(spark):
    labels = {row["doc_id"]: row["quality"] for row in plain.table("labels")}
    scored_rows = queries.quality_scores(spark, data_dir()).collect()
    assert len(scored_rows) == len(plain.table("documents"))
    for row in scored_rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert row.predicted == (row.score >= 0.3)
    held_out = [
        row
        for row in scored_rows
        if row.held_out and labels.get(row.doc_id) is not None
    ]
    assert sum(row.predicted == labels[row.doc_id] for row in held_out) >= 0.95 * len(
        held_out
    )


def compute_text_statistics(text):
    words = plain.split_words(text)
    lines = [line for line in text.split("\n") if plain.split_words(line)]
    n_words, word_chars, n_symbols, n_dup_lines, _ = plain.compute_quality_counts(text)
    fractions = {
        "n_words": (n_words, 1),
        "mean_word_length": (word_chars, n_words),
        "words_per_line": (n_words, len(lines)),
        "symbol_ratio": (n_symbols, n_words),
        "stop_word_ratio": (sum(word.lower() in STOP_WORDS for word in words), n_words),
        "distinct_word_ratio": (len(set(words)), n_words),
        "capital_ratio": (
            sum(unicodedata.category(char) == "Lu" for char in text),
            word_chars,
        ),
        "digit_ratio": (sum(char in "0123456789" for char in text), word_chars),
        "dup_line_ratio": (n_dup_lines, len(lines)),
    }
    return {
        name: numerator / max(denominator, 1)
        for name, (numerator, denominator) in fractions.items()
    }


def test_quality_scores_query_matches_python_reference(spark):
    model = corpus.train_quality_model(spark, data_dir())
    expected = []
    for row in plain.table("documents"):
        stats = compute_text_statistics(row["text"] or "")
        log_odds = model.intercept + sum(
            weight
            for rule, weight in model.weights.items()
            if all(
                (stats[name] > threshold) == (op == ">") for name, op, threshold in rule
            )
        )
        expected.append((row["doc_id"], 1 / (1 + math.exp(-log_odds))))
    assert_rows_equal(
        queries.quality_scores(spark, data_dir()).select("doc_id", "score"), expected
    )
