"""Test CRF probabilities against brute force and language identification on held-out data."""

import random
import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from perkmill.llm import corpus, queries
from perkmill.llm.language_id import LanguageModel, TrainingSettings, fit_language_model
from perkmill.llm.tasks.chain_field import (
    LinearChainCRF,
    split_chains,
    forward_backward,
)
from perkmill.llm.tasks.words import (
    Lexicon,
    split_words,
    extract_word_features,
    hash_words,
)
from tests.llm import plain
from tests.llm.rows import EDGE_CASE_DOCS, create_df_with_extra_columns, documents
from tests.support import data_dir, collect_tuples

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    docs_df = corpus.read_table(spark, data_dir(), "documents")
    return fit_language_model(docs_df.filter("doc_id > 99"))


def path_score(scores, transitions, path):
    return sum(scores[range(len(path)), path]) + sum(
        transitions[pair] for pair in pairwise(path)
    )


def enumerate_labellings(scores, transitions):
    """Return the probability of every possible label sequence for one chain."""
    paths = list(product(range(len(transitions)), repeat=len(scores)))
    weights = np.exp([path_score(scores, transitions, list(path)) for path in paths])
    return dict(zip(paths, weights / weights.sum()))


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 2, 2, 7, 8, 13])
    scores = 3 * rng.normal(size=(13, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((13, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(np.unique(offsets)):
        for path, probability in enumerate_labellings(
            scores[start:end], transitions
        ).items():
            marginals[range(start, end), path] += probability
            for pair in pairwise(path):
                transition_counts[pair] += probability
    actual = forward_backward(scores, offsets, transitions)
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.integers(0, 40), min_size=1),
    st.integers(1, 12),
    st.sampled_from([0.1, 3, 900]),
)
def test_split_chains_preserves_marginals(lengths, max_length, scale):
    rng = np.random.default_rng(max_length)
    offsets = np.cumsum([0, *lengths])
    scores = scale * rng.normal(size=(offsets[-1], 3))
    transitions = 4 * rng.normal(size=(3, 3))
    split_result = split_chains(scores, offsets, transitions, max_length)
    assert np.diff(split_result[1]).max(initial=0) <= max_length
    expected = forward_backward(scores, offsets, transitions)[0]
    assert np.allclose(forward_backward(*split_result, transitions)[0], expected)


def test_log_likelihood_gradient_matches_finite_differences():
    words = split_words(pa.array(["the cat der", "hund the"]))
    labels = np.array([0, 0, 1, 1, 0])
    spellings = words.spellings.take(words.spelling)
    lexicon = Lexicon(hash_words(spellings[:1]), np.zeros(1, np.uint64))
    initial_params = np.random.default_rng(0).normal(size=(2, 2**5 + 2)) / 5
    word_indices, features = extract_word_features(spellings, lexicon, 5)

    def log_likelihood(params):
        scores = np.array(
            [params[:, features[word_indices == i]].sum(axis=1) for i in range(5)]
        )
        return sum(
            np.log(
                enumerate_labellings(scores[start:end], params[:, -2:])[
                    tuple(labels[start:end])
                ]
            )
            for start, end in pairwise(words.offsets)
        )

    gradient = np.zeros_like(initial_params)
    columns, gradient[:, columns] = LinearChainCRF(initial_params, lexicon, 5).gradient(
        spellings, labels, words.offsets
    )
    for index in np.ndindex(initial_params.shape):
        perturbed_params = initial_params.copy()
        perturbed_params[index] += 1e-6
        delta = log_likelihood(perturbed_params) - log_likelihood(initial_params)
        assert delta / 1e-6 == pytest.approx(gradient[index], abs=1e-4)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.none() | st.text("aBßÉж漢\u0301\U0001d400 \n1_😀", max_size=12)))
def test_split_words_matches_reference_regex(texts):
    words = split_words(pa.array(texts, pa.string()))
    decoded = [
        word.decode("utf-32-le")
        for word in words.spellings.take(words.spelling).tolist()
    ]
    actual = list(zip(words.starts, words.ends, decoded))
    for text, (start, end) in zip(texts, pairwise(words.offsets), strict=True):
        matches = regex.finditer(r"\p{M}*\p{L}[\p{L}\p{M}]*", text or "")
        assert actual[start:end] == [
            (*match.span(), match[0].lower()) for match in matches
        ]


def test_identifies_word_languages_in_held_out_code_switched_texts(spark, model):
    rng, texts, expected = random.Random(0), [], []
    held_out = [
        row for row in plain.table("documents") if row["doc_id"] <= 99 and row["lang"]
    ]
    sources = [
        (row["lang"], regex.findall(r"\p{L}+", row["text"] or "")) for row in held_out
    ]
    sources = [source for source in sources if len(source[1]) > 100]
    for _ in range(60):
        sampled_sources = rng.sample(sources, 4)
        passages = [
            (lang, words[40 : rng.randint(46, 70)]) for lang, words in sampled_sources
        ]
        texts.append(" ".join(word for _, words in passages for word in words))
        expected += [lang for lang, words in passages for _ in words]
    predictions_df = model.identify(documents(spark, enumerate(texts)))
    actual = [
        span["lang"]
        for doc_id, spans in collect_tuples(predictions_df, "doc_id", "spans")
        for span in spans
        for _ in texts[doc_id][span["start"] : span["end"]].split()
    ]
    assert np.mean(np.array(actual) == expected) > 0.96
    assert (model.field.transitions.argmax(axis=1) == range(4)).all()


def test_identify_handles_edge_case_rows(spark, model):
    rows = [
        *EDGE_CASE_DOCS,
        (90, "12 \u0301 ?!"),
        (91, "the " * 20_000 + "und der " * 30_000),
    ]
    predictions_df = model.identify(documents(spark, rows))
    actual = collect_tuples(predictions_df, "doc_id", "n_words", "lang_pred", "score")
    word_counts = [
        (doc_id, len(regex.findall(r"\p{L}[\p{L}\p{M}]*", text or "")))
        for doc_id, text in rows
    ]
    assert [row[:2] for row in actual] == collect_tuples(word_counts)
    for _, n_words, lang, score in actual:
        assert lang in (model.languages if n_words else ["und"])
        assert 0.25 <= score <= 1 if n_words else score == 0
    assert (91, 80_000, "de", pytest.approx(0.75, abs=0.01)) in actual


def test_save_and_load_preserve_predictions(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model")
    loaded_model = LanguageModel.load(spark, f"{tmp_path}/model")
    docs_df = corpus.read_table(spark, data_dir("sf0.001"), "documents")
    assert collect_tuples(loaded_model.identify(docs_df)) == collect_tuples(
        model.identify(docs_df)
    )


def test_training_skips_invalid_rows_and_is_independent_of_partitioning(spark):
    rows = [("aaa aab", "a")] * 50 + [
        ("жук жар", "ru"),
        ("...", "x"),
        (None, "y"),
        ("b", None),
    ]
    fast_settings = TrainingSettings(steps=20)
    train_df = create_df_with_extra_columns(spark, LABELLED_SCHEMA, rows)
    base_model = fit_language_model(train_df, fast_settings)
    coalesced_model = fit_language_model(train_df.coalesce(1), fast_settings)
    assert base_model.languages == ("a", "ru")
    assert np.allclose(base_model.field.parameters, coalesced_model.field.parameters)
    predictions_df = base_model.identify(documents(spark, [(1, "ЖАР"), (2, "baa")]))
    assert collect_tuples(predictions_df, "doc_id", "lang_pred") == [
        (1, "ru"),
        (2, "a"),
    ]


def test_untrained_model_predicts_undetermined_and_handles_empty_input(spark):
    untrained_model = fit_language_model(
        create_df_with_extra_columns(spark, LABELLED_SCHEMA)
    )
    predictions_df = untrained_model.identify(documents(spark, [(1, "some words")]))
    assert collect_tuples(predictions_df, "lang_pred", "score") == [("und", 0)]
    assert untrained_model.identify(documents(spark)).count() == 0


def test_training_rejects_too_many_distinct_languages(spark):
    with pytest.raises(ValueError, match="more than 256"):
        fit_language_model(
            create_df_with_extra_columns(
                spark, LABELLED_SCHEMA, [("a", str(i)) for i in range(257)]
            )
        )


def test_document_languages_query_is_accurate_on_held_out_documents(spark):
    labels = {
        row["doc_id"]: row["text"] and row["lang"] for row in plain.table("documents")
    }
    actual = collect_tuples(
        queries.document_languages(spark, data_dir()), "doc_id", "held_out", "lang_pred"
    )
    expected_split = [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 3 == 1) for doc_id in sorted(labels)
    ]
    assert [row[:2] for row in actual] == expected_split
    correct = [
        lang == labels[doc_id]
        for doc_id, held_out, lang in actual
        if held_out and labels[doc_id]
    ]
    assert np.mean(correct) > 0.97
