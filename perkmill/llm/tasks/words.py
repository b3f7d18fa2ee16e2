"""Batch word tokenization and feature extraction for word-level language identification."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from perkmill.llm.tasks.arrays import byte_view, sizes_to_offsets, to_binaries

MAX_NGRAM_LENGTH = 3
MAX_AFFIX_LENGTH = 4

_NGRAM, _PREFIX, _SUFFIX, _LEXICON = range(4)

# Unicode has letters only in its first four planes.
_NUM_CODE_POINTS = 0x40000


class Words(NamedTuple):
    """The words in a batch of texts. Text ``i`` has the words in ``[offsets[i], offsets[i + 1])``.

    ``starts`` and ``ends`` give each word's half-open code point span in its text. ``spelling`` is
    its index into ``spellings``, the vocabulary of distinct lowercased words encoded as UTF-32.
    """

    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    spelling: np.ndarray
    spellings: pa.Array


class Lexicon(NamedTuple):
    """Sorted word hashes, each with a ``tag`` for every language that lists the word."""

    keys: np.ndarray
    tags: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Tokenize texts into runs of letters and combining marks that contain at least one letter.

    Null texts produce no words.
    """
    decoded = [
        raw.decode(errors="replace")
        for raw in texts.cast("binary").fill_null(b"").tolist()
    ]
    text_starts = sizes_to_offsets(
        np.array([len(text) + 1 for text in decoded], np.int64)
    )
    code_points = np.frombuffer(" ".join(decoded).encode("utf-32-le"), np.uint32)
    lowercase_map, is_letter = _code_point_tables()
    lowercased = lowercase_map.take(code_points, mode="clip")
    in_word = lowercased > 0
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2).T
    )
    chars = lowercased[in_word]
    bounds = sizes_to_offsets(ends - starts)
    is_word = np.logical_or.reduceat(is_letter[chars], bounds[:-1])
    encoded = to_binaries(chars, bounds).filter(is_word).dictionary_encode()
    starts, ends = starts[is_word], ends[is_word]
    offsets = np.searchsorted(starts, text_starts)
    shift = np.repeat(text_starts[:-1], np.diff(offsets))
    vocab_indices = encoded.indices.to_numpy()
    return Words(
        offsets, starts - shift, ends - shift, vocab_indices, encoded.dictionary
    )


def hash_words(vocab: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    chars, bounds = _to_code_points(vocab)
    positions = concat_ranges(np.zeros(len(vocab), np.int64), np.diff(bounds)).astype(
        np.uint64
    )
    return np.add.reduceat(
        _splitmix64_finalize(positions << 32 | chars), bounds[:-1]
    ).view(np.int64)


def extract_word_features(
    vocab: pa.Array, lexicon: Lexicon, hash_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of word indices and their features, hashed to ``hash_bits`` bits."""
    word_indices, features = [], []
    for kind, indices, values in (
        *_char_ngram_features(vocab),
        _lexicon_features(vocab, lexicon),
    ):
        word_indices.append(indices)
        features.append(
            (_splitmix64_finalize(values << 2 | kind) >> (64 - hash_bits)).view(
                np.int64
            )
        )
    return np.concatenate(word_indices), np.concatenate(features)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def _char_ngram_features(
    vocab: pa.Array,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    chars, bounds = _to_code_points(vocab)
    lengths = np.diff(bounds)
    word_indices = np.repeat(np.arange(len(vocab)), lengths)
    chars_remaining = bounds[1:][word_indices] - np.arange(len(chars))
    ngrams = np.zeros(len(chars), np.uint64)
    for size in range(1, MAX_AFFIX_LENGTH + 1):
        ngrams = ngrams * (_NUM_CODE_POINTS + 1) + np.roll(chars, 1 - size)
        eligible_words = np.flatnonzero(lengths >= size)
        yield _PREFIX, eligible_words, ngrams[bounds[eligible_words]]
        yield _SUFFIX, eligible_words, ngrams[bounds[eligible_words + 1] - size]
        if size <= MAX_NGRAM_LENGTH:
            in_bounds = chars_remaining >= size
            yield _NGRAM, word_indices[in_bounds], ngrams[in_bounds]


def _lexicon_features(
    vocab: pa.Array, lexicon: Lexicon
) -> tuple[int, np.ndarray, np.ndarray]:
    keys = hash_words(vocab)
    starts = np.searchsorted(lexicon.keys, keys)
    counts = np.searchsorted(lexicon.keys, keys, "right") - starts
    return (
        _LEXICON,
        np.repeat(np.arange(len(keys)), counts),
        lexicon.tags[concat_ranges(starts, counts)],
    )


def _to_code_points(vocab: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    content, offsets = byte_view(vocab)
    return content.view(np.uint32), offsets // 4


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


@cache
def _code_point_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build code point lookup tables: lowercase form (0 for non-word characters) and letter flag."""
    categories = np.array(
        [unicodedata.category(chr(cp))[0] for cp in range(_NUM_CODE_POINTS)]
    )
    lowercase_map = np.array(
        [ord(chr(cp).lower()[0]) for cp in range(_NUM_CODE_POINTS)], np.uint32
    )
    return lowercase_map * np.isin(categories, ["L", "M"]), categories == "L"
