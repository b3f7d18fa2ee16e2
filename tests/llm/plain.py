"""Naive reference implementations of the corpus operators. They share no code with the library."""

from __future__ import annotations

import random
import re
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

import pyarrow.parquet as pq
from tokenizers import Tokenizer

from tests.support import data_dir

# Synthetic texts covering whitespace, Unicode and length edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE ",
    "two  words\n",
    "it's 12,345.6 — naïve café\u00a0no\u2003break \u3000 x \u0085y\x1c z\x00",
    "Привет мир 你好 世界 🙂 🙂 e\u0301 \u0301 ΟΔΟΣ Σ",
    "ends in spaces  ",
    "b <|endoftext|> 's \n\n\n  indented\r\nline\n",
    "x" * 30_000,
    "again and " * 6_000,
]


def table(name: str, dataset: str | None = None) -> list[dict]:
    return pq.read_table(f"{data_dir(dataset)}/{name}.parquet").to_pylist()


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    """Generate random words with a realistic proportion of stop words."""
    stop_words = ["the", "of", "and", "to", "in"]
    return [
        (
            rng.choice(stop_words)
            if rng.random() < 0.2
            else "".join(rng.choices("abcdefghij", k=5))
        )
        for _ in range(n_words)
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, width: int) -> frozenset:
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(1, len(words) - width + 1)) if words else []
    return frozenset(tuple(words[start : start + width]) for start in starts)


def find_component_ids(ids: list, edges) -> list:
    """Return the minimum id in each node's connected component. Edges are pairs of indices."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for node in components[dst]:
                components[node] = components[src]
    return [
        min((ids[i] for i in nodes if ids[i] is not None), default=None)
        for nodes in components
    ]


def find_jaccard_groups(
    docs: list[tuple], width: int, threshold_pct: int
) -> list[tuple]:
    ids = [doc_id for doc_id, _ in docs]
    shingle_sets = [shingles(text, width) for _, text in docs]
    inverted_index = defaultdict(list)
    for doc_index, shingle_set in enumerate(shingle_sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(doc_index)
    overlaps = Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    )
    edges = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if 100 * overlap
        >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    return list(zip(ids, map(len, shingle_sets), find_component_ids(ids, edges)))


def compute_quality_counts(text: str | None) -> tuple[int, ...]:
    """Count words, word characters, symbols, duplicate lines and words in repeated 5-grams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    covered = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def encode_text(vocabulary, text: str | None) -> list[int]:
    encoded = _tokenizer(vocabulary.path).encode(text or "", add_special_tokens=False)
    return [*encoded.ids, vocabulary.end_id]


def pack_token_ids(token_ids: list[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def pieces(vocabulary, docs: list[tuple], max_tokens: int) -> list[tuple]:
    """Return the document id, index, start offset, length and checksum of each token chunk."""
    rows = []
    for doc_id, text in docs:
        token_ids = encode_text(vocabulary, text)
        for chunk_index, start in enumerate(range(0, len(token_ids), max_tokens)):
            chunk = token_ids[start : start + max_tokens]
            rows.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    len(chunk),
                    zlib.crc32(pack_token_ids(chunk)),
                )
            )
    return rows


@cache
def _tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer
