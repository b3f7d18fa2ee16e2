"""Batch tokenization with a per-worker word cache, so the tokenizer runs only on cache misses."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from perkmill.llm.tasks.arrays import byte_view, sizes_to_offsets

CACHE_BYTES = 32 * 2**20
_MAX_CACHED_BATCHES = 1024
_WORDS_PER_CALL = 256

# Bytes that can begin a whitespace character in UTF-8.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)

# Synthetic text covering cases where tokenization can depend on context across word boundaries.
_PROBE_TEXT = (
    "One of the  two,\nand in the\n\nend.\n \nIt 's 12 345 \t(x) ; \u0301é  b \n"
)


class Encoder:
    """A caching tokenizer wrapper that produces the same ids as tokenizing whole texts.

    Texts are split before each space or newline that precedes a word. If splitting changes the ids
    of a probe text, the encoder falls back to tokenizing whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        self._id_type = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        self._cache = self._tokenize(pa.array([], pa.string()))
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        words, _ = _cut(pa.array([_PROBE_TEXT]), into_words=True)
        self._by_word = (
            pc.list_flatten(self._tokenize(words)["ids"]).to_pylist() == expected_ids
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids with ``end_id`` appended to each text, and the per-text offsets."""
        words, word_offsets = _cut(texts, self._by_word)
        dict_encoded = words.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        offsets = ids.offsets.to_numpy()[word_offsets]
        terminated_ids = np.insert(
            ids.values.to_numpy().astype("<u4"), offsets[1:], end_id
        )
        return terminated_ids, offsets + np.arange(len(offsets))

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct words. The cache is scanned, so it needs no hash table."""
        match_indices = pc.index_in(self._cache["word"], words)
        hits = match_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        new_entries = self._tokenize(words.take(misses))
        ids = (
            self._cache["ids"].filter(match_indices.is_valid()).chunks
            + new_entries["ids"].chunks
        )
        self._cache = pa.concat_tables([self._cache, new_entries])
        # Frequent words tend to be cached early, so evict the newer half.
        while (
            self._cache.nbytes > CACHE_BYTES
            or self._cache["word"].num_chunks > _MAX_CACHED_BATCHES
        ):
            batches = self._cache.to_batches()
            self._cache = pa.Table.from_batches(
                batches[: len(batches) // 2], new_entries.schema
            )
        return pa.concat_arrays(ids).take(np.argsort(np.concatenate([hits, misses])))

    def _tokenize(self, words: pa.Array) -> pa.Table:
        texts = words.to_numpy(zero_copy_only=False).tolist()
        ids, counts = [], np.zeros(len(texts), np.int64)
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = texts[start : start + _WORDS_PER_CALL]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoded.ids
            np.add.at(counts, start + np.array(encoded.word_ids, np.int64), 1)
        id_lists = pa.ListArray.from_arrays(
            sizes_to_offsets(counts), np.array(ids, self._id_type)
        )
        return pa.table({"word": words, "ids": id_lists})


@lru_cache(maxsize=1)
def encoder_for(tokenizer_json: str) -> Encoder:
    """Return this worker's cached encoder for a serialized tokenizer."""
    return Encoder(tokenizer_json)


def _cut(texts: pa.Array, into_words: bool) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of parts (words or whole texts) and each text's offset into it."""
    data, offsets = byte_view(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    if into_words:
        separators = np.flatnonzero((data[:-1] == 0x20) | (data[:-1] == 0x0A))
        is_boundary[separators] = ~_IS_WHITESPACE_LEAD_BYTE[data[separators + 1]]
        # Don't split at a text's last byte, since the following byte belongs to the next text.
        is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    parts = pa.Array.from_buffers(pa.large_string(), len(boundaries) - 1, buffers).cast(
        pa.string()
    )
    return parts, np.searchsorted(boundaries, offsets)
