"""Build shingle sets from texts and pack them into rows for shuffling.

A shingle is a 64-bit hash of consecutive words. A *node* is a distinct set of shingles, identified
by a 64-bit hash of its members. A packed row holds one bucket's postings for many nodes, which
avoids the overhead of one Spark row per shingle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from perkmill.llm.tasks.arrays import (
    from_binaries,
    sizes_to_offsets,
    find_run_boundaries,
    starts_run,
    split_text_batches,
    to_binaries,
)

SHINGLE_STATS_SCHEMA = (
    "doc_id long, text_key long, node long, size long, shingle long, frequency long"
)
POSTINGS_SCHEMA = "bucket long, nodes binary, counts binary, shingles binary"
SHARED_SHINGLES_SCHEMA = f"{POSTINGS_SCHEMA}, frequencies binary"

# Report a shingle as a hot key candidate if it appears in at least this many sets of one batch.
_MIN_REPORTED_FREQUENCY = 4

# Rarer shingles may still be hot in a large corpus, so sample 1 in N postings with weight N.
_POSTINGS_PER_SAMPLE = 256

# Shingling uses about twenty times as much memory as the input text.
_TEXT_BATCH_BYTES = 2 * 2**20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class ShingleSets(NamedTuple):
    """Concatenated shingles for a batch of texts, with each text's shingle count and node ID."""

    shingles: np.ndarray
    sizes: np.ndarray
    nodes: np.ndarray

    def postings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of shingles and node IDs, deduplicating identical sets."""
        is_first = np.zeros(len(self.nodes), bool)
        is_first[np.unique(self.nodes, return_index=True)[1]] = True
        nodes = np.repeat(self.nodes[is_first], self.sizes[is_first])
        return self.shingles[np.repeat(is_first, self.sizes)], nodes


class HotShingles(NamedTuple):
    """Shingles too frequent to shuffle to one task, sorted ascending, and their frequencies."""

    shingles: np.ndarray
    frequencies: np.ndarray

    def include(self, shingles: np.ndarray) -> np.ndarray:
        """Return a boolean mask marking which of the given shingles are hot."""
        return pc.is_in(shingles, pa.array(self.shingles)).to_numpy(
            zero_copy_only=False
        )

    def frequency_of(self, hot_shingles: np.ndarray) -> np.ndarray:
        """Look up the frequencies of the given shingles, which must all be hot."""
        return self.frequencies[np.searchsorted(self.shingles, hot_shingles)]


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Build each text's distinct ``width``-word shingles. A shorter text yields one shingle."""
    word_hashes, counts = _hash_words(texts)
    # Zero-pad before each text so its leading windows exclude words from the previous text.
    padded = np.insert(word_hashes, np.repeat(sizes_to_offsets(counts), width - 1), 0)
    window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        window_hashes *= _HASH_MULTIPLIER
        window_hashes += padded[shift : shift + len(window_hashes)]
    n_shingles = np.maximum(counts - width + 1, np.minimum(counts, 1))
    run_lengths = np.column_stack(
        [counts - n_shingles, n_shingles, np.full(len(counts), width - 1)]
    )
    is_shingle = np.repeat(
        np.tile([False, True, False], len(counts)), run_lengths.ravel()
    )
    shingles = _mix_hashes(window_hashes[is_shingle])

    bounds = sizes_to_offsets(n_shingles)
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_first = starts_run(shingles)
    is_first[bounds[:-1][n_shingles > 0]] = True
    shingles = shingles[is_first]
    bounds = sizes_to_offsets(is_first)[bounds]
    return ShingleSets(
        shingles, np.diff(bounds), np.diff(sizes_to_offsets(shingles)[bounds])
    )


def census(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Yield each document's node ID and set size, plus partial shingle frequency counts.

    The frequencies are estimates. They affect salting and ordering, but never which sets match.
    """
    for batch in split_text_batches(batches, _TEXT_BATCH_BYTES):
        sets = build_shingle_sets(batch["text"], width)
        nodes = pa.array(sets.nodes, mask=sets.sizes == 0)
        yield _build_stats_batch(
            doc_id=batch["doc_id"],
            text_key=batch["text_key"],
            node=nodes,
            size=sets.sizes,
        )
        posting_shingles, posting_nodes = sets.postings()
        shingles, frequencies = np.unique(posting_shingles, return_counts=True)
        is_frequent = frequencies >= _MIN_REPORTED_FREQUENCY
        yield _build_stats_batch(
            shingle=shingles[is_frequent], frequency=frequencies[is_frequent]
        )
        sampled = posting_shingles[
            (posting_shingles + posting_nodes) % _POSTINGS_PER_SAMPLE == 0
        ]
        sampled = sampled[~is_frequent[np.searchsorted(shingles, sampled)]]
        yield _build_stats_batch(
            shingle=sampled, frequency=np.full(len(sampled), _POSTINGS_PER_SAMPLE)
        )


def build_shingle_postings(
    batches: Iterable[pa.RecordBatch], width: int, hot: HotShingles, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield packed postings bucketed by shingle, salting hot shingles to avoid skew."""
    for batch in split_text_batches(batches, _TEXT_BATCH_BYTES):
        shingles, nodes = build_shingle_sets(batch["text"], width).postings()
        salted_keys = np.where(hot.include(shingles), shingles + nodes, shingles)
        yield _pack_postings(salted_keys, buckets, nodes, shingles=shingles)


def group_shared_shingles_by_node(
    postings: pa.Table, hot: HotShingles, buckets: int
) -> pa.Table:
    """Find a bucket's shingles shared by multiple nodes and repack them by node with frequencies."""
    shingles = from_binaries(postings["shingles"], np.int64)
    may_be_shared = _is_duplicate(shingles) | hot.include(shingles)
    shingles = shingles[may_be_shared]
    nodes = unpack_nodes(postings)[may_be_shared]

    order = np.lexsort((nodes, shingles))
    order = order[starts_run(shingles[order], nodes[order])]
    shingles, nodes = shingles[order], nodes[order]
    node_counts = np.diff(find_run_boundaries(shingles)).astype(np.int32)
    frequencies = np.repeat(node_counts, node_counts)
    is_hot = hot.include(shingles)
    frequencies[is_hot] = hot.frequency_of(shingles[is_hot]).clip(max=2**31 - 1)

    order = np.flatnonzero(frequencies > 1)
    order = order[np.argsort(nodes[order])]
    columns = {"shingles": shingles[order], "frequencies": frequencies[order]}
    return pa.table(_pack_postings(nodes[order], buckets, nodes[order], **columns))


def unpack_nodes(packed: pa.Table) -> np.ndarray:
    """Expand the run-length-encoded node IDs in packed rows to one per shingle."""
    return from_binaries(packed["nodes"], np.int64).repeat(
        from_binaries(packed["counts"], np.int32)
    )


def _pack_postings(
    keys: np.ndarray, buckets: int, nodes: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    # Downcast because NumPy uses radix sort for narrow integer types.
    bucket_ids = (keys % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids = bucket_ids[order]
    nodes = nodes[order]
    row_bounds = find_run_boundaries(bucket_ids)
    run_bounds = find_run_boundaries(bucket_ids, nodes)
    run_offsets = np.searchsorted(run_bounds, row_bounds)
    return pa.record_batch(
        {
            "bucket": bucket_ids[row_bounds[:-1]].astype(np.int64),
            "nodes": to_binaries(nodes[run_bounds[:-1]], run_offsets),
            "counts": to_binaries(np.diff(run_bounds).astype(np.int32), run_offsets),
            **{
                name: to_binaries(values[order], row_bounds)
                for name, values in columns.items()
            },
        }
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all lowercased words and the word count of each text."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    encoded = words.flatten().cast(pa.large_binary()).dictionary_encode()
    vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))
    counts = pc.list_value_length(words).fill_null(0).to_numpy()
    return hashes[encoded.indices.to_numpy()], counts


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix hash bits in place so that sums and remainders of the results are well distributed."""
    for _ in range(2):
        hashes ^= hashes >> np.uint64(32)
        hashes *= _HASH_MULTIPLIER
    return hashes.view(np.int64)


def _is_duplicate(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    duplicates = pa.array(sorted_values[~starts_run(sorted_values)]).unique()
    return pc.is_in(values, duplicates).to_numpy(zero_copy_only=False)


def _build_stats_batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    null_column = pa.nulls(len(next(iter(columns.values()))), pa.int64())
    names = [field.split()[0] for field in SHINGLE_STATS_SCHEMA.split(", ")]
    return pa.record_batch({name: columns.get(name, null_column) for name in names})
