"""A linear-chain conditional random field (CRF) over words, vectorized across sequences."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from perkmill.llm.tasks.arrays import (
    byte_view,
    sizes_to_offsets,
    find_run_boundaries,
    spans,
)
from perkmill.llm.tasks.words import (
    Lexicon,
    Words,
    concat_ranges,
    split_words,
    extract_word_features,
)

UNDETERMINED = "und"

_SPELLING_BATCH_BYTES = 2**18
_SEGMENT_WORDS = 512
# A segment's transfer matrix costs O(labels^3) per word, which quickly outweighs the steps saved.
_MAX_LABELS_FOR_SEGMENTS = 16
_PASSAGES_PER_STEP = 96
_PASSAGES_PER_CHAIN = 3
_LEARNING_RATE = 0.15
_WEIGHT_DECAY = 0.01


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with one ``parameters`` row per label: hashed feature weights, then transitions."""

    parameters: np.ndarray
    lexicon: Lexicon
    bits: int

    @classmethod
    def untrained(cls, n_labels: int, lexicon: Lexicon, bits: int) -> LinearChainCRF:
        """Create a zero-initialized model in which all label sequences are equally likely."""
        return cls(np.zeros((n_labels, 2**bits + n_labels), np.float32), lexicon, bits)

    @property
    def transitions(self) -> np.ndarray:
        """The transition score matrix, indexed by ``[from_label, to_label]``."""
        return self.parameters[:, 2**self.bits :]

    def marginals(self, words: Words) -> np.ndarray:
        """Compute per-word label probabilities, treating each text as one sequence."""
        sizes = np.diff(byte_view(words.spellings)[1])
        emissions = np.empty((len(sizes), len(self.parameters)))
        for start, end in spans(sizes, _SPELLING_BATCH_BYTES):
            features = extract_word_features(
                words.spellings[start:end], self.lexicon, self.bits
            )
            emissions[start:end] = self._scores(*features)
        sequences = emissions[words.spelling], words.offsets
        if len(self.parameters) <= _MAX_LABELS_FOR_SEGMENTS:
            sequences = split_chains(*sequences, self.transitions, _SEGMENT_WORDS)
        return forward_backward(*sequences, self.transitions)[0]

    def gradient(
        self, tokens: pa.Array, labels: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the active ``parameters`` columns and their log-likelihood gradient.

        The gradient is the observed minus the expected count of each feature and transition.
        """
        word_indices, features = extract_word_features(tokens, self.lexicon, self.bits)
        marginals, expected_transitions = forward_backward(
            self._scores(word_indices, features), offsets, self.transitions
        )
        one_hot = np.eye(len(self.parameters))[labels]
        non_initial = np.setdiff1d(np.arange(len(labels)), offsets)
        active_features, inverse = np.unique(features, return_inverse=True)
        grads = [
            np.bincount(inverse, residual[word_indices])
            for residual in (one_hot - marginals).T
        ]
        columns = np.append(
            active_features, 2**self.bits + np.arange(len(self.parameters))
        )
        return columns, np.hstack(
            [
                grads,
                one_hot[non_initial - 1].T @ one_hot[non_initial]
                - expected_transitions,
            ]
        )

    def train(
        self,
        words: Words,
        labels: np.ndarray,
        n_steps: int,
        max_passage_words: int,
        seed: int,
    ) -> None:
        """Train with AdaGrad on synthetic code-switched sequences built from single-label texts.

        Passages have up to ``max_passage_words`` words and start at a random position in their
        text. Sampling is balanced across labels.
        """
        rng = np.random.default_rng(seed)
        lengths = np.diff(words.offsets)
        non_empty = np.flatnonzero(lengths)
        sample_weights = 1 / np.bincount(labels[non_empty])[labels[non_empty]]
        grad_sq_sum = np.ones_like(self.parameters)
        for _ in range(n_steps if len(non_empty) else 0):
            text_indices = rng.choice(
                non_empty, _PASSAGES_PER_STEP, p=sample_weights / sample_weights.sum()
            )
            sizes = np.minimum(
                lengths[text_indices],
                rng.integers(1, max_passage_words + 1, len(text_indices)),
            )
            starts = words.offsets[text_indices] + rng.integers(
                lengths[text_indices] - sizes + 1
            )
            columns, grads = self.gradient(
                words.spellings.take(words.spelling[concat_ranges(starts, sizes)]),
                np.repeat(labels[text_indices], sizes),
                sizes_to_offsets(sizes)[::_PASSAGES_PER_CHAIN],
            )
            grads -= _WEIGHT_DECAY * self.parameters[:, columns]
            grad_sq_sum[:, columns] += grads**2
            self.parameters[:, columns] += (
                _LEARNING_RATE * grads / np.sqrt(grad_sq_sum[:, columns])
            )

    def _scores(self, word_indices: np.ndarray, features: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                np.bincount(word_indices, weights[features])
                for weights in self.parameters
            ],
            1,
        )


def forward_backward(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-word label marginals and expected transition counts summed over all sequences.

    Words are packed in time-major order, longest sequences first, so that one contiguous slice
    holds the same time step of all sequences.
    """
    lengths = np.diff(offsets)
    positions = concat_ranges(np.zeros_like(lengths), lengths)
    starts = sizes_to_offsets(np.bincount(positions))
    packed_indices = starts[positions] + np.repeat(
        np.argsort(np.argsort(-lengths)), lengths
    )
    step_slices = [
        (slice(prev_start, prev_start + end - start), slice(start, end))
        for prev_start, start, end in zip(
            starts.tolist(), starts[1:].tolist(), starts[2:].tolist()
        )
    ]

    transition_weights = np.exp(transitions - transitions.max(), dtype=np.float64)
    ones = np.ones((len(transition_weights), 1))
    beliefs = np.empty_like(emissions)
    beliefs[packed_indices] = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    beliefs /= beliefs @ ones
    predicted = np.ones_like(beliefs)
    for prev_step, step in step_slices:
        current = beliefs[step]
        current *= np.dot(beliefs[prev_step], transition_weights, out=predicted[step])
        current /= current.dot(ones)

    pairwise_sums = np.zeros_like(transition_weights)
    for prev_step, step in reversed(step_slices):
        previous = beliefs[prev_step]
        evidence = beliefs[step] / predicted[step]
        pairwise_sums += previous.T.dot(evidence)
        previous *= evidence.dot(transition_weights.T)
    return beliefs[packed_indices], pairwise_sums * transition_weights


def split_chains(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray, max_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return emissions and offsets for segments of at most ``max_words``, preserving marginals.

    Forward-backward takes one step per word of its longest sequence, so long sequences are split
    and messages are first passed between segments. Each segment's incoming forward and backward
    messages are added to the emission scores of its first and last word, respectively.
    """
    n_splits = np.maximum(np.diff(offsets) - 1, 0) // max_words
    split_numbers = concat_ranges(np.ones_like(n_splits), n_splits)
    splits = np.repeat(offsets[:-1], n_splits) + max_words * split_numbers
    segment_offsets = np.union1d(offsets, splits)
    starts = np.union1d(splits - max_words, splits)
    ends = segment_offsets[np.searchsorted(segment_offsets, starts, "right")]

    transition_weights = np.exp(transitions - transitions.max(), dtype=np.float64)
    transfer = _segment_weights(emissions, starts, ends - starts, transition_weights)
    forward, backward = np.ones((2, len(starts), len(transition_weights)))
    non_initial_segments = np.searchsorted(starts, splits).tolist()
    for segment in non_initial_segments:
        message = forward[segment - 1] @ transfer[segment - 1] @ transition_weights
        forward[segment] = message / message.sum()
    for segment in reversed(non_initial_segments):
        message = transition_weights @ (transfer[segment] @ backward[segment])
        backward[segment - 1] = message / message.sum()

    adjusted_emissions = emissions.copy()
    adjusted_emissions[starts] += np.log(forward)
    adjusted_emissions[ends - 1] += np.log(backward)
    return adjusted_emissions, segment_offsets


def label_texts(
    texts: pa.Array, model: LinearChainCRF, languages: Sequence[str]
) -> dict[str, pa.Array]:
    """Compute the ``lang_pred``, ``score``, ``n_words`` and ``spans`` columns for a text batch."""
    words = split_words(texts)
    label_names = pa.array([*languages, UNDETERMINED])
    n_words = np.diff(words.offsets)
    text_indices = np.repeat(np.arange(len(texts)), n_words)
    marginals = (
        model.marginals(words) if languages else np.zeros((len(text_indices), 1))
    )
    expected_counts = np.stack(
        [np.bincount(text_indices, column, len(texts)) for column in marginals.T]
    )

    labels = marginals.argmax(axis=1)
    run_boundaries = find_run_boundaries(text_indices, labels)
    first_words = run_boundaries[:-1]
    last_words = run_boundaries[1:] - 1
    language_spans = pa.StructArray.from_arrays(
        [
            words.starts[first_words],
            words.ends[last_words],
            label_names.take(labels[first_words]),
        ],
        ["start", "end", "lang"],
    )
    span_offsets = np.searchsorted(first_words, words.offsets).astype(np.int32)
    return {
        "lang_pred": label_names.take(
            np.where(n_words > 0, expected_counts.argmax(axis=0), len(languages))
        ),
        "score": pa.array(
            np.minimum(1.0, expected_counts.max(axis=0) / np.maximum(n_words, 1))
        ),
        "n_words": pa.array(n_words),
        "spans": pa.ListArray.from_arrays(span_offsets, language_spans),
    }


def _segment_weights(
    emissions: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    transition_weights: np.ndarray,
) -> np.ndarray:
    """Compute each segment's normalized transfer matrix, indexed by its first and last label."""
    n_labels = len(transition_weights)
    transfer = np.tile(np.eye(n_labels), (len(starts), 1, 1))
    for step in range(sizes.max(initial=0)):
        active = np.flatnonzero(sizes > step)
        step_emissions = emissions[starts[active] + step]
        product = transfer[active]
        if step:
            product = (product.reshape(-1, n_labels) @ transition_weights).reshape(
                product.shape
            )
        product *= np.exp(step_emissions - step_emissions.max(axis=1, keepdims=True))[
            :, None
        ]
        transfer[active] = product / product.sum(axis=(1, 2), keepdims=True)
    return transfer
