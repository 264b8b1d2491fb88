"""Character n-gram models with interpolated Kneser-Ney smoothing, stored in sorted arrays of hashes.

Based on Chen and Goodman, "An empirical study of smoothing techniques for language modeling" (1999).
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from storymill.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    hash_rows,
    run_offsets,
    segment_ids,
    segment_sums,
    to_binary,
)

_SPACE = ord(" ")
_SLICE_BYTES = 1 << 20
# Unigrams back off to a uniform distribution over this many characters, the same for every language.
_ALPHABET_SIZE = 1 << 12
# Discounts are estimated from the counts, then clipped to avoid the extreme values that tiny samples produce.
_DISCOUNT_RANGE = (0.1, 0.9)


@dataclass(frozen=True)
class Grams:
    """Dictionary-encoded n-grams of a batch of texts: ``distinct`` rows of code points, and each text's ``ids``.

    Letters are lowercased, and each run of other characters collapses to one space. There is one n-gram for every
    remaining character and one for the end of the last word.
    """

    distinct: np.ndarray
    ids: np.ndarray
    offsets: np.ndarray
    has_letter: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> "Grams":
        padding = " " * (order - 1)
        raw_texts = (
            texts.cast(pa.binary()).fill_null(b"").to_numpy(zero_copy_only=False)
        )
        padded = [f"{padding}{text.decode(errors='replace')} " for text in raw_texts]
        offsets = lengths_to_offsets(
            np.fromiter(map(len, padded), np.int64, len(padded))
        )
        symbols, is_letter = _normalise_code_points(
            np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        )

        is_predicted = symbols != _SPACE
        is_predicted[1:] |= symbols[:-1] != _SPACE
        keep_mask = is_predicted.copy()
        keep_mask[concat_ranges(offsets[:-1], np.full(len(padded), order - 1))] = True
        symbols = np.concatenate(
            [np.full(order - 1, _SPACE, symbols.dtype), symbols[keep_mask]]
        )
        windows = sliding_window_view(symbols, order)
        window_indices = np.flatnonzero(is_predicted[keep_mask])

        encoded = pa.array(hash_rows(windows)[window_indices]).dictionary_encode()
        ids = encoded.indices.to_numpy()
        distinct_indices = np.zeros(len(encoded.dictionary), np.int64)
        distinct_indices[ids] = window_indices
        counts = segment_sums(is_predicted, offsets)
        return cls(
            windows[distinct_indices],
            ids,
            lengths_to_offsets(counts),
            np.logical_or.reduceat(is_letter, offsets[:-1]),
        )


def iter_ngram_chunks(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, Grams]]:
    """Yield n-grams for about a megabyte of text at a time, with the index of each chunk's source text.

    Longer texts are split at character boundaries, so that memory use does not grow with text length.
    """
    data, offsets = from_binary(texts)
    chunk_counts = -(-np.diff(offsets) // _SLICE_BYTES)
    text_indices = segment_ids(chunk_counts)
    starts = (
        offsets[text_indices]
        + concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * _SLICE_BYTES
    )
    while (
        is_continuation_byte := (data[starts] >> 6 == 0b10)
        & (starts > offsets[text_indices])
    ).any():
        starts -= is_continuation_byte
    chunks = to_binary(data, np.append(starts, len(data)))
    for start, stop in pairwise(run_offsets(starts // _SLICE_BYTES)):
        yield text_indices[start:stop], Grams.of(chunks[start:stop], order)


def _normalise_code_points(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase letters and marks, replace other characters with spaces, and return the result with a letter mask."""
    counts = np.bincount(code_points)
    symbols = np.full(len(counts), _SPACE, np.uint32)
    is_letter = np.zeros(len(counts), bool)
    for code in np.flatnonzero(counts):
        category = unicodedata.category(chr(code))[0]
        if category in "LM":
            symbols[code], is_letter[code] = ord(chr(code).lower()[0]), category == "L"
    return symbols.take(code_points), is_letter.take(code_points)


@dataclass(frozen=True)
class HashArray:
    """A lookup table keyed by sorted 64-bit hashes and queried by binary search."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """A model holding discounted n-gram probabilities and context backoff weights for each order, unigrams first."""

    levels: list[tuple[HashArray, HashArray]]

    @classmethod
    def estimate(cls, ngrams: np.ndarray, counts: np.ndarray) -> "CharacterModel":
        """Build the model from the distinct highest-order n-grams and their counts."""
        levels = []
        while ngrams.shape[1]:
            n1 = np.count_nonzero(counts == 1)
            n2 = np.count_nonzero(counts == 2)
            discount = np.clip(n1 / max(n1 + 2 * n2, 1), *_DISCOUNT_RANGE)
            context_hashes, context_ids = np.unique(
                hash_rows(ngrams[:, :-1]), return_inverse=True
            )
            context_totals = np.bincount(context_ids, counts)
            discounted_probs = (counts - discount) / context_totals[context_ids]
            backoff_weights = discount * np.bincount(context_ids) / context_totals
            hashes = hash_rows(ngrams)
            sort_order = np.argsort(hashes)
            probabilities = HashArray(
                hashes[sort_order], discounted_probs[sort_order].astype(np.float32)
            )
            levels.append(
                (
                    probabilities,
                    HashArray(context_hashes, backoff_weights.astype(np.float32)),
                )
            )

            # Lower orders use continuation counts: the number of distinct characters that precede each n-gram.
            _, distinct_indices, counts = np.unique(
                hash_rows(ngrams[:, 1:]), return_index=True, return_counts=True
            )
            ngrams = ngrams[distinct_indices, 1:]
        return cls(levels[::-1])

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the negative log2 probability of each n-gram's last character given its context."""
        probability = np.full(len(ngrams), 1 / _ALPHABET_SIZE)
        for n, (discounted_probs, backoff_weights) in enumerate(self.levels, 1):
            ngram_hashes = hash_rows(ngrams[:, -n:])
            context_hashes = hash_rows(ngrams[:, -n:-1])
            probability = (
                discounted_probs.get(ngram_hashes, 0)
                + backoff_weights.get(context_hashes, 1) * probability
            )
        return -np.log2(probability)

    def total_bits(self, ngrams: Grams) -> np.ndarray:
        """Return each text's negative log-likelihood in bits."""
        return segment_sums(self.bits(ngrams.distinct).take(ngrams.ids), ngrams.offsets)
