"""Word-level super-k-mers for packing windows before the shuffle and comparing them within a bucket.

Based on the k-mer counters of Li et al., "Memory efficient minimum substring partitioning" (2013), and Deorowicz
et al., "KMC 2" (2015). A window's minimiser is the minimum hash of its word n-grams. Identical windows share a
minimiser, and adjacent windows usually do. Consecutive windows with the same minimiser are therefore shuffled as
a single string, which keeps the shuffle at about three times the text size regardless of window width.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from storymill.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    segment_ids,
    to_lists,
    rolling_hashes,
)
from storymill.llm.words import Words

# A word span: its source text (document id and checksum), first word index and length in words.
SPAN_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("checksum", "<u4"), ("first_word", "<u4"), ("n_words", "<u4")]
)

_MINIMISER_WORDS = 4
_SLICE_BYTES = 1 << 20
_DICTIONARY_BYTES = 32 << 10


@dataclass(frozen=True)
class Windows:
    """All sliding windows of ``width`` words in a batch of texts.

    For each window, ``text`` is the index of its source text and ``start`` is its word offset within the batch.
    """

    words: Words
    width: int
    text: np.ndarray
    start: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Windows":
        words = Words.of(texts)
        counts = np.maximum(words.counts - width + 1, 0)
        return cls(
            words, width, segment_ids(counts), concat_ranges(words.offsets[:-1], counts)
        )

    def minimisers(self, run: int = _MINIMISER_WORDS) -> np.ndarray:
        """Return each window's minimum hash over n-grams of ``run`` words, or its own hash if ``run >= width``."""
        run = min(run, self.width)
        return _sliding_minimum(
            rolling_hashes(self.words.hashes(), run), self.width - run + 1
        )[self.start]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


@dataclass(frozen=True)
class SuperKmers:
    """Word sequences joined by single spaces (``strings``) and their source spans (``places``)."""

    strings: pa.Array
    places: np.ndarray

    @classmethod
    def empty(cls) -> "SuperKmers":
        return cls(pa.array([], pa.string()), np.zeros(0, SPAN_DTYPE))

    @classmethod
    def joined(cls, chunks: Sequence["SuperKmers"]) -> "SuperKmers":
        return cls(
            pa.concat_arrays([chunk.strings for chunk in chunks]),
            np.concatenate([chunk.places for chunk in chunks]),
        )

    @classmethod
    def whole(cls, docs: pa.RecordBatch) -> "SuperKmers":
        """Wrap each document as a single sequence, to be split by ``cut``."""
        spans = np.zeros(docs.num_rows, SPAN_DTYPE)
        spans["doc_id"], spans["checksum"] = (
            docs["doc_id"].to_numpy(),
            docs["checksum"].to_numpy(),
        )
        return cls(docs["text"], spans)

    def cut(
        self, width: int, run: int = _MINIMISER_WORDS
    ) -> tuple["SuperKmers", np.ndarray]:
        """Split where the minimiser changes between adjacent windows; return the super-k-mers and their minimisers."""
        chunks, minimisers = zip(
            *(chunk._cut_at_once(width, run) for chunk in self._slices())
        )
        return SuperKmers.joined(chunks), np.concatenate(minimisers)

    def _slices(self) -> list["SuperKmers"]:
        """Slice the batch to limit memory use, since splitting strings into words takes about 30x their size."""
        boundaries = run_offsets(
            np.cumsum(pc.binary_length(self.strings).to_numpy()) // _SLICE_BYTES
        )
        return [
            SuperKmers(self.strings[a:b], self.places[a:b])
            for a, b in pairwise(boundaries)
        ] or [self]

    def _cut_at_once(self, width: int, run: int) -> tuple["SuperKmers", np.ndarray]:
        windows = Windows.of(self.strings, width)
        words = windows.words
        minimisers = windows.minimisers(run)
        runs = run_offsets(windows.text, minimisers)
        string_idx = windows.text[runs[:-1]]
        start = windows.start[runs[:-1]]
        n_words = np.diff(runs) + width - 1
        word_lists = to_lists(
            words.vocabulary.take(words.ids[concat_ranges(start, n_words)]),
            lengths_to_offsets(n_words),
        )
        spans = self._within(string_idx, start - words.offsets[string_idx], n_words)
        return SuperKmers(pc.binary_join(word_lists, " "), spans), minimisers[runs[:-1]]

    def without_words(self) -> "SuperKmers":
        """Return the spans with empty strings, merging consecutive spans of a text that continue one another."""
        start = self.places["first_word"].astype(np.int64)
        stop = start + self.places["n_words"]
        starts_new_span = np.zeros(len(start), bool)
        starts_new_span[1:] = (
            (start[1:] > stop[:-1]) | (start[1:] < start[:-1]) | (stop[1:] < stop[:-1])
        )
        runs = run_offsets(
            self.places["doc_id"], self.places["checksum"], np.cumsum(starts_new_span)
        )
        spans = self._within(runs[:-1], 0, stop[runs[1:] - 1] - start[runs[:-1]])
        return SuperKmers(pa.repeat("", len(spans)), spans)

    def where(self, mask: np.ndarray) -> "SuperKmers":
        return SuperKmers(self.strings.filter(mask), self.places[mask])

    def is_later_copy(self) -> np.ndarray:
        """Return a mask of the strings that exactly match one from a document with a smaller id."""
        return _occurs_in_earlier_doc(
            self.strings.dictionary_encode().indices.to_numpy(), self.places["doc_id"]
        )

    def repeated_places(self, width: int) -> np.ndarray:
        """Return the spans covered by windows that also occur in a document with a smaller id."""
        # Prefilter by hash to skip the many strings that share no window with another document.
        hashes = np.concatenate(
            [
                Windows.of(chunk.strings, width).minimisers(run=width)
                for chunk in self._slices()
            ]
        )
        string_idx = segment_ids(self.places["n_words"] - width + 1)
        is_candidate = np.zeros(len(self.places), bool)
        is_candidate[
            string_idx[_occurs_in_other_doc(hashes, self.places["doc_id"][string_idx])]
        ] = True
        return self.where(is_candidate)._compared_by_words(width)

    def _compared_by_words(self, width: int) -> np.ndarray:
        if not len(self.places):
            return self.places
        windows = Windows.of(self.strings, width)
        words = windows.words
        window_word_ids = sliding_window_view(words.ids, width)[windows.start]
        _, group_ids = np.unique(
            window_word_ids.view(f"V{width * window_word_ids.itemsize}").ravel(),
            return_inverse=True,
        )
        is_duplicate = _occurs_in_earlier_doc(
            group_ids, self.places["doc_id"][windows.text]
        )

        string_idx = windows.text[is_duplicate]
        start = windows.start[is_duplicate]
        runs = run_offsets(string_idx, start - np.arange(len(start)))
        string_idx = string_idx[runs[:-1]]
        start = start[runs[:-1]]
        return self._within(
            string_idx, start - words.offsets[string_idx], np.diff(runs) + width - 1
        )

    def _within(
        self, string_idx: np.ndarray, word_offset: np.ndarray | int, n_words: np.ndarray
    ) -> np.ndarray:
        """Return spans of ``n_words`` words starting ``word_offset`` words into the given strings."""
        spans = self.places[string_idx]
        spans["first_word"], spans["n_words"] = (
            spans["first_word"] + word_offset,
            n_words,
        )
        return spans


class PayloadCodec:
    """Serializes a batch's super-k-mers into one compressed row per bucket, and deserializes those rows.

    Payloads shrink as the bucket count grows. A shared zstd ``dictionary`` keeps small payloads compressible.
    """

    SCHEMA = "bucket long, strings binary, places binary"

    def __init__(self, dictionary: bytes) -> None:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        self._compress = zstandard.ZstdCompressor(
            level=1, dict_data=zstd_dict, write_dict_id=False
        ).compress
        self._decompress = zstandard.ZstdDecompressor(dict_data=zstd_dict).decompress

    @staticmethod
    def dictionary_for(samples: list[bytes]) -> bytes:
        """Train a zstd dictionary on the samples, or return empty bytes if there are too few."""
        try:
            return zstandard.train_dictionary(
                _DICTIONARY_BYTES, samples, k=64, d=6, level=1
            ).as_bytes()
        except zstandard.ZstdError:
            return b""

    def pack(self, kmers: SuperKmers, buckets: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(buckets, kind="stable")
        data, offsets = from_binary(
            pc.binary_join_element_wise(kmers.strings.take(order), "", "\n")
        )
        # Transpose the spans into byte planes so that constant bytes compress well.
        span_bytes = kmers.places[order].view(np.uint8).reshape(-1, SPAN_DTYPE.itemsize)
        runs = run_offsets(buckets[order])
        strings = pa.array(
            [self._compress(data[offsets[a] : offsets[b]]) for a, b in pairwise(runs)],
            pa.binary(),
        )
        spans = pa.array(
            [self._compress(span_bytes[a:b].T.tobytes()) for a, b in pairwise(runs)],
            pa.binary(),
        )
        return pa.record_batch(
            {"bucket": buckets[order[runs[:-1]]], "strings": strings, "places": spans}
        )

    def unpack(self, payloads: Sequence[dict]) -> SuperKmers:
        text = pa.array(
            [b"".join(self._decompress(payload["strings"]) for payload in payloads)]
        ).view(pa.string())
        planes = [
            np.frombuffer(self._decompress(payload["places"]), np.uint8)
            for payload in payloads
        ]
        span_bytes = np.concatenate(
            [plane.reshape(SPAN_DTYPE.itemsize, -1) for plane in planes], axis=1
        ).T
        return SuperKmers(
            pc.split_pattern(text, "\n").flatten()[:-1],
            np.frombuffer(span_bytes.tobytes(), SPAN_DTYPE),
        )


def _occurs_in_other_doc(hashes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that also occur in another document."""
    order = np.argsort(hashes)
    is_shared = np.zeros(len(hashes), bool)
    runs = run_offsets(hashes[order])
    doc_ids = doc_ids[order]
    has_multiple_docs = np.minimum.reduceat(doc_ids, runs[:-1]) < np.maximum.reduceat(
        doc_ids, runs[:-1]
    )
    is_shared[order] = np.repeat(has_multiple_docs, np.diff(runs))
    return is_shared


def _occurs_in_earlier_doc(group_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the elements whose group has a smaller document id. Group ids must be dense from 0."""
    min_doc_ids = np.full(len(group_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, np.ascontiguousarray(doc_ids))
    return doc_ids > min_doc_ids[group_ids]
