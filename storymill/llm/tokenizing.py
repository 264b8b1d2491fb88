"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library.

Byte-pair encoding never merges across words, and words repeat throughout a corpus. Texts are therefore split into
fragments at the tokenizer's own boundaries, and each task caches the ids of the fragments it encodes. This gives
the same ids as encoding each full text, at a fraction of the cost.
"""

import json
import os
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from tokenizers import Tokenizer

from storymill.llm.arrays import from_binary, lengths_to_offsets, to_binary, to_lists
from storymill.llm.frames import (
    Batches,
    range_partition_and_sort,
    map_batches,
    estimate_partition_count,
)

ID_TYPE = np.dtype("<i4")
PART_BYTES = 128 << 20

_MAX_CACHE_BYTES = 48 << 20
_FRAGMENTS_PER_CALL = 256
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_TWO_BYTE_SPACE_LEAD = 0xC2
_THREE_BYTE_SPACE_LEADS = (0xE1, 0xE2, 0xE3)
# Space and newline as represented in byte-level vocabularies.
_BYTE_LEVEL_SPACES = ("Ġ", "Ċ")
_PLAIN_WORD_PATTERN = r"^[ \n]\pL+$"
# Normalizer and pre-tokenizer configs used by lowercasing word-level vocabularies.
_WORD_NORMALIZER = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition and the EOS token id appended to every document."""

    definition: str
    end_id: int

    @classmethod
    def load(cls, file: str, end_id: int, directory: str | None = None) -> "Vocabulary":
        """Load a tokenizer file by path, or by name from ``directory`` (default: ``$TOKENIZER_DIR``)."""
        path = Path(directory or os.environ.get("TOKENIZER_DIR", "")) / file
        return cls(path.read_text(encoding="utf-8"), end_id)

    def splits_at_words(self) -> bool:
        """Return whether the tokenizer config is known to produce the same ids for fragments as for full texts."""
        config = json.loads(self.definition)
        for token in config["added_tokens"]:
            if (
                token["lstrip"]
                or token["rstrip"]
                or token["single_word"]
                or set(token["content"]) & set(" \n.,")
            ):
                return False
        match config["pre_tokenizer"]:
            case {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}:
                return config["normalizer"] is None
            case {
                "pretokenizers": [
                    split,
                    {
                        "type": "ByteLevel",
                        "add_prefix_space": False,
                        "use_regex": False,
                    },
                ]
            }:
                return split == _WORD_SPLIT and config["normalizer"] == _WORD_NORMALIZER
        return False


class Encoder:
    """Per-task batch encoder with a fragment cache. If ``in_fragments`` is false, each text is a single fragment."""

    def __init__(self, vocabulary: Vocabulary, in_fragments: bool) -> None:
        # Each task has one core, so disable the library's own multithreading.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Disable the model's own cache: it would never be hit and would hold worker memory after the task ends.
        if in_fragments and hasattr(self._tokenizer.model, "_resize_cache"):
            self._tokenizer.model._resize_cache(0)
        self._end_id = vocabulary.end_id
        self._in_fragments = in_fragments
        self._word_suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._is_word_edge = _word_boundary_mask(self._tokenizer, self._word_suffix)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids, with EOS after each text, and the per-text offsets. Null text is treated as empty."""
        data, text_offsets = from_binary(texts)
        is_split_point = (
            _find_safe_split_points(data)
            if self._in_fragments
            else np.zeros(len(data) + 1, bool)
        )
        is_split_point[text_offsets] = True
        split_points = np.flatnonzero(is_split_point)
        fragments = to_binary(data, split_points).dictionary_encode()
        encoded = self._ids_of(fragments.dictionary).take(fragments.indices)
        offsets = encoded.offsets.to_numpy()[
            np.searchsorted(split_points, text_offsets)
        ]
        return np.insert(
            encoded.values.to_numpy(), offsets[1:], self._end_id
        ), offsets + np.arange(len(offsets))

    def _forget(self) -> None:
        self._fragments, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _ids_of(self, unique_fragments: pa.Array) -> pa.ListArray:
        if self._fragments.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        # Keep the hash table small by building it on the batch's fragments and probing with the larger cache.
        batch_idx = (
            pc.index_in(self._fragments, unique_fragments).fill_null(-1).to_numpy()
        )
        cache_idx = np.full(len(unique_fragments), -1)
        cache_idx[batch_idx[batch_idx >= 0]] = np.flatnonzero(batch_idx >= 0)

        misses = np.flatnonzero(cache_idx < 0)
        is_word = pc.match_substring_regex(
            unique_fragments.take(misses).view(pa.string()), _PLAIN_WORD_PATTERN
        )
        is_word = is_word.to_numpy(zero_copy_only=False) & self._in_fragments
        words = unique_fragments.take(misses[is_word])
        non_words = unique_fragments.take(misses[~is_word])
        cache_idx[np.append(misses[is_word], misses[~is_word])] = len(
            self._fragments
        ) + np.arange(len(misses))
        self._fragments = pa.concat_arrays([self._fragments, words, non_words])
        self._ids = pa.concat_arrays(
            [
                self._ids,
                *map(self._tokenize_words, _batch_fragments(words)),
                *map(self._tokenize, _batch_fragments(non_words)),
            ]
        )
        return self._ids.take(cache_idx)

    def _tokenize_words(self, words: pa.Array) -> pa.ListArray:
        """Encode plain words as one string, which is twice as fast, then split the ids at word boundaries."""
        text = from_binary(words)[0].tobytes().decode(errors="replace")
        ids = np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )
        boundaries = np.flatnonzero(self._is_word_edge[ids])
        if len(boundaries) != len(words):
            # Normalization split one of the words, so fall back to per-fragment encoding.
            return self._tokenize(words)
        return to_lists(
            ids,
            (
                np.append(0, boundaries + 1)
                if self._word_suffix
                else np.append(boundaries, len(ids))
            ),
        )

    def _tokenize(self, fragments: pa.Array) -> pa.ListArray:
        texts = [
            fragment.decode(errors="replace")
            for fragment in fragments.to_numpy(zero_copy_only=False)
        ]
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(np.array(encoding.word_ids, int), minlength=len(texts))
        return to_lists(np.array(encoding.ids, ID_TYPE), lengths_to_offsets(lengths))


def _batch_fragments(fragments: pa.Array) -> list[pa.Array]:
    return [
        fragments.slice(start, _FRAGMENTS_PER_CALL)
        for start in range(0, len(fragments), _FRAGMENTS_PER_CALL)
    ]


def _word_boundary_mask(tokenizer: Tokenizer, word_suffix: str | None) -> np.ndarray:
    """Return a mask of the token ids that end a word if ``word_suffix`` is set, or that start a word otherwise."""
    vocabulary = tokenizer.get_vocab()
    is_boundary = np.zeros(max(vocabulary.values()) + 1, bool)
    for token, token_id in vocabulary.items():
        is_boundary[token_id] = (
            token.endswith(word_suffix)
            if word_suffix
            else token.startswith(_BYTE_LEVEL_SPACES)
        )
    return is_boundary


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets where the tokenizer always starts a new word.

    These are a space or newline after non-whitespace, and a comma or period after an ASCII letter.
    """
    may_end_space = data <= ord(" ")
    may_end_space[1:] |= data[:-1] == _TWO_BYTE_SPACE_LEAD
    may_end_space[2:] |= (data[:-2] >= _THREE_BYTE_SPACE_LEADS[0]) & (
        data[:-2] <= _THREE_BYTE_SPACE_LEADS[-1]
    )
    lowercased = data[:-1] | 0x20
    next_bytes = data[1:]
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[1:-1] = (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    ) & ~may_end_space[:-1]
    is_split_point[1:-1] |= (
        ((next_bytes == ord(",")) | (next_bytes == ord(".")))
        & (lowercased >= ord("a"))
        & (lowercased <= ord("z"))
    )
    return is_split_point


def sort_and_tokenize(
    docs: DataFrame,
    order: Sequence[Column | str],
    vocabulary: Vocabulary,
    as_bytes: bool,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Range-partition and sort the documents, then replace ``text`` with ``tokens``.

    Also adds ``part`` (partition id), ``n_tokens`` and ``part_offset`` (token offset within the partition).
    ``tokens`` is an array, or little-endian int32 bytes if ``as_bytes`` is set. Partition boundaries are
    resampled on each evaluation, so the result must be written once and read back from storage.
    """
    passthrough_df = docs.drop("text")
    passthrough_cols = passthrough_df.columns
    in_fragments = vocabulary.splits_at_words()
    pack = to_binary if as_bytes else to_lists

    def encode_partition(batches: Batches) -> Batches:
        encoder = Encoder(vocabulary, in_fragments)
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for batch in batches:
            ids, offsets = encoder.encode(batch["text"])
            token_cols = {
                "part": np.full(batch.num_rows, partition_id, np.int32),
                "part_offset": token_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "tokens": pack(ids, offsets),
            }
            token_offset += len(ids)
            yield pa.record_batch(
                {name: batch[name] for name in passthrough_cols} | token_cols
            )

    token_schema = f"part int, part_offset long, n_tokens long, tokens {'binary' if as_bytes else 'array<int>'}"
    sorted_df = range_partition_and_sort(
        docs, estimate_partition_count(docs, part_bytes), *order
    )
    return map_batches(
        sorted_df,
        encode_partition,
        f"{passthrough_df.schema.toNullable().toDDL()}, {token_schema}",
    )
