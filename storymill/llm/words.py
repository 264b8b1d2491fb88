"""Split text into words on ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all

from storymill.llm.arrays import lengths_to_offsets

SPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def extract_words(text: Column) -> Column:
    """Return an array of the words in ``text``, or an empty array if it is null."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, dictionary-encoded against a per-batch vocabulary."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> "Words":
        """Split texts into words, lowercasing ASCII if ``lower`` is set. Null and blank texts have no words."""
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts) if lower else texts)
        has_words = pc.binary_length(trimmed).fill_null(0).to_numpy() > 0
        word_lists = pc.ascii_split_whitespace(trimmed.filter(has_words))
        counts = np.zeros(len(texts), np.int64)
        counts[has_words] = word_lists.value_lengths().to_numpy()
        encoded = word_lists.flatten().dictionary_encode()
        return cls(
            encoded.indices.to_numpy(), lengths_to_offsets(counts), encoded.dictionary
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        unique_words = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )[self.ids]
