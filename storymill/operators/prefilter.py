"""Prefilter the large side of a join before the shuffle, using a Bloom filter of the small side's keys.

Spark injects runtime Bloom filters only for some inner and semi joins. This one works for any join type and uses
only built-in column expressions: each key sets a few bits within a single 64-bit word.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    get,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

# The filter is sent to every task, so its size is capped at 32 MB.
MAX_WORDS = 1 << 22

# Two keys per word give a false positive rate of about 1 in 2,000. Above sixteen, the rate is too high.
_KEYS_PER_WORD = 2
_MAX_KEYS_PER_WORD = 16
_BITS_PER_KEY = 5


def bloom_might_contain(
    key: Column, keys_df: DataFrame, num_keys: int, max_words: int = MAX_WORDS
) -> Column:
    """Test whether an integer ``key`` may be in the single-column ``keys_df``, with occasional false positives.

    ``num_keys`` is the approximate key count. If it exceeds the filter's capacity, the predicate is always
    true. There are no false negatives, but an exact join must always follow.
    """
    if num_keys > max_words * _MAX_KEYS_PER_WORD:
        return lit(True)
    num_words = min(num_keys // _KEYS_PER_WORD + 1, max_words)
    word_index, mask = _word_index_and_mask(keys_df[0], num_words)
    word_masks = (
        keys_df.groupBy(word_index.alias("place"))
        .agg(bit_or(mask).alias("bits"))
        .toArrow()
    )
    words = np.zeros(num_words, np.int64)
    words[word_masks["place"].to_numpy()] = word_masks["bits"].to_numpy()

    # Use a scalar subquery instead of a literal, so the array is sent once and stays out of the query plan text.
    filter_df = keys_df.sparkSession.createDataFrame(
        pa.table({"words": pa.ListArray.from_arrays([0, num_words], words)})
    )
    word_index, mask = _word_index_and_mask(key, num_words)
    return get(filter_df.scalar(), word_index).bitwiseAND(mask) == mask


def _word_index_and_mask(key: Column, num_words: int) -> tuple[Column, Column]:
    """Return a key's word index and bit mask. ``shiftleft`` uses only the low six bits of the shift amount."""
    key_hash = xxhash64(key.cast("long"))
    mask = lit(0).cast("long")
    for i in range(_BITS_PER_KEY):
        shift_amount = shiftrightunsigned(key_hash, 58 - 6 * i).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), shift_amount)
        )
    return pmod(key_hash, num_words).cast("int"), mask
