"""Removing passages that an earlier document already holds, exactly.

Windows of words meet their equals in buckets, packed as super-k-mers (see ``super_kmers``). Two measures keep a
bucket small whatever the corpus repeats. A super-k-mer that a batch holds in several documents travels once,
and the windows of a very common minimiser are spread by their own hashes.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    crc32,
    desc,
    pmod,
    struct,
    substring,
    xxhash64,
)

from storymill.llm.arrays import (
    from_binary,
    mix64,
    lengths_to_offsets,
    run_offsets,
    segment_sums,
    to_binary,
)
from storymill.llm.frames import (
    Batches,
    select_id_and_text,
    map_batches,
    map_each_batch,
    get_unused_column_names,
    materialize_to_storage,
    sum_text_bytes,
)
from storymill.llm.super_kmers import SPAN_DTYPE, PayloadCodec, SuperKmers, Windows
from storymill.session import get_shuffle_partitions

WINDOW_WORDS = 13

# A bucket receives the windows of this much text, and is unpacked in loads of this many compressed bytes.
_BUCKET_BYTES = 2 << 20
_CHUNK_BYTES = 4 << 20
# Crowded minimisers are spotted in a share of the documents. That decides only where windows meet.
_SAMPLING_INTERVAL = 32
_MAX_HOT_MINIMISERS = 1 << 20
_BYTES_PER_WORD = 6
_SPANS_SCHEMA = "doc_id long, checksum long, first_word long, n_words long"


def find_duplicate_spans(
    docs: DataFrame, window: int = WINDOW_WORDS, bucket_bytes: int = _BUCKET_BYTES
) -> DataFrame:
    """The words covered by windows that also occur in a document with a smaller ``doc_id``.

    Returns ``doc_id``, the ``checksum`` (CRC-32) of its text, ``first_word`` and ``n_words``. Stretches may overlap.
    """
    if window < 1:
        raise ValueError("window must be positive")
    rows = select_id_and_text(docs).dropna().withColumn("checksum", crc32("text"))
    buckets = max(
        math.ceil(sum_text_bytes(rows) / bucket_bytes),
        4 * get_shuffle_partitions(docs.sparkSession),
    )
    crowded = _find_hot_minimisers(rows, window, bucket_bytes // _BYTES_PER_WORD)
    dictionary = _train_compression_dictionary(rows)
    pack = partial(
        _pack_shuffle_payloads,
        window=window,
        crowded=crowded,
        buckets=buckets,
        dictionary=dictionary,
    )
    parcels = (
        map_batches(rows, pack, PayloadCodec.SCHEMA)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    return map_batches(
        parcels,
        partial(_find_bucket_duplicates, window=window, dictionary=dictionary),
        _SPANS_SCHEMA,
    )


def remove_duplicate_spans(
    docs: DataFrame, window: int = WINDOW_WORDS, bucket_bytes: int = _BUCKET_BYTES
) -> DataFrame:
    """Remove from each ``text`` every word in a window of ``window`` words that a smaller ``doc_id`` also has.

    Words compare exactly, and windows are judged on the input. A word goes with the white space after it; the
    rest of the text stays as it is. Adds ``n_words``, counted beforehand, and ``n_removed``; columns of those
    names are replaced.

    Every row is returned. A null text stays null, with no words. Repeats within one ``doc_id`` stay, also in
    repeated rows. A row with a null id neither loses words nor costs another any. No rows give no rows.
    """
    owner, checksum, stretches = get_unused_column_names(
        docs, "owner", "checksum", "stretches"
    )
    found = find_duplicate_spans(docs, window, bucket_bytes)
    by_text = found.groupBy(col("doc_id").alias(owner), col("checksum").alias(checksum))
    listed = materialize_to_storage(
        by_text.agg(collect_list(struct("first_word", "n_words")).alias(stretches))
    )

    @arrow_udf("text string, n_words long, n_removed long")
    def without(texts: pa.Array, unwanted: pa.Array) -> pa.Array:
        return _remove_spans(texts, unwanted)

    # Marked as it is, the function is not copied into a later filter, which would cut every text twice.
    text = col("text").cast("string")
    joined = docs.join(
        listed, (col("doc_id") == col(owner)) & (crc32(text) == col(checksum)), "left"
    )
    cut = joined.withColumn(stretches, without.asNondeterministic()(text, stretches))
    columns = {name: col(stretches)[name] for name in ("text", "n_words", "n_removed")}
    return cut.withColumns(columns).drop(owner, checksum, stretches)


def _find_hot_minimisers(docs: DataFrame, window: int, max_words: int) -> np.ndarray:
    """The sorted minimisers that would each bring their bucket more than about ``max_words`` words."""

    def loads(batch: pa.RecordBatch) -> dict:
        windows = Windows.of(batch["text"], window)
        minimisers = windows.minimisers()
        runs = run_offsets(windows.text, minimisers)
        return {
            "minimiser": minimisers[runs[:-1]].view(np.int64),
            "words": np.diff(runs) + window - 1,
        }

    probed = docs.where(pmod(xxhash64("doc_id"), _SAMPLING_INTERVAL) == 0)
    kmers = map_each_batch(probed, loads, "minimiser long, words long")
    totals = kmers.groupBy("minimiser").agg(F.sum("words").alias("words"))
    heaviest = (
        totals.where(col("words") * _SAMPLING_INTERVAL > max_words)
        .orderBy(desc("words"))
        .limit(_MAX_HOT_MINIMISERS)
    )
    return np.sort(heaviest.toArrow()["minimiser"].to_numpy().view(np.uint64))


def _train_compression_dictionary(docs: DataFrame) -> bytes:
    """Learnt from a megabyte of examples. It makes the shuffle smaller and has no bearing on the result."""
    examples = docs.select(substring(col("text").cast("binary"), 1, 2048)).take(512)
    return PayloadCodec.dictionary_for([bytes(example) for (example,) in examples])


def _pack_shuffle_payloads(
    batches: Batches, window: int, crowded: np.ndarray, buckets: int, dictionary: bytes
) -> Batches:
    parcels = PayloadCodec(dictionary)
    return (
        parcels.pack(*_assign_buckets(docs, window, crowded, buckets))
        for docs in batches
    )


def _assign_buckets(
    docs: pa.RecordBatch, window: int, crowded: np.ndarray, buckets: int
) -> tuple[SuperKmers, np.ndarray]:
    kmers, routes = zip(*_route_super_kmers(docs, window, crowded))
    return SuperKmers.joined(kmers), (mix64(np.concatenate(routes)) % buckets).astype(
        np.int64
    )


def _route_super_kmers(
    docs: pa.RecordBatch, window: int, crowded: np.ndarray
) -> Iterator[tuple[SuperKmers, np.ndarray]]:
    """Super-k-mers with the hashes that choose their buckets. Known repeats go anywhere, without their words."""
    kmers, minimisers = SuperKmers.whole(docs).cut(window)
    is_copy = kmers.is_later_copy()
    is_crowded = np.searchsorted(crowded, minimisers, "right") > np.searchsorted(
        crowded, minimisers
    )
    yield kmers.where(~is_copy & ~is_crowded), minimisers[~is_copy & ~is_crowded]

    singles, own_hashes = kmers.where(~is_copy & is_crowded).cut(window, run=window)
    is_single_copy = singles.is_later_copy()
    yield singles.where(~is_single_copy), own_hashes[~is_single_copy]

    for copies in (kmers.where(is_copy), singles.where(is_single_copy)):
        settled = copies.without_words()
        yield settled, settled.places["doc_id"].astype(np.uint64)


def _find_bucket_duplicates(
    batches: Batches, window: int, dictionary: bytes
) -> Batches:
    parcels = PayloadCodec(dictionary)
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, bucket in groupby(rows, itemgetter("bucket")):
        unsettled = SuperKmers.empty()
        for load in _chunk_payloads(bucket):
            kmers = SuperKmers.joined([unsettled, parcels.unpack(load)])
            is_settled = (
                pc.binary_length(kmers.strings).to_numpy() == 0
            ) | kmers.is_later_copy()
            yield _to_record_batch(kmers.places[is_settled])
            unsettled = kmers.where(~is_settled)
        yield _to_record_batch(unsettled.repeated_places(window))


def _chunk_payloads(parcels: Iterable[dict]) -> Iterator[list[dict]]:
    load, size = [], 0
    for parcel in parcels:
        load.append(parcel)
        size += len(parcel["strings"]) + len(parcel["places"])
        if size >= _CHUNK_BYTES:
            yield load
            load, size = [], 0
    if load:
        yield load


def _to_record_batch(places: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {name: places[name].astype(np.int64) for name in SPAN_DTYPE.names}
    )


def _remove_spans(texts: pa.Array, stretches: pa.ListArray) -> pa.StructArray:
    data, offsets = from_binary(texts)
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    follows_space = np.append(True, is_space)
    follows_space[offsets] = True
    word_starts = np.flatnonzero(follows_space[:-1] & ~is_space)
    word_offsets = np.searchsorted(word_starts, offsets)

    flat = stretches.flatten()
    doc = np.repeat(
        np.arange(len(texts)), stretches.value_lengths().fill_null(0).to_numpy()
    )
    firsts = word_offsets[doc] + flat.field("first_word").to_numpy()
    stops = firsts + flat.field("n_words").to_numpy()
    n_removed = segment_sums(
        _coverage_mask(len(word_starts), firsts, stops), word_offsets
    )

    byte_stops = np.minimum(np.append(word_starts, len(data))[stops], offsets[doc + 1])
    is_kept = ~_coverage_mask(len(data), word_starts[firsts], byte_stops)
    left = to_binary(
        data[is_kept], lengths_to_offsets(segment_sums(is_kept, offsets))
    ).view(pa.string())
    columns = [
        pc.if_else(texts.is_valid(), left, None),
        pa.array(np.diff(word_offsets)),
        pa.array(n_removed),
    ]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])


def _coverage_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Which of ``size`` positions lie in any of the ranges."""
    reach = np.zeros(size, np.int32)
    np.maximum.at(reach, starts, stops.astype(np.int32))
    return np.maximum.accumulate(reach) > np.arange(size, dtype=np.int32)
