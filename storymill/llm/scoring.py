"""Document scoring with a recurrent language model trained on the corpus itself.

Counts for all training words are stored in a table. The most frequent words each get a symbol in the network
(see ``gru``). All others share a rare-word symbol, whose probability is split in proportion to their counts, so
the model is a proper distribution over all observed words plus one unknown word.

Training runs for one epoch, split into a few stages. In each stage, tasks train network replicas on their
partition of the stage's documents, and the replicas are then averaged. Stages double in size because replicas
diverge fastest early in training.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from storymill.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    segment_ids,
    segment_sums,
    to_binary,
    to_lists,
)
from storymill.llm.frames import (
    Batches,
    select_id_and_text,
    map_batches,
    map_each_batch,
    materialize_to_storage,
)
from storymill.llm.gru import END, Network
from storymill.llm.words import Words

SMOOTHING = 0.1

_RARE_WORD_ID = END + 1
_FIRST_WORD_ID = _RARE_WORD_ID + 1
_SYMBOL_TYPE = np.dtype("<u2")
# Counts of the most frequent words are sent to tasks (at most 16 MB); other words are looked up with a join.
_MAX_LEXICON_WORDS = 1 << 18
_MAX_LEXICON_WORD_BYTES = 64
# Documents are hashed into 32 buckets. Each stage trains on the buckets between two consecutive boundaries.
_STAGE_BOUNDARIES = (0, 1, 2, 4, 8, 16, 32)
# Approximate cap on symbols per replica, so losing an executor costs only a few minutes of work.
_SYMBOLS_PER_REPLICA = 1 << 27
_AVERAGED_BLOCKS = 16
_ENCODED_SCHEMA = (
    "doc_id long, held_out boolean, symbols binary, n_tokens long, n_listed long, listed_log double, "
    "unlisted array<string>"
)


@dataclass(frozen=True)
class Lexicon:
    """The most frequent training ``words`` and their ``counts`` in descending frequency, plus training set totals."""

    words: pa.Array
    counts: np.ndarray
    network_words: int
    documents: int
    word_tokens: int
    distinct_words: int

    @property
    def tokens(self) -> int:
        return self.word_tokens + self.documents

    @property
    def smoothed_tokens(self) -> float:
        """The total smoothed count over all distinct tokens plus one unknown word."""
        return self.tokens + SMOOTHING * (
            self.distinct_words + bool(self.documents) + 1
        )

    def symbol_counts(self) -> np.ndarray:
        """Return smoothed counts for the end symbol, the rare-word symbol and each word in the network vocabulary."""
        vocab_counts = self.counts[: self.network_words]
        rare_count = (
            self.word_tokens
            - vocab_counts.sum()
            + SMOOTHING * (self.distinct_words - len(vocab_counts) + 1)
        )
        return np.concatenate(
            [[self.documents + SMOOTHING, rare_count], vocab_counts + SMOOTHING]
        )

    def encode(self, docs: pa.RecordBatch) -> dict:
        """Encode each document as symbols, sum the log counts of its lexicon words, and collect its other words."""
        words = Words.of(docs["text"], lower=True)
        rank = (
            pc.index_in(words.vocabulary, self.words)
            .fill_null(len(self.words))
            .to_numpy()
        )
        word_to_symbol = np.where(
            rank < min(self.network_words, len(self.words)),
            _FIRST_WORD_ID + rank,
            _RARE_WORD_ID,
        )
        symbols = np.insert(
            word_to_symbol.astype(_SYMBOL_TYPE)[words.ids], words.offsets[1:], END
        )
        log_count = np.append(np.log10(self.counts + SMOOTHING), 0)[rank]
        is_unlisted = (rank == len(self.words))[words.ids]
        n_unlisted = segment_sums(is_unlisted, words.offsets)
        return {
            "doc_id": docs["doc_id"],
            "held_out": docs["held_out"],
            "symbols": to_binary(symbols, lengths_to_offsets(words.counts + 1)),
            "n_tokens": words.counts + 1,
            "n_listed": words.counts - n_unlisted,
            "listed_log": segment_sums(log_count[words.ids], words.offsets),
            "unlisted": to_lists(
                words.vocabulary.take(words.ids[is_unlisted]),
                lengths_to_offsets(n_unlisted),
            ),
        }


def score_documents(
    docs: DataFrame,
    held_out: Column,
    network_words: int = 4096,
    hidden_size: int = 24,
    listed_words: int = _MAX_LEXICON_WORDS,
    seed: int = 0,
) -> DataFrame:
    """Train on the documents where ``held_out`` is false, then score every document.

    Text is tokenized into words, with ASCII letters lower-cased, plus an end token. Each output row has ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and two log10
    probabilities of the full text: ``base_score`` from the smoothed unigram model and ``score`` from the recurrent
    model, along with its ``perplexity``. The last two vary slightly with the number of training tasks.

    Every row is treated as a document, even with a null or duplicate ``doc_id``. A null ``held_out`` counts as true.
    Null or blank text yields only the end token. With no training documents the network stays untrained. Other
    columns are ignored. Empty input returns an empty result.
    """
    if not 0 <= network_words <= np.iinfo(_SYMBOL_TYPE).max - _FIRST_WORD_ID:
        raise ValueError("network_words must fit into 16 bits")
    input_df = select_id_and_text(docs, coalesce(held_out, lit(True)).alias("held_out"))
    train_df = input_df.where(~col("held_out"))
    batch_counts_df = map_each_batch(
        train_df.select("text"), _count_words, "word string, n long"
    )
    counts_df = materialize_to_storage(
        batch_counts_df.groupBy("word").agg(F.sum("n").alias("n"))
    )
    lexicon = _build_lexicon(counts_df, train_df.count(), listed_words, network_words)
    encoded_df = materialize_to_storage(
        map_each_batch(input_df, lexicon.encode, _ENCODED_SCHEMA).withColumn(
            "row", monotonically_increasing_id()
        )
    )

    network = Network.initial(lexicon.symbol_counts(), hidden_size, seed)
    bucket = pmod(xxhash64(lit(seed), "doc_id"), _STAGE_BOUNDARIES[-1])
    for low, high in zip(_STAGE_BOUNDARIES, _STAGE_BOUNDARIES[1:]):
        stage_df = encoded_df.where(
            ~col("held_out") & bucket.between(low, high - 1)
        ).select("symbols")
        network = _train_and_average(
            network, stage_df, lexicon.tokens * (high - low) // _STAGE_BOUNDARIES[-1]
        )

    n_tokens = col("n_tokens")
    is_end_known = int(lexicon.documents > 0)
    end_log_count = math.log10(lexicon.documents + SMOOTHING)
    log_counts = col("listed_log") + coalesce("unlisted_log", lit(0.0)) + end_log_count
    base_score = log_counts - n_tokens * math.log10(lexicon.smoothed_tokens)
    score = base_score + col("gain")
    scored_df = _with_log_prob_gain(
        encoded_df.drop("unlisted"),
        network,
        np.log(lexicon.symbol_counts() / lexicon.smoothed_tokens),
    )
    return scored_df.join(
        _aggregate_unlisted_words(encoded_df, counts_df), "row", "left"
    ).select(
        "doc_id",
        "held_out",
        n_tokens,
        (col("n_listed") + coalesce("n_unlisted_known", lit(0)) + is_end_known).alias(
            "n_known"
        ),
        lit(lexicon.tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / n_tokens).alias("perplexity"),
    )


def _count_words(docs: pa.RecordBatch) -> dict:
    words = Words.of(docs["text"], lower=True)
    return {"word": words.vocabulary, "n": np.bincount(words.ids)}


def _build_lexicon(
    counts_df: DataFrame, n_documents: int, listed_words: int, network_words: int
) -> Lexicon:
    word_tokens, distinct_words = counts_df.agg(
        coalesce(F.sum("n"), lit(0)), count("*")
    ).first()
    short_words_df = counts_df.where(octet_length("word") <= _MAX_LEXICON_WORD_BYTES)
    # Use a count histogram to find the lowest frequency cutoff that fits the lexicon without sorting the vocabulary.
    histogram = (
        short_words_df.groupBy("n")
        .count()
        .orderBy(desc("n"))
        .limit(listed_words)
        .toArrow()
    )
    included_counts = histogram["n"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) <= listed_words
    ]
    top_words = short_words_df.where(
        col("n") >= int(included_counts.min(initial=word_tokens + 1))
    ).toArrow()
    top_words = top_words.sort_by([("n", "descending"), ("word", "ascending")])
    words = top_words["word"].combine_chunks()
    return Lexicon(
        words,
        top_words["n"].to_numpy(),
        network_words,
        n_documents,
        word_tokens,
        distinct_words,
    )


def _train_and_average(network: Network, docs: DataFrame, n_symbols: int) -> Network:
    """Train one replica per partition and average them, weighted by the number of symbols each processed.

    The target partition count is a multiple of the core count so that tasks run in full waves.
    """
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    coalesced_df = docs.coalesce(
        n_cores * (n_symbols // (n_cores * _SYMBOLS_PER_REPLICA) + 1)
    )
    replicas_df = map_batches(
        coalesced_df,
        partial(_train_replica, start=network),
        "block int, read long, values binary",
    )
    blocks = (
        replicas_df.groupBy("block")
        .applyInArrow(_average_block, "block int, values binary")
        .toArrow()
        .sort_by("block")
    )
    if not blocks.num_rows:
        return network
    weights, squares = np.split(
        from_binary(blocks["values"].combine_chunks(), np.float32)[0], 2
    )
    return replace(network, weights=weights, squares=squares)


def _train_replica(batches: Batches, start: Network) -> Batches:
    network = replace(start, weights=start.weights.copy(), squares=start.squares.copy())
    n_symbols = 0
    for batch in batches:
        symbols, _ = from_binary(batch["symbols"], _SYMBOL_TYPE)
        network.train(symbols)
        n_symbols += len(symbols)
    if n_symbols:
        values = np.concatenate([network.weights, network.squares])
        block_offsets = np.linspace(0, len(values), _AVERAGED_BLOCKS + 1).astype(
            np.int64
        )
        block_ids = np.arange(_AVERAGED_BLOCKS, dtype=np.int32)
        yield pa.record_batch(
            {
                "block": block_ids,
                "read": np.full(len(block_ids), n_symbols),
                "values": to_binary(values, block_offsets),
            }
        )


def _average_block(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    weighted_sum, n_symbols = 0.0, 0
    for batch in batches:
        values = from_binary(batch["values"], np.float32)[0].reshape(batch.num_rows, -1)
        weighted_sum = weighted_sum + batch["read"].to_numpy() @ values
        n_symbols = n_symbols + pc.sum(batch["read"]).as_py()
    yield pa.record_batch(
        {
            "block": pa.array(key),
            "values": [(weighted_sum / n_symbols).astype(np.float32).tobytes()],
        }
    )


def _with_log_prob_gain(
    encoded_df: DataFrame, network: Network, unigram_log_probs: np.ndarray
) -> DataFrame:
    """Replace ``symbols`` with ``gain``, the network's log10 probability minus the unigram baseline's.

    A rare word has the same share of the rare-word symbol in both models, so this is also the word-level gain.
    """

    @arrow_udf("double")
    def compute_gain(packed_symbols: pa.Array) -> pa.Array:
        symbols, offsets = from_binary(packed_symbols, _SYMBOL_TYPE)
        log_ratios = network.log_likelihoods(symbols, offsets) - segment_sums(
            unigram_log_probs[symbols], offsets
        )
        return pa.array(log_ratios / math.log(10))

    return encoded_df.withColumn("gain", compute_gain("symbols")).drop("symbols")


def _aggregate_unlisted_words(encoded_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Aggregate out-of-lexicon words per ``row``: count those seen in training and sum the log counts of all."""
    word_rows_df = map_each_batch(
        encoded_df.select("row", "unlisted"),
        _group_rows_by_word,
        "word string, rows array<long>",
    )
    joined_df = word_rows_df.join(counts_df, "word", "left").select(
        explode("rows").alias("row"), "n"
    )
    log_count = log10(coalesce("n", lit(0)) + SMOOTHING)
    return joined_df.groupBy("row").agg(
        count("n").alias("n_unlisted_known"), F.sum(log_count).alias("unlisted_log")
    )


def _group_rows_by_word(docs: pa.RecordBatch) -> dict:
    """Group a batch's row ids by word, so words that are frequent outside the training set do not skew the join."""
    words = docs["unlisted"].flatten().dictionary_encode()
    word_ids = words.indices.to_numpy()
    row_ids = docs["row"].to_numpy()[
        segment_ids(docs["unlisted"].value_lengths().to_numpy())
    ]
    return {
        "word": words.dictionary,
        "rows": to_lists(
            row_ids[np.argsort(word_ids)], lengths_to_offsets(np.bincount(word_ids))
        ),
    }
