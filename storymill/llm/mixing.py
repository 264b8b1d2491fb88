"""Mix sources according to target weights, using blocks with a fixed word count.

1. The budget is allocated by weight, with each source capped at ``max_epochs`` epochs.
2. Blocks are apportioned to sources with the Sainte-Laguë highest-quotient method. Each shard takes the next range
   of blocks, so it gets an integer quota per source and rounding errors do not accumulate across shards.
3. Each source's documents are arranged on a ring in seeded hash order, and the ring is split into blocks. Quotas
   are filled with consecutive blocks from a seeded starting block. Using adjacent blocks keeps documents intact,
   and no word is repeated until the whole source has been sampled.
"""

import math
import random
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrow_udf,
    broadcast,
    col,
    explode,
    lit,
    regexp_extract_all,
    rtrim,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from storymill.llm.apportionment import allocate_capped_budget, apportion_sainte_lague
from storymill.llm.arrays import lengths_to_offsets, concat_ranges, to_lists
from storymill.llm.frames import (
    sum_by_source,
    get_unused_column_names,
    materialize_to_storage,
)
from storymill.llm.words import SPACE_PATTERN, WORD_PATTERN, extract_words
from storymill.session import create_report_df, get_shuffle_partitions

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

MIX_COLUMNS = ("size", "source_size", "target", "taken", "draws")

# Blocks are sized so the smallest target spans at least this many, keeping each source within 1% of its target.
_MIN_BLOCKS_PER_SOURCE = 256
_ARCS_PER_PARTITION = 8
_DRAWS_TYPE = "array<struct<shard: int, first_word: long, n_words: long>>"


def repeating_weights(*pattern: float) -> Weights:
    """Return weights that cycle through ``pattern`` over the sources, in code point order with null last."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


@dataclass(frozen=True)
class MixConfig:
    """Source mixing settings. ``budget`` is the output size as a multiple of the total input word count."""

    weights: Weights
    budget: float = 1.0
    max_epochs: int = 3
    shards: int = 8
    max_block_words: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.budget < 0
            or min(self.max_epochs, self.shards, self.max_block_words) < 1
        ):
            raise ValueError(
                "max_epochs, shards and max_block_words must be positive, and the budget not negative"
            )


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan with each source's size, target, per-shard block quotas and starting offset on its ring."""

    sizes: np.ndarray
    targets: list[float]
    block_words: int
    quotas: np.ndarray
    first_words: np.ndarray
    max_epochs: int

    @classmethod
    def of(cls, sizes: Mapping[Source, int], config: MixConfig) -> "MixPlan":
        weight_by_source = (
            config.weights(list(sizes)) if callable(config.weights) else config.weights
        )
        weights = [weight_by_source.get(source, 0) for source in sizes]
        if not all(0 <= weight < math.inf for weight in weights):
            raise ValueError("weights must be finite and not negative")
        word_caps = [config.max_epochs * size for size in sizes.values()]
        targets = allocate_capped_budget(
            config.budget * sum(sizes.values()), weights, word_caps
        )

        min_target = min(filter(None, targets), default=0)
        block_words = max(
            1, min(config.max_block_words, min_target // _MIN_BLOCKS_PER_SOURCE)
        )
        block_caps = [cap // block_words for cap in word_caps]
        n_blocks = sum(
            apportion_sainte_lague(
                targets, round(sum(targets) / block_words), block_caps
            )
        )
        cumulative_quotas = [
            apportion_sainte_lague(
                targets, n_blocks * shard // config.shards, block_caps
            )
            for shard in range(config.shards + 1)
        ]
        first_blocks = [
            random.Random(f"{config.seed} {source!r}").randrange(
                max(size // block_words, 1)
            )
            for source, size in sizes.items()
        ]
        return cls(
            sizes=np.array(list(sizes.values()), np.int64),
            targets=[float(target) for target in targets],
            block_words=block_words,
            quotas=np.diff(np.array(cumulative_quotas, np.int64), axis=0).T,
            first_words=np.array(first_blocks, np.int64) * block_words,
            max_epochs=config.max_epochs,
        )

    def draws(
        self, source_idx: np.ndarray, position: np.ndarray, size: np.ndarray
    ) -> pa.ListArray:
        """Return the word spans sampled from each document, given its position on its source's ring."""
        # Boundaries of each (source, shard) quota when the selected words are concatenated by source, then shard.
        n_shards = self.quotas.shape[1]
        quota_offsets = lengths_to_offsets(self.quotas.ravel() * self.block_words)
        source_start = quota_offsets[source_idx * n_shards, None]
        source_stop = quota_offsets[(source_idx + 1) * n_shards, None]

        # A document occurs once per epoch. Epoch -1 covers the rest of the document in which the first block starts.
        ring_size = np.maximum(self.sizes[source_idx], 1)
        relative_position = (position - self.first_words[source_idx]) % ring_size
        doc_starts = (
            source_start
            + relative_position[:, None]
            + np.arange(-1, self.max_epochs) * ring_size[:, None]
        )
        starts = np.maximum(doc_starts, source_start)
        stops = np.minimum(doc_starts + size[:, None], source_stop)
        doc_idx, epoch_idx = np.nonzero(starts < stops)

        first_quota = (
            np.searchsorted(quota_offsets, starts[doc_idx, epoch_idx], "right") - 1
        )
        n_quotas = (
            np.searchsorted(quota_offsets, stops[doc_idx, epoch_idx], "left")
            - first_quota
        )
        quota_idx = concat_ranges(first_quota, n_quotas)
        doc_idx = np.repeat(doc_idx, n_quotas)
        epoch_idx = np.repeat(epoch_idx, n_quotas)
        starts = np.maximum(starts[doc_idx, epoch_idx], quota_offsets[quota_idx])
        stops = np.minimum(stops[doc_idx, epoch_idx], quota_offsets[quota_idx + 1])
        columns = [
            (quota_idx % n_shards).astype(np.int32),
            starts - doc_starts[doc_idx, epoch_idx],
            stops - starts,
        ]
        spans = pa.StructArray.from_arrays(
            columns, ["shard", "first_word", "n_words"]
        ).filter(starts < stops)
        return to_lists(
            spans,
            lengths_to_offsets(
                np.bincount(doc_idx[starts < stops], minlength=len(size))
            ),
        )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute which word spans to sample from each document.

    Adds ``size`` (word count), the source's ``source_size`` and ``target``, ``taken`` (sampled words, including
    repeats) and ``draws``, the sampled ``(shard, first_word, n_words)`` spans. Existing columns with these names are
    overwritten. The result is deterministic for the same rows and seed, regardless of partitioning.

    Each row is a document, even with a null or duplicate ``doc_id``. Null or blank texts have size 0 and are never
    sampled. Null is treated as a separate source. Sources without a weight are not sampled. Empty input produces
    empty output.
    """
    spark = docs.sparkSession
    hash_col, arc_col, arc_start_col, source_name_col, source_idx_col = (
        get_unused_column_names(docs, "rank", "arc", "arc_start", "name", "source_no")
    )
    hashed = docs.withColumns(
        {
            "size": F.size(extract_words(col("text"))).cast("long"),
            hash_col: xxhash64(lit(config.seed), "doc_id", "text"),
        }
    )

    # Split each ring into arcs (hash-prefix buckets) so no task computes the running total of an entire source.
    arc_bits = (get_shuffle_partitions(spark) * _ARCS_PER_PARTITION).bit_length()
    hashed = hashed.withColumn(arc_col, shiftright(hash_col, 64 - arc_bits))
    arc_sizes = materialize_to_storage(
        hashed.groupBy(col("source").cast("string").alias("source"), arc_col).agg(
            F.sum("size").alias("words")
        )
    )
    sizes = sum_by_source(arc_sizes, "words")
    plan = MixPlan.of(sizes, config)

    schema = StructType.fromDDL(
        f"{source_name_col} string, {source_idx_col} long, source_size long, target double"
    )
    source_lookup = create_report_df(
        spark, zip(sizes, range(len(sizes)), sizes.values(), plan.targets), schema
    )

    def join_source_lookup(df: DataFrame) -> DataFrame:
        same_source = col("source").cast("string").eqNullSafe(col(source_name_col))
        return (
            df.drop("source_size", "target")
            .join(broadcast(source_lookup), same_source)
            .drop(source_name_col)
        )

    words_before_arc = F.sum("words").over(
        Window.partitionBy(source_idx_col).orderBy(arc_col)
    ) - col("words")
    arc_starts = join_source_lookup(arc_sizes).select(
        source_idx_col, arc_col, words_before_arc.alias(arc_start_col)
    )
    running_window = (
        Window.partitionBy(source_idx_col, arc_col)
        .orderBy(hash_col, "doc_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    position = col(arc_start_col) + F.sum("size").over(running_window) - col("size")

    @arrow_udf(_DRAWS_TYPE)
    def compute_draws(
        source_idx: pa.Array, start: pa.Array, size: pa.Array
    ) -> pa.Array:
        return plan.draws(source_idx.to_numpy(), start.to_numpy(), size.to_numpy())

    # Mark the UDF nondeterministic so it is not inlined into a downstream filter, which needs a second Python worker.
    with_offsets = join_source_lookup(hashed).join(
        arc_starts, [source_idx_col, arc_col]
    )
    with_draws = with_offsets.withColumn(
        "draws", compute_draws.asNondeterministic()(source_idx_col, position, "size")
    )
    sampled_words = aggregate(
        "draws", lit(0).cast("long"), lambda acc, draw: acc + draw.n_words
    )
    return with_draws.withColumn("taken", sampled_words).drop(
        hash_col, arc_col, arc_start_col, source_idx_col
    )


def build_mixed_documents(mix_df: DataFrame) -> DataFrame:
    """Explode the output of ``mix_sources`` into one row per span, with the document's columns and ``shard``.

    Fully sampled documents keep their original text. At a quota boundary, the text is split between words.
    """
    (draw_col,) = get_unused_column_names(mix_df, "draw")
    shard, first_word, n_words = (
        col(draw_col)[field] for field in ("shard", "first_word", "n_words")
    )
    words_with_spaces = regexp_extract_all(
        "text", lit(f"{WORD_PATTERN}{SPACE_PATTERN}*"), 0
    )
    span_text = array_join(
        F.slice(words_with_spaces, (first_word + 1).cast("int"), n_words.cast("int")),
        "",
    )
    text = when(n_words == col("size"), col("text")).otherwise(
        rtrim(span_text, lit(" \t\n\v\f\r"))
    )
    return (
        mix_df.withColumn(draw_col, explode("draws"))
        .withColumns({"text": text, "shard": shard})
        .drop(draw_col, *MIX_COLUMNS)
    )
