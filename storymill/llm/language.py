"""Language identification with one Kneser-Ney character model per language.

A text gets the language whose model needs the fewest bits per character. Documents that are held back from
training calibrate when to trust that answer. They show how many bits a language's model needs for its own texts,
and how many for the same texts read backwards, which stand for an unknown language with the same letters. Between
the two lies the level at which "some unknown language" becomes the better guess. They also fix the temperature
that turns differences in bits into probabilities.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    create_map,
    lit,
    octet_length,
    reverse,
    row_number,
    xxhash64,
)

from storymill.llm.arrays import from_binary, to_binary, to_lists
from storymill.llm.frames import (
    Batches,
    limit_arrow_batch_size,
    map_batches,
    map_each_batch,
    get_unused_column_names,
    materialize_to_storage,
)
from storymill.llm.kneser_ney import CharacterModel, iter_ngram_chunks
from storymill.sources.scratch import delete_materialized

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
# The models go to every executor. With the shorter n-grams and contexts this many take under 500 MB.
MAX_NGRAMS = 5_000_000

_CALIBRATION_INTERVAL = 5
_MAX_CALIBRATION_DOCS = 10_000
# The foreign level lies this far along the way from a language's own texts to those of an unknown one.
_FOREIGN_SHARE = 1 / 3
_TEMPERATURES = np.geomspace(1, 64, 25)


@dataclass(frozen=True)
class LanguageModels:
    """The languages' models, each with the bits per character above which a text is taken for foreign."""

    languages: list[str]
    models: list[CharacterModel]
    order: int
    foreign_bits: np.ndarray
    temperature: float = 1.0

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character, by text and language; and the characters scored, 0 for a text without a letter."""
        bits = np.zeros((len(texts), len(self.models)))
        lengths = np.zeros(len(texts), np.int64)
        has_letter = np.zeros(len(texts), bool)
        for owners, grams in iter_ngram_chunks(texts, self.order):
            has_letter[owners[grams.has_letter]] = True
            np.add.at(lengths, owners, np.diff(grams.offsets))
            np.add.at(
                bits,
                owners,
                np.column_stack([model.total_bits(grams) for model in self.models]),
            )
        return bits / np.maximum(lengths, 1)[:, None], lengths * has_letter

    def log_probabilities(self, bits: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """By text and language. What is missing from a row's total is the chance of an unknown language."""
        rivals = np.column_stack([bits, self.foreign_bits[bits.argmin(axis=1)]])
        # The characters of a text are not independent, so the evidence grows only with the root of their number.
        evidence = -rivals * np.sqrt(np.maximum(lengths, 1))[:, None] / self.temperature
        return evidence[:, :-1] - np.logaddexp.reduce(evidence, axis=1, keepdims=True)

    def calibrated(
        self,
        labels: np.ndarray,
        bits: np.ndarray,
        backward_bits: np.ndarray,
        lengths: np.ndarray,
    ) -> "LanguageModels":
        """Set the foreign levels and the temperature from texts of known language that the models have not seen."""
        foreign_bits = self.foreign_bits.copy()
        for language in np.unique(labels):
            own, unknown = (
                np.median(found[labels == language, language])
                for found in (bits, backward_bits)
            )
            if unknown > own:
                foreign_bits[language] = own + _FOREIGN_SHARE * (unknown - own)

        def log_loss(models: LanguageModels) -> float:
            return -models.log_probabilities(bits, lengths)[
                np.arange(len(labels)), labels
            ].sum()

        return min(
            (
                replace(self, foreign_bits=foreign_bits, temperature=t)
                for t in _TEMPERATURES
            ),
            key=log_loss,
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Each text's ``lang_pred``, its probability ``score`` and its ``bits_per_char``."""
        best = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        fewest = np.zeros(len(texts))
        if self.languages:
            bits, lengths = self.cross_entropies(texts)
            best = np.where(lengths > 0, bits.argmin(axis=1), best)
            fewest = bits.min(axis=1)
            score = np.where(
                lengths > 0,
                np.exp(self.log_probabilities(bits, lengths).max(axis=1)),
                0,
            )
        names = pa.array([*self.languages, UNDETERMINED]).take(best)
        columns = [
            names,
            pa.array(score),
            pa.array(fewest, mask=best == len(self.languages)),
        ]
        return pa.StructArray.from_arrays(
            columns, ["lang_pred", "score", "bits_per_char"]
        )


def train_language_models(
    labelled: DataFrame, order: int = 4, sample_bytes: int = 8 << 20
) -> LanguageModels:
    """Learn from the ``text`` and ``lang`` of labelled rows; those where either is null or the text empty are ignored.

    Each language learns from whole texts, taken in the order of their hashes until they reach ``sample_bytes``.
    A repeated text counts once, and every fifth is held back for calibration. A language with under five texts
    is learned but never taken for foreign. Without labelled rows there are no languages.
    """
    if order < 2:
        raise ValueError("order must be 2 or more")
    sample = materialize_to_storage(_sample_per_language(labelled, sample_bytes))
    is_held_back = col("place") % _CALIBRATION_INTERVAL == 0
    count = partial(_count_ngrams, order=order)
    counted = map_batches(
        sample.where(~is_held_back), count, "lang string, gram binary, n long"
    )
    counts = materialize_to_storage(
        counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    if counts.count() > MAX_NGRAMS:
        raise ValueError(
            f"the models would hold over {MAX_NGRAMS} n-grams; lower the order or sample_bytes"
        )
    models = _estimate_models(counts.toArrow(), order)
    if models.languages:
        within_share = col(
            "place"
        ) <= _CALIBRATION_INTERVAL * _MAX_CALIBRATION_DOCS // len(models.languages)
        models = _calibrate_models(
            models,
            sample.where(
                is_held_back & within_share & col("lang").isin(models.languages)
            ),
        )
    delete_materialized(sample, counts)
    return models


def identify_languages(
    docs: DataFrame, models: LanguageModels, min_score: float = 0.5
) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, ``bits_per_char`` and ``rejected``, from the whole ``text`` alone.

    ``lang_pred`` is the best of the learned languages, the first by name in a tie. A text is ``rejected`` if its
    score is under ``min_score``: it fits several languages, or none. A text that is null or has no letter is
    ``und`` with score 0, as is every text if no language was learned. Each row is judged alone, so null ids,
    repeated rows and empty tables need no rule. Columns of the added names are replaced.
    """
    limit_arrow_batch_size(docs.sparkSession)

    @arrow_udf("lang_pred string, score double, bits_per_char double")
    def predict(texts: pa.Array) -> pa.Array:
        return models.predict(texts)

    # Marked as it is, the function is not copied into a later filter, which would score every text twice.
    (found,) = get_unused_column_names(docs, "found")
    predicted = docs.withColumn(
        found, predict.asNondeterministic()(col("text").cast("string"))
    )
    columns = {
        name: col(found)[name] for name in ("lang_pred", "score", "bits_per_char")
    }
    return predicted.withColumns(
        columns | {"rejected": columns["score"] < min_score}
    ).drop(found)


def _sample_per_language(labelled: DataFrame, sample_bytes: int) -> DataFrame:
    """``lang``, ``text`` and ``place`` (from 1) of each language's sample."""
    rows = labelled.select(col("lang").cast("string"), col("text").cast("string"))
    rows = rows.where(col("lang").isNotNull() & (col("text") != ""))
    size = octet_length("text")
    lot = xxhash64("text") / 2.0**64 + 0.5
    totals = rows.groupBy("lang").agg(F.sum(size), F.min(lot)).take(MAX_LANGUAGES + 1)
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"the labels name over {MAX_LANGUAGES} languages")

    # About twice the sample is drawn first, so the exact cut sorts only that much of a language.
    rates = [
        lit(value)
        for lang, total, lowest in totals
        for value in (lang, max(2 * sample_bytes / total, lowest))
    ]
    drawn = (
        rows.where(lot <= create_map(*rates)[col("lang")]).distinct()
        if totals
        else rows
    )
    by_lot = Window.partitionBy("lang").orderBy(lot, "text")
    placed = drawn.withColumns(
        {"place": row_number().over(by_lot), "before": F.sum(size).over(by_lot) - size}
    )
    return placed.where(col("before") < sample_bytes).drop("before")


def _count_ngrams(batches: Batches, order: int) -> Batches:
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            for _, grams in iter_ngram_chunks(
                batch["text"].filter(pc.equal(batch["lang"], lang)), order
            ):
                count = len(grams.distinct)
                packed = to_binary(grams.distinct.ravel(), np.arange(count + 1) * order)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, count),
                        "gram": packed,
                        "n": np.bincount(grams.ids),
                    }
                )


def _estimate_models(counts: pa.Table, order: int) -> LanguageModels:
    languages = sorted(pc.unique(counts["lang"]).to_pylist())
    models = []
    for language in languages:
        own = counts.filter(pc.field("lang") == language)
        grams, _ = from_binary(own["gram"].combine_chunks(), np.uint32)
        models.append(
            CharacterModel.estimate(grams.reshape(-1, order), own["n"].to_numpy())
        )
    return LanguageModels(languages, models, order, np.full(len(languages), np.inf))


def _calibrate_models(models: LanguageModels, held_back: DataFrame) -> LanguageModels:
    def measure(batch: pa.RecordBatch) -> dict:
        (bits, lengths), (backward_bits, _) = (
            models.cross_entropies(batch[name]) for name in ("text", "backward")
        )
        both = np.hstack([bits, backward_bits])
        return {
            "label": pc.index_in(batch["lang"], pa.array(models.languages)),
            "bits": to_lists(both.ravel(), np.arange(len(both) + 1) * both.shape[1]),
            "length": lengths,
        }

    texts = held_back.withColumn("backward", reverse("text"))
    measured = map_each_batch(
        texts, measure, "label int, bits array<double>, length long"
    )
    table = measured.where(col("length") > 0).toArrow()
    both = (
        pc.list_flatten(table["bits"]).to_numpy().reshape(-1, 2 * len(models.languages))
    )
    return models.calibrated(
        table["label"].to_numpy(), *np.hsplit(both, 2), table["length"].to_numpy()
    )
