"""Title sentiment classification, trained on rater labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    count,
    get,
    lit,
    pmod,
    when,
)

from storymill.functions.text import tokenize_title
from storymill.models.tokens import TokenClassifier
from storymill.operators.curation import filter_titled_items

SENTIMENTS = ["negative", "neutral", "positive"]
_FOLDS = 5


def is_held_out() -> Column:
    """Return whether a story is in the held-out test set (one in five ids)."""
    return pmod("id", _FOLDS) == 0


def build_labelled_examples(stories: DataFrame, title_labels: DataFrame) -> DataFrame:
    """Build examples from stories that have a title and a valid sentiment label.

    A story's identical labels are aggregated into one example with a ``weight``, which avoids join skew.
    """
    label_counts = (
        title_labels.where(col("sentiment").isin(SENTIMENTS))
        .groupBy(col("story_id").alias("id"), "sentiment")
        .agg(count("*").alias("weight"))
    )
    label = array_position(lit(SENTIMENTS), col("sentiment")) - 1
    return (
        filter_titled_items(stories)
        .join(label_counts, "id")
        .select("id", _tokens(), label.alias("label"), "weight")
    )


def fit_sentiment(examples: DataFrame) -> TokenClassifier:
    """Train the sentiment classifier on the examples that are not held out."""
    return TokenClassifier.fit(
        examples.where(~is_held_out()), len(SENTIMENTS), penalty=3.0
    )


def held_out_accuracy(model: TokenClassifier, examples: DataFrame) -> float | None:
    """Return the weighted accuracy on the held-out examples, or None if there are none."""
    predictions = model.predict(examples.where(is_held_out()))
    correct_weight = when(
        _predicted_class_index() == col("label"), col("weight")
    ).otherwise(0)
    return predictions.agg(F.sum(correct_weight) / F.sum("weight")).first()[0]


def predict_sentiment(
    model: TokenClassifier, stories: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Predict each titled story's sentiment, with its probability as ``confidence``. ``keep`` columns come first."""
    return model.predict(
        filter_titled_items(stories).select(*keep, "id", _tokens())
    ).select(
        *keep,
        "id",
        is_held_out().alias("held_out"),
        get(lit(SENTIMENTS), _predicted_class_index()).alias("sentiment"),
        array_max("probabilities").alias("confidence"),
    )


def _tokens() -> Column:
    return tokenize_title(col("title")).alias("tokens")


def _predicted_class_index() -> Column:
    return (array_position("probabilities", array_max("probabilities")) - 1).cast("int")
