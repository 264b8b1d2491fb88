"""Predict the probability that a story becomes a hit from features available at posting time."""

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, concat_ws, floor, hour, lit

from storymill.functions.text import tokenize_title
from storymill.functions.timestamps import is_weekend, timestamp
from storymill.models.tokens import TokenClassifier
from storymill.settings import HIT_SCORE


def fit_hit_classifier(stories: DataFrame, cutoff: dt.date) -> TokenClassifier:
    """Train a hit classifier on the scored stories posted before ``cutoff``."""
    train_df = _build_examples(stories.where(col("posted_at") < timestamp(cutoff)))
    labelled_df = train_df.withColumns(
        {"label": col("is_hit").cast("int"), "weight": lit(1)}
    )
    return TokenClassifier.fit(labelled_df, classes=2, penalty=5.0)


def predict_hits(
    model: TokenClassifier, stories: DataFrame, cutoff: dt.date
) -> DataFrame:
    """Return the actual label and predicted hit probability for scored stories posted on or after ``cutoff``."""
    test_df = _build_examples(stories.where(col("posted_at") >= timestamp(cutoff)))
    return model.predict(test_df).select(
        "id", "is_hit", col("probabilities")[1].alias("hit_probability")
    )


def area_under_roc(predictions: DataFrame) -> float:
    """Compute the ROC AUC of the hit predictions: 0.5 is random and 1 is perfect."""
    labelled_df = predictions.select(
        col("is_hit").cast("double").alias("label"), "hit_probability"
    )
    return BinaryClassificationEvaluator(rawPredictionCol="hit_probability").evaluate(
        labelled_df
    )


def _build_examples(stories: DataFrame) -> DataFrame:
    """Build labelled examples from scored stories: title words plus one token per categorical feature, even if null."""
    posted_at = col("posted_at")
    features = {
        "by": col("by"),
        "domain": col("domain"),
        "type": col("story_type"),
        "hour": hour(posted_at),
        "quarter_of_day": floor(hour(posted_at) / 6),
        "weekend": is_weekend(posted_at),
    }
    feature_tokens = array(
        *(
            concat_ws("=", lit(f":{name}"), value.cast("string"))
            for name, value in features.items()
        )
    )
    title_tokens = tokenize_title(col("title"))
    return stories.where(col("score").isNotNull()).select(
        "id",
        (col("score") >= HIT_SCORE).alias("is_hit"),
        concat(feature_tokens, title_tokens).alias("tokens"),
    )
