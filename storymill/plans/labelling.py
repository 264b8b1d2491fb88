"""Sentiment batch jobs: periodically train a model and use it to label each day's new stories."""

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from storymill.models import sentiment
from storymill.models.tokens import TokenClassifier
from storymill.sources.scratch import materialize_to_parquet
from storymill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def train_sentiment(
    stories: DataFrame, title_labels: DataFrame
) -> tuple[TokenClassifier, float | None]:
    """Train on rater labels and return the model and its held-out accuracy (None if no labels are held out)."""
    examples = materialize_to_parquet(
        sentiment.build_labelled_examples(stories, title_labels)
    )
    model = sentiment.fit_sentiment(examples)
    accuracy = sentiment.held_out_accuracy(model, examples)
    log.info("accuracy on the held-out labels: %s", accuracy)
    return model, accuracy


def label_stories(
    warehouse: Warehouse, model: TokenClassifier, run_dates: Sequence[dt.date]
) -> None:
    """Predict and store sentiment for the stories loaded on the run dates, overwriting their existing labels."""
    loaded_stories = warehouse.stories.loaded_on(run_dates).withColumnRenamed(
        "loaded_on", "run_date"
    )
    warehouse.sentiments.replace(
        sentiment.predict_sentiment(model, loaded_stories, keep=["run_date"]), run_dates
    )
