"""Test model accuracy on held-out data and check that this data does not leak into training."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.linalg import DenseMatrix, SparseMatrix

from storymill.models.tokens import TokenClassifier
from storymill.queries import models
from tests.awkward import generate_edge_case_tables
from tests.comparing import assert_same_rows
from tests.rows import DAY1, at, story, values, write_tables

CUTOFF = dt.datetime(2024, 2, 1)
FORECAST_START = dt.datetime(2024, 2, 22)


def read(data_dir, name):
    return pd.read_parquet(data_dir / f"{name}.parquet")


def test_sentiment_is_accurate_on_held_out_labels(spark, data_root):
    data_dir = data_root / "sf0.01"
    predictions = models.title_sentiment(spark, str(data_dir)).toPandas()
    labels = read(data_dir, "title_labels").query(
        "sentiment in ('negative', 'neutral', 'positive')"
    )
    holdout = predictions[predictions.held_out].merge(
        labels, left_on="id", right_on="story_id"
    )

    assert sorted(predictions.id) == sorted(
        read(data_dir, "stories").dropna(subset="title").id
    )
    assert (
        predictions.held_out == (predictions.id % 5 == 0)
    ).all() and predictions.confidence.between(1 / 3, 1).all()
    assert (holdout.sentiment_x == holdout.sentiment_y).mean() >= 0.8


def test_hit_predictions_meet_auc_threshold_after_cutoff(spark, data_root):
    data_dir = data_root / "sf0.01"
    predictions = models.predict_hit_stories(spark, str(data_dir)).toPandas()
    holdout = (
        read(data_dir, "stories").dropna(subset="score").query("posted_at >= @CUTOFF")
    )
    hits, non_hits = (
        predictions.hit_probability[predictions.is_hit == label].to_numpy()
        for label in (True, False)
    )

    assert dict(zip(predictions.id, predictions.is_hit)) == dict(
        zip(holdout.id, holdout.score >= 50)
    )
    assert (np.sign(hits[:, None] - non_hits).mean() + 1) / 2 >= 0.7


def test_forecast_beats_constant_baseline(spark, data_root):
    data_dir = data_root / "sf0.1"
    forecast = (
        models.forecast_hourly_volume(spark, str(data_dir))
        .toPandas()
        .set_index("hour_start")
        .sort_index()
    )
    posted_at = read(data_dir, "stories").posted_at.dropna()
    history = posted_at[posted_at < FORECAST_START]
    baseline = len(history) / (
        (FORECAST_START - history.min().normalize()) / pd.Timedelta(hours=1)
    )
    hours = pd.date_range(FORECAST_START, periods=168, freq="h")

    assert list(forecast.index) == list(hours)
    assert list(forecast.actual) == list(
        posted_at.dt.floor("h").value_counts().reindex(hours, fill_value=0)
    )
    assert (forecast.forecast - forecast.actual).abs().mean() <= 0.7 * (
        baseline - forecast.actual
    ).abs().mean()


def without_held_out_labels(tables):
    return {
        "title_labels": [
            label for label in tables["title_labels"] if label["story_id"] % 5
        ]
    }


def with_other_later_scores(tables):
    def is_held_out(row):
        return (
            row["score"] is not None and row["posted_at"] and row["posted_at"] >= CUTOFF
        )

    return {
        "stories": [
            row | {"score": 77} if is_held_out(row) else row
            for row in tables["stories"]
        ]
    }


def without_the_forecast_week(tables):
    return {
        "stories": [
            row
            for row in tables["stories"]
            if row["posted_at"] and row["posted_at"] < FORECAST_START
        ]
    }


@pytest.mark.parametrize(
    ("query", "change", "columns"),
    [
        (
            models.title_sentiment,
            without_held_out_labels,
            ["id", "sentiment", "confidence"],
        ),
        (
            models.predict_hit_stories,
            with_other_later_scores,
            ["id", "hit_probability"],
        ),
        (
            models.forecast_hourly_volume,
            without_the_forecast_week,
            ["hour_start", "forecast"],
        ),
    ],
)
def test_held_out_data_does_not_leak_into_predictions(
    spark, tmp_path, query, change, columns
):
    tables = generate_edge_case_tables()
    original = values(
        query(spark, write_tables(tmp_path / "original", **tables)), *columns
    )
    changed = values(
        query(spark, write_tables(tmp_path / "changed", **tables | change(tables))),
        *columns,
    )
    assert len({row[-1] for row in original}) > 3 and all(
        row[-1] >= 0 for row in original
    )
    assert_same_rows(original, changed)


def test_models_return_defaults_without_training_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, stories=[story(1, title=""), story(2, None, title=None)]
    )
    assert values(models.title_sentiment(spark, data_dir), "id", "confidence") == [
        (1, pytest.approx(1 / 3))
    ]
    assert values(models.predict_hit_stories(spark, data_dir)) == [(1, False, 0.5)]
    assert (
        values(models.forecast_hourly_volume(spark, data_dir), "forecast") == [0] * 168
    )
    assert values(models.author_schedule_segments(spark, data_dir)) == []
    assert values(models.title_topics(spark, data_dir), "topic", "story_count") == [
        (None, 1)
    ]


def test_segments_explain_most_of_the_variance(spark, data_root):
    data_dir = data_root / "sf0.01"
    segments = (
        models.author_schedule_segments(spark, str(data_dir))
        .toPandas()
        .set_index("author")
        .sort_index()
    )
    stories = read(data_dir, "stories").dropna(subset=["by", "posted_at"])
    counts = pd.crosstab(stories["by"], stories.posted_at.dt.hour // 4)
    counts = counts[counts.sum(axis=1) >= 5]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    squared_distances = (
        (profiles - profiles.groupby(segments.segment).transform("mean")) ** 2
    ).sum(axis=1)

    assert segments.story_count.to_dict() == counts.sum(axis=1).to_dict()
    assert set(segments.segment) == {0, 1, 2}
    assert np.allclose(segments.distance, squared_distances, atol=1e-9)
    assert (
        squared_distances.sum()
        <= 0.5 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


def test_identical_profiles_share_a_segment(spark, tmp_path):
    stories = [story(i, at(DAY1, 9), by=["", "ann", None][i % 3]) for i in range(15)]
    segments_df = models.author_schedule_segments(
        spark, write_tables(tmp_path, stories=stories)
    )
    assert values(segments_df) == [("", 5, 0, 0.0), ("ann", 5, 0, 0.0)]


def test_recovers_synthetic_topics(spark, tmp_path):
    rng = random.Random(0)
    prefix_by_score = {10: "boat", 20: "cake", 30: "moss", 40: "star"}
    stories = [
        story(-1, title="", score=None),
        story(-2, title=None),
        story(-3, title="試作", score=None),
    ]
    for i in range(4000):
        score = list(prefix_by_score)[i % 4]
        words = [
            prefix_by_score[score] + letter
            for letter in rng.sample("abcdefghijklmnopqrst", 3)
        ]
        stories.append(
            story(
                i,
                title=f"The very{rng.choice('uvwxyz')} {' '.join(words)}",
                score=score,
            )
        )

    topics = models.title_topics(
        spark, write_tables(tmp_path, stories=stories)
    ).collect()

    assert [(row.topic, row.story_count) for row in topics] == [
        (1, 1000),
        (2, 1000),
        (3, 1000),
        (4, 1000),
        (None, 2),
    ]
    for row in topics[:-1]:
        assert {word[:-1] for word in row.keywords.split(", ")} == {
            prefix_by_score[row.avg_score]
        }


@pytest.mark.parametrize(("subjects", "size"), [(4, 4000), (40, 20_000)])
def test_recovers_varying_topic_counts_from_non_latin_titles(
    spark, tmp_path, subjects, size
):
    rng = random.Random(1)
    titles = (
        " ".join(
            f"тема{n % subjects}{letter}" for letter in rng.sample("абвгдежзик", 3)
        )
        for n in range(size)
    )
    stories = [
        story(i, title=title, score=i % subjects) for i, title in enumerate(titles)
    ]
    topics_df = models.title_topics(spark, write_tables(tmp_path, stories=stories))
    assert values(topics_df, "avg_score", "story_count") == [
        (topic, size // subjects) for topic in range(subjects)
    ]


def test_discovered_topics_agree_with_rater_labels(spark, data_root):
    rated_topics = (
        models.topic_agreement(spark, str(data_root / "sf0.01"))
        .toPandas()
        .query("ratings > 20")
    )
    assert (
        len(rated_topics) == rated_topics.label.nunique() == 8
        and rated_topics.agreement.min() > 0.8
    )


def test_sentiment_uses_short_and_non_latin_tokens(spark, tmp_path):
    sentiments = {
        "no good": "negative",
        "good": "positive",
        "плохо": "negative",
        "很好": "positive",
        "🙂": "neutral",
    }
    titles = [title for title in sentiments for _ in range(30)]
    labels = [
        {"story_id": i, "sentiment": sentiments[title]}
        for i, title in enumerate(titles)
    ]
    stories = [story(i, title=f"It is {title}") for i, title in enumerate(titles)]
    predictions_df = models.title_sentiment(
        spark, write_tables(tmp_path, stories=stories, title_labels=labels)
    )
    assert values(predictions_df, "id", "sentiment") == [
        tuple(label.values()) for label in labels
    ]


def make_token_examples(spark, num_classes):
    label_expr = f"id % {num_classes}"
    tokens_expr = f"array('common', 'rare' || id, 'telling' || ({label_expr}))"
    return spark.range(12, numPartitions=1).selectExpr(
        "id", f"{tokens_expr} AS tokens", f"{label_expr} AS label", "1 AS weight"
    )


@pytest.mark.parametrize("classes", [2, 3])
def test_fitted_classifier_uses_dense_coefficients_for_fast_lookup(spark, classes):
    train_df = make_token_examples(spark, classes)
    classifier = TokenClassifier.fit(train_df, classes, penalty=1.0, features=1024)
    assert isinstance(classifier.model.stages[-1].coefficientMatrix, DenseMatrix)
    assert all(
        np.argmax(row.probabilities) == row.label
        for row in classifier.predict(train_df).collect()
    )


@pytest.mark.parametrize("classes", [2, 3])
def test_sparse_model_loads_as_dense_with_identical_predictions(
    spark, tmp_path, classes
):
    train_df = make_token_examples(spark, classes)
    hashing_tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=1024)
    pipeline_model = Pipeline(
        stages=[hashing_tf, LogisticRegression(regParam=0.1)]
    ).fit(train_df)
    pipeline_model.save(str(tmp_path / "model"))
    sparse_model = pipeline_model.stages[-1]
    expected = {
        row.id: list(sparse_model.predictProbability(row.features))
        for row in hashing_tf.transform(train_df).collect()
    }

    loaded = TokenClassifier.load(str(tmp_path / "model"))

    assert isinstance(sparse_model.coefficientMatrix, SparseMatrix)
    assert isinstance(loaded.model.stages[-1].coefficientMatrix, DenseMatrix)
    assert {
        row.id: row.probabilities for row in loaded.predict(train_df).collect()
    } == expected
