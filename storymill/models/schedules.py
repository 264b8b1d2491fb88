"""Cluster authors by the times of day at which they post."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    floor,
    lit,
)

from storymill.sources.scratch import materialize_to_parquet

_HOURS_PER_BUCKET = 4
_SHARE_COLUMNS = [f"share_{hour:02}" for hour in range(0, 24, _HOURS_PER_BUCKET)]


def build_posting_profiles(stories: DataFrame, min_stories: int = 5) -> DataFrame:
    """Return the count and share per four-hour bucket of timestamped stories, for authors meeting ``min_stories``."""
    bucket = floor(F.hour("posted_at") / _HOURS_PER_BUCKET)
    shares = (
        (count_if(bucket == index) / count("*")).alias(name)
        for index, name in enumerate(_SHARE_COLUMNS)
    )
    return (
        stories.dropna(subset=["by", "posted_at"])
        .groupBy(col("by").alias("author"))
        .agg(count("*").alias("story_count"), *shares)
        .where(col("story_count") >= min_stories)
    )


def segment_authors(
    stories: DataFrame, num_segments: int = 3, seed: int = 0
) -> DataFrame:
    """Return each profiled author's k-means segment and squared distance from its centroid."""
    profiles = materialize_to_parquet(build_posting_profiles(stories))
    # Spark's k-means requires at least two distinct points.
    if profiles.select(_SHARE_COLUMNS).distinct().count() < 2:
        assignments = profiles.withColumn("segment", lit(0))
    else:
        features_df = profiles.withColumn(
            "features", array_to_vector(array(*_SHARE_COLUMNS))
        )
        assignments = (
            KMeans(k=num_segments, seed=seed, predictionCol="segment")
            .fit(features_df)
            .transform(features_df)
        )

    # Recompute the centroids, because the fitted ones lag one iteration behind the final assignment.
    centroids = assignments.groupBy("segment").agg(
        array(*map(avg, _SHARE_COLUMNS)).alias("mean")
    )
    squared_distance = sum(
        (col(name) - col("mean")[index]) ** 2
        for index, name in enumerate(_SHARE_COLUMNS)
    )
    return assignments.join(broadcast(centroids), "segment").select(
        "author", "story_count", "segment", squared_distance.alias("distance")
    )
