"""Estimate the effect of posting hour on story score, controlling for author and domain."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, log1p

from storymill.functions.text import null_safe_join_key
from storymill.operators.skew import SaltedRows
from storymill.sources.scratch import delete_materialized, materialize_to_parquet


def estimate_hour_effects(
    stories: DataFrame, iterations: int = 10, shrinkage: float = 5
) -> DataFrame:
    """Return the mean of ``ln(1 + score)`` per posting hour, both raw and adjusted for author and domain.

    The model is ``overall mean + author effect + domain effect + hour effect``, fitted by backfitting: each
    effect in turn is set to the mean residual after removing the other two. ``shrinkage`` is a pseudo-count of
    average stories per category that shrinks the effects of rare categories towards zero. Null is its own category.

    Author and domain effects stay distributed. Only the hour effects are collected to the driver.
    """
    score_totals = materialize_to_parquet(
        stories.where(col("hour_posted").isNotNull() & (col("score") >= 0))
        .groupBy(
            null_safe_join_key("by").alias("author"),
            null_safe_join_key("domain").alias("domain"),
            "hour_posted",
        )
        .agg(count("*").alias("n"), F.sum(log1p("score")).alias("y"))
    )
    mean_y = F.sum("y") / F.sum("n")
    overall_mean = score_totals.agg(mean_y).first()[0] or 0.0
    residuals = score_totals.withColumn(
        "excess", col("y") - col("n") * overall_mean
    ).drop("y")

    domain_effects = residuals.select("domain", lit(0.0).alias("effect")).distinct()
    hour_effects: Mapping[int, float] = {}
    checkpoints: list[DataFrame] = []
    with SaltedRows(residuals, "domain") as by_domain, SaltedRows(
        residuals, "author"
    ) as by_author:
        for _ in range(iterations):
            author_effects = _estimate_effects(
                _subtract_hour_effects(by_domain.join(domain_effects), hour_effects),
                "author",
                shrinkage,
            )
            domain_hours = materialize_to_parquet(
                _domain_effects_by_hour(
                    by_author.join(author_effects), hour_effects, shrinkage
                )
            )
            delete_materialized(*checkpoints)
            checkpoints = [domain_hours]
            domain_effects = domain_hours.where("is_first").select("domain", "effect")
            hour_effects = dict(
                _estimate_effects(domain_hours, "hour_posted", shrinkage).collect()
            )
    delete_materialized(*checkpoints)

    return (
        score_totals.groupBy("hour_posted")
        .agg(F.sum("n").alias("story_count"), mean_y.alias("raw_mean"))
        .withColumn("adjusted_mean", overall_mean + _hour_effect(hour_effects))
    )


def _estimate_effects(residuals: DataFrame, key: str, shrinkage: float) -> DataFrame:
    """Return the regularised mean residual per key after subtracting the joined ``effect``."""
    return residuals.groupBy(key).agg(
        (_residual_sum() / (F.sum("n") + shrinkage)).alias("effect")
    )


def _domain_effects_by_hour(
    residuals: DataFrame, hour_effects: Mapping[int, float], shrinkage: float
) -> DataFrame:
    """Aggregate residuals by domain and hour, net of the joined author effects, and add the updated domain effect.

    Keeping the hourly grain lets the hour effects be computed from this table without another join.
    """
    domain_window = Window.partitionBy("domain")
    domain_residual = F.sum(col("excess") - col("n") * _hour_effect(hour_effects)).over(
        domain_window
    )
    return (
        residuals.groupBy("domain", "hour_posted")
        .agg(F.sum("n").alias("n"), _residual_sum().alias("excess"))
        .withColumns(
            {
                "effect": domain_residual
                / (F.sum("n").over(domain_window) + shrinkage),
                "is_first": col("hour_posted")
                == F.min("hour_posted").over(domain_window),
            }
        )
    )


def _residual_sum() -> Column:
    return expr("sum(excess - n * effect)")


def _subtract_hour_effects(
    residuals: DataFrame, hour_effects: Mapping[int, float]
) -> DataFrame:
    return residuals.withColumn(
        "excess", col("excess") - col("n") * _hour_effect(hour_effects)
    )


def _hour_effect(hour_effects: Mapping[int, float]) -> Column:
    entries = ", ".join(f"{hour}, {effect!r}D" for hour, effect in hour_effects.items())
    return expr(f"map({entries})[hour_posted]") if hour_effects else lit(0.0)
