"""Aggregate expressions that keep null handling and rounding consistent across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct, try_divide, when

# Placeholder for days with no top domain or author.
NOT_AVAILABLE = "N/A"


def rounded_mean(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded to two decimal places (half away from zero), or null if the count is 0.

    Uses decimal division because, as a double, 201/200 is just below 1.005 and would round to 1.0.
    """
    return F.round(try_divide(total.cast("decimal(20,0)"), count), 2).cast("double")


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce_zero(F.sum(value))


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def coalesce_not_available(value: Column) -> Column:
    """Replace null with ``N/A``."""
    return coalesce(value, lit(NOT_AVAILABLE))


def most_frequent(value: Column, count: Column) -> Column:
    """Return the non-null value with the highest pre-aggregated count, breaking ties by the smallest value.

    Unlike ``mode``, this buffers one candidate per group rather than all of the group's values.
    """
    return F.min(
        when(value.isNotNull(), struct((-count).alias("rank"), value.alias("value")))
    )["value"]
