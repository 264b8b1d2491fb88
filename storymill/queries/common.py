"""Shared query helpers: default dates and temporary copies of the input tables."""

import datetime as dt

from pyspark.sql import SparkSession

from storymill.sources.inputs import read_input
from storymill.sources.warehouse import Warehouse

# Default reference date for queries. The CLI always passes an explicit date.
TODAY = dt.date(2024, 2, 29)
YESTERDAY = TODAY - dt.timedelta(days=1)


def create_temp_warehouse(
    spark: SparkSession, data_dir: str, *tables: str
) -> Warehouse:
    """Create a temporary warehouse with copies of the named tables (``stories`` and/or ``daily_stats``)."""
    warehouse = Warehouse.temporary(spark)
    if "stories" in tables:
        warehouse.stories.append_history(read_input(spark, data_dir, "stories"))
        warehouse.stories.create()
    if "daily_stats" in tables:
        warehouse.daily_stats.upsert(read_input(spark, data_dir, "daily_stats"))
    return warehouse
