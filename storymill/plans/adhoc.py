"""Ad hoc SQL queries over the ``stories`` and ``daily_stats`` tables."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame

from storymill.sources.warehouse import Warehouse


def register_views(warehouse: Warehouse) -> None:
    """Register the current contents of ``stories`` and ``daily_stats`` as session-scoped temp views."""
    for table in (warehouse.stories, warehouse.daily_stats):
        table.read().createOrReplaceTempView(table.name)


def run_sql(
    stories: DataFrame,
    stored_stats: DataFrame,
    query: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a query over ``stories`` and ``daily_stats``, binding each ``:name`` marker to a parameter.

    Parameters are bound as values, never interpolated into the SQL. The two temp views exist only while the
    query is resolved; any existing temp views with the same names are restored afterwards.
    """
    spark = stories.sparkSession
    tables = {"stories": stories, "daily_stats": stored_stats}
    previous_views = {
        name: spark.table(name)
        for name in tables
        if spark.catalog.tableExists(name) and spark.catalog.getTable(name).isTemporary
    }
    try:
        for name, table in tables.items():
            table.createOrReplaceTempView(name)
        return spark.sql(query, args=dict(parameters or {}))
    finally:
        for name in tables:
            spark.catalog.dropTempView(name)
        for name, view in previous_views.items():
            view.createTempView(name)
