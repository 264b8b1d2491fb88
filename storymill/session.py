"""SparkSession creation and session-level helpers."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Exceptions raised by a failed read or write. PySpark converts only some JVM exceptions.
SPARK_ERRORS = (PySparkException, Py4JJavaError)

# The jobs build many small query plans. Caching their generated code and disabling Python call site capture
# for column expressions cuts a small run's time by about 25%.
SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Caches last only a few actions, so compression is not worth the cost. Let AQE coalesce their small partitions.
_TEMP_CACHE_OPTIONS = {
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
_ROWS_PER_PARTITION = 500_000


def get_session(app_name: str = "storymill") -> SparkSession:
    """Return the active session or create one. Master, memory and parallelism are left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(map=SESSION_OPTIONS)
    return SparkSession.getActiveSession() or builder.getOrCreate()


def summarize_error(error: Exception) -> str:
    """Return the first line of an error message, without the JVM stack trace."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.partition("\n")[0]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_partition_count(spark: SparkSession, num_rows: int) -> int:
    """Choose a partition count where AQE does not apply: the shuffle partition count, or fewer for small inputs."""
    return min(
        get_shuffle_partitions(spark),
        max(spark.sparkContext.defaultParallelism, num_rows // _ROWS_PER_PARTITION),
    )


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small report DataFrame. Using Arrow avoids starting Python workers to read it."""
    rows = list(rows)
    table = pa.table(
        {name: [row[i] for row in rows] for i, name in enumerate(schema.names)}
    )
    return spark.createDataFrame(table, schema)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    with use_default_options(frame.sparkSession, _TEMP_CACHE_OPTIONS):
        frame.persist()
        try:
            yield frame
        finally:
            frame.unpersist()


def use_default_options(
    spark: SparkSession, options: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Apply session options within a ``with`` block, skipping any that are already set."""
    return configured(
        spark,
        {
            name: value
            for name, value in options.items()
            if spark.conf.get(name, None) is None
        },
    )


@contextmanager
def configured(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Override session options within a ``with`` block and restore them on exit."""
    previous = {name: spark.conf.get(name, None) for name in options}
    try:
        for name, value in options.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
