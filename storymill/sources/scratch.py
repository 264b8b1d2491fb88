"""Scratch storage in the shared folder configured by ``spark.checkpoint.dir``.

Unlike cached blocks and local disk files, data stored there survives executor loss.
"""

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from storymill.sources.filesystem import Folder

CHECKPOINT_DIR = "spark.checkpoint.dir"

_FOLDERS: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()


def create_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """Create an empty folder accessible to all executors. It is deleted on application exit."""
    folder = Folder(
        spark, f"{_get_shared_folder(spark)}/storymill-{purpose}-{uuid.uuid4().hex}"
    )
    folder.create_temporary()
    return folder


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage."""
    spark = df.sparkSession
    shared_dir = _get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir)
    return df.checkpoint()


def checkpoint_to_scratch(df: DataFrame) -> DataFrame:
    """Checkpoint a large DataFrame to a scratch folder that is deleted on application exit."""
    spark = df.sparkSession
    shared_dir = _get_shared_folder(spark)
    spark.sparkContext.setCheckpointDir(create_scratch_folder(spark, "rows").path)
    try:
        return checkpoint_frame(df)
    finally:
        spark.sparkContext.setCheckpointDir(shared_dir)


def materialize_to_parquet(df: DataFrame, **options: str) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table with the given options and read it back.

    Prefer this to a checkpoint for large DataFrames used in later joins: the files are compressed and
    columnar, and Spark plans the next join from their actual size rather than an estimate.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "table")
    df.write.options(**options).mode("append").parquet(folder.path)
    materialized_df = spark.read.schema(df.schema).parquet(folder.path)
    _FOLDERS[materialized_df] = folder
    return materialized_df


def delete_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize_to_parquet``, ignoring any other DataFrame.

    Call this only once nothing will read them again.
    """
    for df in dfs:
        if folder := _FOLDERS.pop(df, None):
            folder.discard()


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="storymill-"))
    return sc.getCheckpointDir()
