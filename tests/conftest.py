import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from storymill.session import SESSION_OPTIONS
from storymill.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    """Create the shared SparkSession, using a time zone with daylight saving to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config(map=SESSION_OPTIONS)
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def scans(monkeypatch):
    """Record the file scan paths of every DataFrame that is collected, counted, persisted, checkpointed or written."""
    scanned_paths = []

    def record_scans(action):
        def wrapper(df):
            leaves = (
                df.select("*")._jdf.queryExecution().optimizedPlan().collectLeaves()
            )
            for leaf in map(leaves.apply, range(leaves.size())):
                if leaf.nodeName() == "LogicalRelation":
                    scanned_paths.append(
                        Path(
                            leaf.relation()
                            .location()
                            .rootPaths()
                            .head()
                            .toUri()
                            .getPath()
                        )
                    )
            return action(df)

        return wrapper

    for name in ("checkpoint", "collect", "count", "persist", "toArrow"):
        monkeypatch.setattr(DataFrame, name, record_scans(getattr(DataFrame, name)))
    monkeypatch.setattr(
        DataFrame, "write", property(record_scans(DataFrame.write.fget))
    )
    return scanned_paths
