"""Compare queries with DuckDB: all that have reference SQL on edge-case tables, and the main ones on sample data."""

import pytest

from tests.awkward import generate_edge_case_tables
from tests.comparing import EXPECTED_SQL, QUERIES, assert_matches_sql
from tests.rows import write_tables

MAIN_QUERIES = [
    "daily_run",
    "replay_raw_backlog",
    "export_wide_csv",
    "quality_summary",
    "dashboard_refresh",
]


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), EXPECTED_SQL[name], awkward_dir
    )


@pytest.mark.parametrize("name", MAIN_QUERIES)
def test_matches_sql_on_sample_tables(spark, data_root, name):
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql(QUERIES[name](spark, data_dir), EXPECTED_SQL[name], data_dir)
