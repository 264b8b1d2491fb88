"""Scalability tests for physical plans, data skew handling and shared scratch storage."""

import datetime as dt
import random
import re
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, desc, greatest, lit, spark_partition_id, when

from storymill.operators import components
from storymill.operators.curation import curate
from storymill.operators.keyed import add_sequential_index
from storymill.operators.prefilter import bloom_might_contain
from storymill.operators.rollup import filter_posted_on
from storymill.operators.skew import HotKeys, SaltedRows
from storymill.plans import load
from storymill.plans.daily import BacklogRun
from storymill.schemas import BIGINT, columns
from storymill.session import configured, create_report_df
from storymill.sources import scratch
from storymill.sources.filesystem import Folder
from storymill.sources.inputs import read_input
from storymill.sources.tables import StoriesTable
from tests.comparing import QUERIES
from tests.rows import (
    DAY1,
    SMALL_DATA_SETTINGS,
    at,
    raw,
    story,
    table,
    values,
    write_tables,
)

# Disable AQE and automatic broadcast joins so that Spark does not mitigate skew itself.
NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_physical_plan(df):
    with configured(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plan(spark, data_root):
    return lambda name: get_physical_plan(
        QUERIES[name](spark, str(data_root / "sf0.001"))
    )


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("curate_stories", 1, 0),
        ("raw_json_scan", 1, 0),
        ("top_stories", 1, 0),
        ("top_domains", 1, 1),
        ("feed_scan", 1, 1),
        ("column_profile", 1, 1),
        ("story_edit_history", 1, 2),
        ("domain_score_percentiles", 1, 2),
        ("raw_quality_gate", 1, 3),
    ],
)
def test_scan_and_shuffle_counts(plan, name, scans, shuffles):
    physical_plan = plan(name)
    assert (physical_plan.count("FileScan"), physical_plan.count("Exchange")) == (
        scans,
        shuffles,
    )
    assert not re.search("Python|CartesianProduct|NestedLoop", physical_plan)


@pytest.mark.parametrize("name", ["top_stories_week", "adhoc_sql"])
def test_date_filters_are_pushed_down(plan, name):
    assert re.search(
        r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(posted_at", plan(name)
    )


def test_outlier_date_does_not_widen_scan_range(spark, tmp_path):
    days = [
        dt.date(1970, 1, 1),
        *(DAY1 + dt.timedelta(days=offset) for offset in range(40)),
    ]
    stories = [story(i, at(day, 23, 59, 59, 999_999)) for i, day in enumerate(days)]
    filtered_df = filter_posted_on(
        read_input(spark, write_tables(tmp_path, stories=stories), "stories"), days[::2]
    )
    assert re.search(
        r"PushedFilters: .*LessThan\(posted_at,1970-01-02",
        get_physical_plan(filtered_df),
    )
    assert values(filtered_df, "id") == list(range(0, 41, 2))


@pytest.mark.parametrize(
    "name", ["feed_scan", "raw_json_scan", "snapshot_status", "payload_field_census"]
)
def test_json_is_parsed_once(plan, name):
    assert plan(name).count("from_json") == 1


@pytest.mark.parametrize(
    "name", ["daily_top_stories", "trending_title_words", "weekly_domain_ranks"]
)
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan(name))


def test_salting_balances_hot_key_without_extra_shuffle(spark):
    skewed_df = spark.range(9000).withColumn(
        "key", when(col("id") < 3000, 0).otherwise(col("id"))
    )
    lookup_df = spark.range(9000).select(
        col("id").alias("key"), (col("id") + 1).alias("value")
    )
    with SaltedRows(skewed_df, "key") as salted:
        joined_df = salted.join(lookup_df)
        assert get_physical_plan(joined_df).count("ENSURE_REQUIREMENTS") == 1
        assert (
            max(values(joined_df.groupBy(spark_partition_id()).count(), "count"))
            < 1.2 * 9000 / 8
        )
        assert values(joined_df, "id", "value") == [
            (n, 1 if n < 3000 else n + 1) for n in range(9000)
        ]


def test_salted_join_is_balanced_and_matches_unsalted_join(spark):
    skewed_df = spark.range(9000).withColumn(
        "key", when(col("id") < 3000, 0).when(col("id") > 3005, col("id"))
    )
    right_df = spark.range(-1, 8000).select(
        greatest("id", lit(0)).alias("key"), col("id").alias("value")
    )
    joined_df = HotKeys.of(skewed_df, "key").join(
        skewed_df, right_df, "key", how="left"
    )
    with configured(spark, NO_AQE_OR_BROADCAST_CONF):
        assert (
            max(values(joined_df.groupBy(spark_partition_id()).count(), "count"))
            < 1.3 * 12_000 / 8
        )
    assert values(joined_df) == values(skewed_df.join(right_df, "key", "left"))


def test_giant_component_is_distributed_across_partitions(spark):
    # Two hubs with 10,000 leaves each, connected by one shared leaf.
    hub = when(col("id") % 2 == 0, -5).otherwise(2**40)
    leaf = col("id") % 19_999
    edges_df = spark.range(20_000).select(hub.alias("a"), leaf.alias("b"))
    with configured(spark, NO_AQE_OR_BROADCAST_CONF):
        components_df = components.connected_components(edges_df)
        assert values(components_df.groupBy("lowest", "size").count()) == [
            (-5, 20_001, 20_001)
        ]
        assert (
            max(values(components_df.groupBy(spark_partition_id()).count(), "count"))
            < 20_001 / 4
        )


def test_components_match_brute_force_within_iteration_limit(spark, monkeypatch):
    rng = random.Random(0)
    chain = [(node, node + 1) for node in range(300)]
    star = [(-1, -node) for node in range(2, 50)]
    sparse = [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(200)
    ]
    edges = [*chain, *star, *sparse, *star, (2**62, -(2**63)), (5000, 5000)]
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))

    iterations = []
    merge_targets = components._merge_targets
    monkeypatch.setattr(
        components,
        "_merge_targets",
        lambda *args: iterations.append(1) or merge_targets(*args),
    )
    components_df = components.connected_components(
        create_report_df(spark, edges, columns(a=BIGINT, b=BIGINT))
    )

    assert values(components_df) == sorted(
        (node, min(members), len(members))
        for node, members in component_by_node.items()
        if len(members) > 1
    )
    assert len(iterations) <= 15


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize_to_parquet(spark.range(3))
    checkpoint_dir = (
        spark.conf.get(scratch.CHECKPOINT_DIR, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert (
        all(
            urlparse(checkpoint_dir).path in path
            for path in materialized_df.inputFiles()
        )
        and materialized_df.count() == 3
    )


def test_only_owned_scratch_tables_can_be_deleted(spark, tmp_path):
    materialized_df = scratch.materialize_to_parquet(spark.range(3))
    table_dir = Path(urlparse(materialized_df.inputFiles()[0]).path).parent
    scratch.delete_materialized(spark.read.parquet(str(table_dir)))
    assert table_dir.exists()
    scratch.delete_materialized(materialized_df)
    assert not table_dir.exists()
    with pytest.raises(PermissionError):
        Folder(spark, str(tmp_path)).discard()


def test_connected_components_deletes_intermediate_tables(spark):
    scratch_root = Path(
        urlparse(scratch.create_scratch_folder(spark, "test").path).path
    ).parent
    existing_paths = set(scratch_root.iterdir())
    components.connected_components(
        spark.range(40).select(col("id").alias("a"), (col("id") + 1).alias("b"))
    )
    assert len(set(scratch_root.iterdir()) - existing_paths) == 2


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 10**6, 100)
    probe_df = spark.range(10**6)
    filtered_df = probe_df.where(bloom_might_contain(col("id"), keys_df, 10_000))
    assert (
        filtered_df.where("id % 100 = 0").count() == 10_000
        and filtered_df.count() < 11_000
    )
    assert (
        probe_df.where(
            bloom_might_contain(col("id"), keys_df, 10_000, max_words=8)
        ).count()
        == 10**6
    )
    assert probe_df.where(bloom_might_contain(col("id"), keys_df.limit(0), 0)).isEmpty()


def test_backlog_run_lists_stories_table_twice(spark, warehouse, monkeypatch):
    listings = []
    original_read = StoriesTable.read_partitioned
    monkeypatch.setattr(
        StoriesTable,
        "read_partitioned",
        lambda self: listings.append(1) or original_read(self),
    )
    run = BacklogRun(
        warehouse,
        [DAY1],
        raw_items=table(spark, "raw_items", map(raw, range(4))),
        settings=SMALL_DATA_SETTINGS,
    )
    assert (
        values(run.run(), "stopped_at", "rows_after", "total_stories") == [(None, 4, 4)]
        and len(listings) == 2
    )


def test_sequential_index_is_contiguous_across_partitions(spark):
    with configured(spark, NO_AQE_OR_BROADCAST_CONF):
        indexed_df = add_sequential_index(spark.range(5000), [desc("id")], "place")
    assert len(indexed_df.inputFiles()) == 8 and values(indexed_df) == [
        (n, 4999 - n) for n in range(5000)
    ]


def test_cluster_without_shared_checkpoint_dir_raises(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_DIR", "spark.checkpoint.dir.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.create_scratch_folder(spark, "test")
