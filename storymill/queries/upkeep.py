"""Maintenance queries run on a warehouse copy: archival, dimensional modelling, compaction, imports and purges."""

import logging
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    json_object_keys,
    length,
    lit,
    sort_array,
)

from storymill.functions.measures import total
from storymill.functions.timestamps import posting_date
from storymill.operators.calendar import collect_distinct_dates
from storymill.operators.curation import curate
from storymill.operators.skew import HotKeys
from storymill.plans import compaction
from storymill.plans.archive import export_whole_items, parsed_items
from storymill.plans.extract import extract
from storymill.plans.imports import ImportReport, ImportRejectedError, import_batch
from storymill.plans.load import load_snapshots
from storymill.plans.mirror import Mirror
from storymill.plans.purge import plan_purge, purge_deleted
from storymill.plans.star import StarSchema
from storymill.plans.transform import write_curated
from storymill.queries.common import create_temp_warehouse
from storymill.queries.shared_sql import curated_sql, rollup_sql
from storymill.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    INT,
    SNAPSHOT_POSITION,
    columns,
    joined,
    quoted,
)
from storymill.session import create_report_df
from storymill.sources.inputs import read_input
from storymill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_IMPORT_RESULT_SCHEMA = columns(
    run_date=DATE,
    attempt=INT,
    **dict.fromkeys(ImportReport._fields, BIGINT),
    accepted=BOOLEAN,
    rows_after=BIGINT,
    ids_after=BIGINT,
)


def archive_whole_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract, mirror and export every story with all its fields, and return the mirrored items.

    ``exported_fields`` counts an item's non-empty cells in the exported CSV. It is null for items without a title.
    """
    feeds, item_responses = (
        read_input(spark, data_dir, name)
        for name in ("feed_responses", "item_responses")
    )
    warehouse = Warehouse.temporary(spark)
    mirror = Mirror.now(warehouse.path("mirror"))
    extract(
        warehouse, feeds, item_responses, collect_distinct_dates(feeds), mirror=mirror
    )
    items = mirror.folder(warehouse.raw).read_whole()
    parsed = parsed_items(items)

    join_keys = SNAPSHOT_POSITION.names
    field_counts = create_report_df(
        spark, [], joined(SNAPSHOT_POSITION, columns(exported_fields=INT))
    )
    for export in export_whole_items(warehouse, items, parsed=parsed):
        non_empty_cells = F.filter(
            array(*map(quoted, export.columns.values())), lambda cell: cell != ""
        )
        field_counts = field_counts.union(
            export.read().select(*join_keys, F.size(non_empty_cells))
        )
    field_names = sort_array(json_object_keys("item")).alias("field_names")
    return parsed.join(field_counts, join_keys, "left").select(
        "run_date", "id", "item", field_names, "exported_fields"
    )


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from earlier snapshots, add the latest incrementally, and return facts with dimensions."""
    raw_items = read_input(spark, data_dir, "raw_items")
    star = StarSchema(Warehouse.temporary(spark))
    run_dates = collect_distinct_dates(raw_items)
    for dates in filter(None, (run_dates[:-1], run_dates[-1:])):
        star.add(dates, raw_items=raw_items)
    return star.read()


def compact_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load snapshots one at a time, compact the table's small files, and aggregate by posting date."""
    warehouse = create_temp_warehouse(spark, data_dir, "stories")
    write_curated(warehouse, raw_items=read_input(spark, data_dir, "raw_items"))
    for day in warehouse.curated.dates():
        load_snapshots(warehouse, [day])
    table = warehouse.stories
    files_before = table.files().count()
    compaction.compact_stories(table, compaction.TARGET_BYTES)
    return (
        table.read()
        .groupBy(posting_date().alias("posted_date"))
        .agg(
            count("*").alias("story_rows"),
            count_distinct("id").alias("distinct_ids"),
            total("score").alias("score_sum"),
            total(length("title")).alias("title_chars"),
            lit(files_before).cast(BIGINT).alias("files_before"),
            lit(table.files().count()).cast(BIGINT).alias("files_after"),
        )
    )


def import_story_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import each run date's new stories as one batch, re-import the last batch, and report every attempt."""
    raw_items = read_input(spark, data_dir, "raw_items")
    warehouse = create_temp_warehouse(spark, data_dir, "stories")
    run_dates = collect_distinct_dates(raw_items)
    with_id, without_id = (
        curate(raw_items).where(col("id").isNull() == is_null)
        for is_null in (False, True)
    )
    first_seen = with_id.groupBy("id").agg(F.min("run_date").alias("run_date"))
    first_seen = first_seen.join(warehouse.stories.read(), "id", "left_anti")
    new_stories = HotKeys.of(with_id, "id").join(with_id, first_seen, "id", "run_date")
    warehouse.curated.replace(new_stories.unionByName(without_id), run_dates)

    results, first_step_by_file = [], {}
    for step, (day, attempt) in enumerate(
        [*((day, 1) for day in run_dates), *((day, 2) for day in run_dates[-1:])]
    ):
        try:
            report = import_batch(warehouse, warehouse.curated.read([day]))
        except ImportRejectedError as error:
            log.warning("%s: %s", day, error)
            report = error.report
        results.append((day, attempt, *report, not report.faults()))
        for path in warehouse.stories.read().inputFiles():
            first_step_by_file.setdefault(path.rpartition("/")[2], step)
    sizes = _counts_by_step(warehouse.stories.read(), first_step_by_file, len(results))
    return create_report_df(
        spark,
        [(*result, *size) for result, size in zip(results, sizes)],
        _IMPORT_RESULT_SCHEMA,
    )


IMPORT_STORY_BATCHES_SQL = f"""
WITH batches AS (
    SELECT * FROM ({curated_sql("raw_items")})
    QUALIFY id IS NULL OR run_date = min(run_date) OVER (PARTITION BY id) AND id NOT IN (SELECT id FROM stories)),
checked AS (
    SELECT run_date, count(record_no) AS batch_rows, count(record_no) - count(id) AS null_keys,
           count(DISTINCT id) FILTER (uses > 1) AS repeated_keys,
           count(*) FILTER (score NOT BETWEEN -2147483648 AND 2147483647 OR length("by") > 255
                            OR length(domain) > 255) AS unfit_rows,
           null_keys + repeated_keys + unfit_rows = 0 AS sound
    FROM (SELECT DISTINCT run_date FROM raw_items)
    LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY id) AS uses FROM batches) USING (run_date) GROUP BY run_date),
attempts AS (
    SELECT *, unnest(if(run_date = max(run_date) OVER (), [1, 2], [1])) AS attempt,
           ((SELECT count(*) FROM stories) + sum(if(sound, batch_rows, 0)) OVER (ORDER BY run_date))::BIGINT AS size
    FROM checked)
SELECT run_date, attempt, batch_rows, null_keys, repeated_keys,
       if(attempt = 2 AND sound, batch_rows, 0) AS stored_keys, unfit_rows, sound AND stored_keys = 0 AS accepted,
       size AS rows_after, size AS ids_after
FROM attempts"""


def purge_deleted_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge deleted stories from copies of all stores, and report removed and remaining rows per store and day."""
    warehouse = create_temp_warehouse(spark, data_dir, "stories", "daily_stats")
    warehouse.raw.replace(read_input(spark, data_dir, "raw_items"))
    write_curated(warehouse)
    purge_plan = plan_purge(warehouse)
    purge_deleted(warehouse, purge_plan)

    join_condition = (col("store") == "stories") & (col("day") == col("stat_date"))
    store_summary = _summarize_stores(warehouse, purge_plan.counts)
    return store_summary.join(
        warehouse.daily_stats.read(), join_condition, "left"
    ).drop("stat_date")


PURGE_DELETED_STORIES_SQL = f"""
WITH withdrawn AS (
    SELECT id FROM raw_items WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_date DESC, record_no DESC) = 1 AND deleted),
marked AS (
    SELECT *, coalesce(id IN (FROM withdrawn), false) AS gone FROM (
        SELECT 'raw' AS store, run_date AS day, id, score FROM raw_items
        UNION ALL SELECT 'curated', run_date, id, score FROM raw_items WHERE title IS NOT NULL
        UNION ALL SELECT 'stories', posted_at::DATE, id, score FROM stories)),
days AS (
    SELECT store, day, count(*) FILTER (gone) AS removed, count(*) FILTER (NOT gone) AS remaining,
           coalesce(sum(score) FILTER (NOT gone), 0)::BIGINT AS score_sum
    FROM marked GROUP BY ALL),
kept AS (SELECT * FROM stories ANTI JOIN withdrawn USING (id)),
versions AS (SELECT true AS fresh, * FROM ({rollup_sql("kept")}) UNION ALL SELECT false, * FROM daily_stats)
SELECT days.*, total_stories, avg_score, top_domain, most_active_author
FROM days LEFT JOIN versions ON store = 'stories' AND stat_date = day AND fresh = (removed > 0)"""


def _counts_by_step(
    stories: DataFrame, first_step_by_file: dict[str, int], num_steps: int
) -> list[tuple[int, int]]:
    """Return the row and distinct id counts after each step, given the step at which each file first appeared.

    Imports only append files, and every write uses new file names, so earlier states can be derived from the
    final table. Imports never add duplicate ids, so any duplicates are pre-existing and are subtracted at every step.
    """
    rows_added = [0] * num_steps
    for file_name, row_count in (
        stories.groupBy("_metadata.file_name").count().collect()
    ):
        rows_added[first_step_by_file[file_name]] += row_count
    (duplicate_count,) = stories.agg(count("*") - count_distinct("id")).first()
    return [
        (row_count, row_count - duplicate_count) for row_count in accumulate(rows_added)
    ]


def _summarize_stores(warehouse: Warehouse, removed_counts: DataFrame) -> DataFrame:
    """Return removed and remaining row counts and the remaining score sum per store and day. The day may be null."""
    stores = {
        "raw": (warehouse.raw.read(), col("run_date")),
        "curated": (warehouse.curated.read(), col("run_date")),
        "stories": (warehouse.stories.read(), posting_date()),
    }
    store_dfs = (
        df.select(lit(name).alias("store"), day.alias("day"), "score")
        for name, (df, day) in stores.items()
    )
    combined = reduce(DataFrame.union, store_dfs).unionByName(
        removed_counts, allowMissingColumns=True
    )
    return combined.groupBy("store", "day").agg(
        total("removed").alias("removed"),
        count_if(col("removed").isNull()).alias("remaining"),
        total("score").alias("score_sum"),
    )
