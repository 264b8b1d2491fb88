"""Builders for small test tables. All stories, authors and links in the tests are synthetic."""

import datetime as dt
import itertools
import json

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from storymill.session import create_report_df
from storymill.settings import Settings
from storymill.sources.inputs import INPUT_SCHEMAS

DAY1, DAY2, DAY3, DAY4 = (dt.date(2024, 3, day) for day in (1, 2, 3, 4))

# Minimum row counts low enough for small test datasets to pass.
SMALL_DATA_SETTINGS = Settings(
    min_extracted_stories=2, min_raw_rows=3, min_curated_rows=3, min_stored_rows=3
)

_id_counter = itertools.count(1)


def at(day, hour=0, minute=0, second=0, microsecond=0):
    return dt.datetime.combine(day, dt.time(hour, minute, second, microsecond))


def to_epoch_seconds(day, hour=0):
    return int(at(day, hour).replace(tzinfo=dt.UTC).timestamp())


def item(item_id, day=DAY1, **fields):
    """Build a complete story item, posted by default at 01:00 UTC on the given day."""
    defaults = {
        "type": "story",
        "title": f"Title {item_id}",
        "by": "ann",
        "score": 1,
        "time": to_epoch_seconds(day, 1),
    }
    return {"id": item_id, **defaults, "url": f"https://a.example/{item_id}", **fields}


def raw(item_id, day=DAY1, **fields):
    """Build a raw item row. Record numbers increase with each call."""
    return {
        "run_date": day,
        "record_no": next(_id_counter),
        **item(item_id, day, **fields),
    }


def story(story_id, posted_at=at(DAY1, 1), **fields):
    defaults = {
        "title": f"Title {story_id}",
        "by": "ann",
        "score": 1,
        "domain": "a.example",
        "story_type": "Article",
    }
    return {
        "id": story_id,
        "posted_at": posted_at,
        "hour_posted": posted_at and posted_at.hour,
        **defaults,
        **fields,
    }


def stats_row(day, total_stories=99, avg_score=9.0):
    defaults = {"top_domain": "old.example", "most_active_author": "old"}
    return {
        "stat_date": day,
        "total_stories": total_stories,
        "avg_score": avg_score,
        **defaults,
    }


def make_feed_reply(body, day=DAY1, feed="top", **fields):
    return _make_reply(body, day, **{"board_id": 1, "feed": feed, **fields})


def item_reply(item_id, day=DAY1, body=..., **fields):
    return _make_reply(
        item(item_id, day) if body is ... else body, day, item_id=item_id, **fields
    )


def make_snapshot_file(content, day=DAY1):
    text = content if isinstance(content, str) else json.dumps(content, indent=2)
    return {"file_id": next(_id_counter), "run_date": day, "content": text}


def _make_reply(body, day, **fields):
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    defaults = {
        "attempt": 1,
        "fetched_at": at(day, 8),
        "http_status": 200,
        "body": text,
    }
    return {"response_id": next(_id_counter), "run_date": day, **defaults, **fields}


def table(spark, table_name, rows):
    """Create a DataFrame from dictionaries using an input table's schema. Missing keys become null."""
    schema = INPUT_SCHEMAS[table_name]
    return create_report_df(
        spark, [[row.get(column) for column in schema.names] for row in rows], schema
    )


def write_table(path, table_name, rows):
    """Write dictionaries to a single Parquet file using an input table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[table_name])),
        path,
    )


def write_tables(directory, **tables):
    """Write all input tables to a directory and return its path. Omitted tables are written empty."""
    for table_name in INPUT_SCHEMAS:
        write_table(
            directory / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(directory)


def values(df, *columns):
    """Collect rows as sorted tuples, or as sorted values if one column is given. Nulls sort first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    rows = sorted(rows, key=lambda row: [(value is not None, value) for value in row])
    return [value for (value,) in rows] if len(columns) == 1 else rows


def read_data_files(directory):
    """Return the contents of each data file under a local directory, keyed by path."""
    return {path: path.read_bytes() for path in directory.rglob("part-*")}
