"""Star schema built from the snapshots: one fact row per story and run date, with author and domain dimensions.

Facts are partitioned by run date and dimension members by first-seen date, so adding a date writes only that
date's partitions. Surrogate keys never change. Null and '' are treated as regular dimension members.
"""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from storymill.functions.links import extract_domain
from storymill.functions.text import null_safe_join_key, story_type
from storymill.operators.keyed import first_per_key, add_sequential_index
from storymill.operators.quality import QualityError
from storymill.operators.skew import HotKeys
from storymill.plans.transform import read_snapshot_items
from storymill.schemas import BIGINT, DATE, STRING, columns
from storymill.sources.scratch import delete_materialized, materialize_to_parquet
from storymill.sources.snapshots import DatedFolder
from storymill.sources.warehouse import Warehouse

FACT_SCHEMA = columns(
    run_date=DATE,
    id=BIGINT,
    story_type=STRING,
    score=BIGINT,
    descendants=BIGINT,
    author_key=BIGINT,
    domain_key=BIGINT,
)


class Dimension:
    """A dimension table with columns ``<name>_key``, ``<name>`` and ``<name>_first_seen``."""

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self.name = name
        self.key = f"{name}_key"
        self.first_seen = f"{name}_first_seen"
        schema = columns(**{self.key: BIGINT, name: STRING, self.first_seen: DATE})
        self.members = DatedFolder(
            warehouse.spark, warehouse.path("star", name), schema, self.first_seen
        )

    def add_unseen(self, facts: DataFrame) -> None:
        """Append new values from ``facts`` to the dimension, assigning sequential surrogate keys."""
        existing = self.members.read()
        incoming = facts.groupBy(self.name).agg(
            F.min("run_date").alias(self.first_seen)
        )
        new_members = incoming.join(
            existing, incoming[self.name].eqNullSafe(existing[self.name]), "left_anti"
        )
        next_key = (existing.agg(F.max(self.key)).first()[0] or 0) + 1
        indexed = add_sequential_index(
            new_members, [self.first_seen, self.name], self.key
        )
        self.members.append(indexed.withColumn(self.key, col(self.key) + next_key))

    def with_keys(self, facts: DataFrame, hot_keys: HotKeys) -> DataFrame:
        """Join the surrogate keys onto ``facts``. ``hot_keys`` are the skewed values found by ``hot_values``."""
        key_lookup = self.members.read().select(
            null_safe_join_key(self.name).alias(self.name), self.key
        )
        return hot_keys.join(
            facts.withColumn(self.name, null_safe_join_key(self.name)),
            key_lookup,
            self.name,
            how="left",
        )

    def hot_values(self, facts: DataFrame) -> HotKeys:
        return HotKeys.of(
            facts.select(null_safe_join_key(self.name).alias(self.name)), self.name
        )

    def faults(self, facts: DataFrame) -> list[str]:
        """Return error messages for null or duplicate keys, duplicate values and orphaned keys in ``facts``."""
        members = self.members.read()
        member_counts = members.agg(
            F.count("*"),
            count_distinct(self.key),
            count_distinct(null_safe_join_key(self.name)),
        )
        row_count, key_count, value_count = member_counts.first()
        orphan_count = (
            facts.select(self.key)
            .distinct()
            .join(members, self.key, "left_anti")
            .count()
        )
        error_counts = {
            "null or repeated keys": row_count - key_count,
            "repeated values": row_count - value_count,
            "unknown keys": orphan_count,
        }
        return [
            f"{self.name}: {count} {error}"
            for error, count in error_counts.items()
            if count
        ]


@dataclass(frozen=True)
class StarSchema:
    """The fact table and its dimensions, stored under ``star`` in a warehouse."""

    warehouse: Warehouse

    @property
    def facts(self) -> DatedFolder:
        return DatedFolder(
            self.warehouse.spark, self.warehouse.path("star", "facts"), FACT_SCHEMA
        )

    @property
    def dimensions(self) -> list[Dimension]:
        return [Dimension(self.warehouse, name) for name in ("author", "domain")]

    def add(
        self, run_dates: Sequence[dt.date], *, raw_items: DataFrame | None = None
    ) -> None:
        """Load and validate the facts and new dimension members for the run dates. Reruns are idempotent.

        Reads the warehouse's raw snapshots unless ``raw_items`` is given. Dimensions are written before the facts
        that reference them. New dates must be later than the stored ones, or first-seen dates would be wrong.
        """
        stored_dates = self.facts.dates()
        if out_of_order := [
            day
            for day in run_dates
            if stored_dates and day < stored_dates[-1] and day not in stored_dates
        ]:
            raise ValueError(
                f"{out_of_order[0]} lies before {stored_dates[-1]}, which is already in the star schema"
            )
        keyed_facts = facts = materialize_to_parquet(
            build_daily_facts(read_snapshot_items(self.warehouse, run_dates, raw_items))
        )
        for dimension in self.dimensions:
            dimension.add_unseen(facts)
            keyed_facts = dimension.with_keys(keyed_facts, dimension.hot_values(facts))
        self.facts.replace(keyed_facts, run_dates)
        delete_materialized(facts)
        self.validate(run_dates)

    def validate(self, run_dates: Sequence[dt.date] | None = None) -> None:
        """Raise ``QualityError`` unless dimension keys and values are unique and the dates' foreign keys resolve."""
        facts = self.facts.read(run_dates)
        if errors := [
            error for dimension in self.dimensions for error in dimension.faults(facts)
        ]:
            raise QualityError(errors)

    def read(self, run_dates: Sequence[dt.date] | None = None) -> DataFrame:
        """Return the facts joined with the key, value and first-seen date of their author and domain."""
        joined = facts = self.facts.read(run_dates)
        for dimension in self.dimensions:
            joined = HotKeys.of(facts, dimension.key).join(
                joined, dimension.members.read(), dimension.key
            )
        dimension_columns = [
            name
            for dimension in self.dimensions
            for name in dimension.members.schema.names
        ]
        return joined.select(
            *(name for name in FACT_SCHEMA.names if name not in dimension_columns),
            *dimension_columns,
        )


def build_daily_facts(items: DataFrame) -> DataFrame:
    """Return the first record with a non-null title per run date and id, with author and domain as strings."""
    facts = items.dropna(subset=["id", "title"]).select(
        "run_date",
        "id",
        "record_no",
        story_type(col("title")).alias("story_type"),
        "score",
        "descendants",
        col("by").alias("author"),
        extract_domain(col("url")).alias("domain"),
    )
    return first_per_key(facts, ["run_date", "id"], ["record_no"]).drop("record_no")
