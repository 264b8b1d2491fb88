"""The six datasets behind the dashboard, computed together."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from storymill.operators import leaderboards
from storymill.sources.scratch import checkpoint_frame


class Dashboard(NamedTuple):
    """The dashboard panels in display order, each with its own schema."""

    days: DataFrame
    stories: DataFrame
    types: DataFrame
    hours: DataFrame
    domains: DataFrame
    totals: DataFrame

    def cells(self) -> DataFrame:
        """Union all panels into one schema: ``panel``, ``position``, ``label``, ``amount`` and ``avg_score``."""
        null_avg = lit(None)
        layouts = {
            "days": [_panel_cell("position", "stat_date", "total_stories")],
            "stories": [_panel_cell("rank", "title", "score", null_avg)],
            "types": [_panel_cell("position", "story_type", "story_count")],
            "hours": [_panel_cell("position", "hour_posted", "story_count")],
            "domains": [_panel_cell("position", "domain", "story_count")],
            "totals": [
                _panel_cell(lit(1), lit("total_stories"), "total_stories"),
                _panel_cell(lit(2), lit("max_score"), "max_score", null_avg),
                _panel_cell(lit(3), lit("unique_authors"), "unique_authors", null_avg),
            ],
        }
        panels = (
            panel.select(lit(name).alias("panel"), inline(array(*layouts[name])))
            for name, panel in self._asdict().items()
        )
        return reduce(DataFrame.unionByName, panels)


def refresh_dashboard(stories: DataFrame, stored_stats: DataFrame) -> Dashboard:
    """Eagerly compute all panels and checkpoint the result (about a hundred rows).

    The panels reflect a consistent snapshot of the tables, regardless of when they are read or of later loads.
    """
    types, hours, totals = leaderboards.distributions_and_totals(stories)
    panels = Dashboard(
        days=leaderboards.recent_days(stored_stats),
        stories=leaderboards.top_stories(stories),
        types=types,
        hours=hours,
        domains=leaderboards.top_domains(stories),
        totals=totals,
    )._asdict()
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (panel.select(struct("*").alias(name)) for name, panel in panels.items()),
    )
    checkpointed = checkpoint_frame(combined).coalesce(1)
    return Dashboard(
        *(
            checkpointed.where(col(name).isNotNull()).select(f"{name}.*")
            for name in panels
        )
    )


def _panel_cell(
    position: Column | str,
    label: Column | str,
    amount: str,
    avg_score: Column | str = "avg_score",
) -> Column:
    cell = struct(position, label, amount, avg_score)
    return cell.cast(
        "struct<position: int, label: string, amount: bigint, avg_score: double>"
    )
