"""Limits and thresholds for the daily job."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

# Maximum number of ids to take from the start of each feed.
FEED_LIMITS: Mapping[str, int] = {"top": 200, "new": 200, "best": 100}

# Minimum score for a story to count as a hit.
HIT_SCORE = 50


@dataclass(frozen=True)
class Settings:
    """Extraction limits and data quality thresholds for a run. A value equal to its threshold passes."""

    feed_limits: Mapping[str, int] = field(default_factory=lambda: dict(FEED_LIMITS))
    collection_hour: int = (
        8  # UTC; reference time for the age of a snapshot's newest story
    )
    min_extracted_stories: int = 300
    min_raw_rows: int = 400
    max_incomplete_percent: float = 10
    max_score: int = 10_000
    max_age_hours: float = 48
    min_curated_rows: int = 300
    min_story_types: int = 2
    max_null_domain_percent: float = 30
    min_stored_rows: int = 300
    reported_posting_dates: int = 7

    def __post_init__(self) -> None:
        thresholds = {
            name: value for name, value in vars(self).items() if name != "feed_limits"
        }
        for name, value in [*thresholds.items(), *dict(self.feed_limits).items()]:
            if type(value) not in (int, float) or not 0 <= value < math.inf:
                raise ValueError(f"{name} must be a number from 0 up, not {value!r}")


DEFAULT_SETTINGS = Settings()
