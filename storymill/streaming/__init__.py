"""Structured Streaming jobs. Each resumes from its checkpoint without data loss or duplicates."""

from storymill.streaming.replies import CandidateMatcher, FetchMonitor, ItemParser
from storymill.streaming.runner import StreamingJob
from storymill.streaming.snapshots import ScoreTracker, StoryLoader
from storymill.streaming.stories import BurstDetector, DailyStatsUpdater, DomainWatcher

JOBS: dict[str, type[StreamingJob]] = {
    job.name: job
    for job in (
        ItemParser,
        FetchMonitor,
        CandidateMatcher,
        StoryLoader,
        ScoreTracker,
        DailyStatsUpdater,
        DomainWatcher,
        BurstDetector,
    )
}
