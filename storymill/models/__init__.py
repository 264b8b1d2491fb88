"""Models fitted to the stored stories: sentiment, hits, volume, schedules, topics and effects."""
