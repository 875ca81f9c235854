"""Streaming and incremental upkeep of per-enrollment statistics and the feature table."""
