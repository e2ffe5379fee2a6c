"""Structured Streaming jobs that enrich, tier, score and monitor posts as they arrive."""
