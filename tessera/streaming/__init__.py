"""Structured Streaming ingestion jobs with checkpointed progress."""
