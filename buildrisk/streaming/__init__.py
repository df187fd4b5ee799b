"""Structured Streaming and batch-incremental jobs with checkpointed state."""
