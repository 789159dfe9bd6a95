"""Structured Streaming jobs: feeds read as streams, checkpointed and resumable."""
