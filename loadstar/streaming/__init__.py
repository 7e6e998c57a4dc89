"""Structured Streaming jobs: checkpointed, restartable, one output folder per batch id."""
