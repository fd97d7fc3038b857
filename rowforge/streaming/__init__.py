"""Structured Streaming jobs: the same transforms as the batch jobs, kept
incrementally with state in a checkpoint folder."""
