"""Structured Streaming jobs that incrementally update tables as snapshots and states arrive."""
