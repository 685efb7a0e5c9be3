"""Structured Streaming jobs: continuous ingestion, scoring and monitoring.

Each job keeps its progress (and any state) in a checkpoint folder under the
shared checkpoint area, so it resumes after a stop or a lost driver without
gaps; micro-batch outputs are written per batch id with overwrite, so a
replayed batch replaces its own earlier attempt instead of repeating rows.
"""
