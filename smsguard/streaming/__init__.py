"""Structured Streaming jobs: inbox scoring, hourly spam counts, verdict
metrics and CSV upload ingest. Every job keeps its progress in a checkpoint
folder, so a stopped job resumes where it left off without losing or
repeating input."""
