"""Structured Streaming jobs: topic ingestion into Bronze, live rollups and alerts.

Each job takes a streaming DataFrame and locations, and returns the started
``StreamingQuery``; pass ``available_now=True`` for a bounded run that drains what
is there and stops.
"""
