"""Structured Streaming entry points: landed-file streams, views with exactly-once sinks, live tails and alerts."""
