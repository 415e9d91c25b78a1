"""Structured Streaming jobs over landing stock snapshots."""
