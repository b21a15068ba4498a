"""Structured Streaming jobs: the feed, the archive, windowed feeds and the report service."""
