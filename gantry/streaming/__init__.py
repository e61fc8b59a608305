"""Structured Streaming jobs on the live pass feed: ingest, sliding speeds and watch-list alerts."""
