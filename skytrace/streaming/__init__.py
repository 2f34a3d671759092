"""Structured Streaming jobs: the layered ingest stream and stream scoring."""
