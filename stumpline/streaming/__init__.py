"""Structured Streaming jobs: continuous ingest, the raw change feed and its consumers."""
