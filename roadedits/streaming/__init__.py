"""Structured Streaming jobs: continuous diff ingest and live change flags."""
