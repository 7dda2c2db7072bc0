"""Composite jobs: change reports, map answers, ingest and the nightly refresh."""
