"""Structured Streaming jobs: continuous ingest, scoring, feature upkeep and monitors."""
