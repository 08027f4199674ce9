"""Structured Streaming jobs: ingest, fan-out, topic bridge and running map state."""
