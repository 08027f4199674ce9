"""Readers: Parquet tables, log topics (Kafka or landed files) and literal rows."""

from geofleet.sources.log import LogSource, read_log, read_log_stream, replay
from geofleet.sources.tables import from_rows, read_table, scan

__all__ = ["LogSource", "from_rows", "read_log", "read_log_stream", "read_table", "replay", "scan"]
