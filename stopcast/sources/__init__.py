"""Readers for the raw feed: report files, stop lists and file sampling."""

from stopcast.sources.readers import (
    read_pings,
    read_stops,
    read_stops_csv,
    write_stops_csv,
    sample_feed_files,
    table_path,
)

__all__ = [
    "read_pings", "read_stops", "read_stops_csv", "write_stops_csv",
    "sample_feed_files", "table_path",
]
