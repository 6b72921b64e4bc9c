"""Readers for the raw extract lines and the typed tables."""

from layerhouse.sources.feeds import accepted_rows, parse_feed, read_feed_lines, rejected_lines
from layerhouse.sources.files import read_extract_files
from layerhouse.sources.tables import read_table, stream_table

__all__ = [
    "accepted_rows",
    "parse_feed",
    "read_extract_files",
    "read_feed_lines",
    "read_table",
    "rejected_lines",
    "stream_table",
]
