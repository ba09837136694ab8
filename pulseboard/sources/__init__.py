"""Readers for the raw tables and streams, and writers for the output tables."""

from pulseboard.sources.tables import read_table
from pulseboard.sources.streams import read_stream
from pulseboard.sources.sinks import overwrite_partitions, read_partitioned

__all__ = ["read_table", "read_stream", "overwrite_partitions", "read_partitioned"]
