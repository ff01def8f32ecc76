"""Readers and sinks for landed source data."""

from ratecast.sources.tables import read_table

__all__ = ["read_table"]
