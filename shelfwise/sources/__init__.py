"""Readers and writers for state tables, feeds and uploads."""

from shelfwise.sources.tables import Tables, read_table, write_table

__all__ = ["Tables", "read_table", "write_table"]
