"""Declared schemas, readers for files and relational sources, and stage storage."""

from dormant.sources.tables import SCHEMAS, Sources, load_sources, month_snapshot, read_files

__all__ = ["SCHEMAS", "Sources", "load_sources", "month_snapshot", "read_files"]
