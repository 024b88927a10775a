"""Input tables: declared schemas, readers, conforming, extraction."""

from ordertrace.sources.loader import Sources, conform, load_sources, read_table
from ordertrace.sources.schemas import KEY, TABLES

__all__ = ["KEY", "TABLES", "Sources", "conform", "load_sources", "read_table"]
