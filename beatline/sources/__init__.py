"""Readers with declared schemas, incremental merges and table writers."""

from beatline.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
