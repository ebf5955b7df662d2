"""Readers and writers: the landed tables, stored upload files, boundary files and CSV hand-offs."""

from pricelens.sources.tables import (
    QUOTE_SCHEMA,
    read_table,
    read_quotes,
    table_path,
)

__all__ = ["QUOTE_SCHEMA", "read_table", "read_quotes", "table_path"]
