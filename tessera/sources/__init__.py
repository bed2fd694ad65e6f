"""Sources and sinks: declared schemas, table readers, catalog writers."""

from tessera.sources.readers import TableSet, read_csv, read_table, inline_table
from tessera.sources.schemas import SCHEMAS

__all__ = ["SCHEMAS", "TableSet", "read_csv", "read_table", "inline_table"]
