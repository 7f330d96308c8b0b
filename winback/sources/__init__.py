"""Declared schemas, typed readers and writers, and the table store."""

from winback.sources.schemas import SCHEMAS, TABLE_NAMES
from winback.sources.tables import (Tables, load_tables, read_table,
                                    register_views, table_row_counts)

__all__ = ["SCHEMAS", "TABLE_NAMES", "Tables", "load_tables", "read_table",
           "register_views", "table_row_counts"]
