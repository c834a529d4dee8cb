"""Table schemas and readers."""

from basketry.sources.tables import (
    MIGRATED_SCHEMAS,
    RAW_SCHEMAS,
    TABLE_NAMES,
    OrderTables,
    read_table,
    read_tables,
)

__all__ = ["MIGRATED_SCHEMAS", "RAW_SCHEMAS", "TABLE_NAMES", "OrderTables", "read_table", "read_tables"]
