"""Table readers, declared schemas, file round trips and partitioned writers."""

from tutorflow.sources.tables import SCHEMAS, read_table, table_path

__all__ = ["SCHEMAS", "read_table", "table_path"]
