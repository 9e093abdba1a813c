"""Reading raw extracts and writing marts, files, databases and HTTP endpoints."""

from credere.sources.tables import load_table, read_table

__all__ = ["load_table", "read_table"]
