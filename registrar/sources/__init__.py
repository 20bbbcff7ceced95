"""Reading and writing the registration tables."""

from registrar.sources.parquet import Tables, read_table, read_tables

__all__ = ["Tables", "read_table", "read_tables"]
