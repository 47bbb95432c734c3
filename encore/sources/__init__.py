"""Readers and writers: landed tables, CSV/Parquet files, JDBC, broker log."""
