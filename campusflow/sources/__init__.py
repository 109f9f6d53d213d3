"""Readers: text, CSV, JSON, Parquet, JDBC, catalog tables, file tables and the message log."""
