"""Sinks: keyed Parquet tables, JDBC tables and the console."""
