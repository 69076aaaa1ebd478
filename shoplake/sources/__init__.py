"""Readers and writers: raw Parquet exports, CSV exports, landed JSON payloads,
catalog tables and JDBC databases."""
