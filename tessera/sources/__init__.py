"""Readers and writers: Parquet tables, CSV, documents, JDBC, stored pages."""
