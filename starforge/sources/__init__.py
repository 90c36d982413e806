"""Readers and writers: HTTP, JSON, CSV, Parquet tables, the Spark catalog and JDBC."""
