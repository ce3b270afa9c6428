"""Readers and writers: raw Parquet tables, the lake layers and JDBC."""
