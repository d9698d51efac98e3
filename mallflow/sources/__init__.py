"""Readers and writers: Parquet tables, CSV profile exports, message streams."""
