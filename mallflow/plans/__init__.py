"""Whole queries over a folder of tables (``<folder>/<name>.parquet``).

Every query function takes ``(spark, tables)`` and returns a DataFrame.
"""
