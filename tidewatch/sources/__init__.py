"""Readers and writers: Parquet tables, raw receiver CSV (files or line tables), result sinks."""
