"""Readers and writers: Parquet tables, raw JSON and delimited files, TSV outputs and persisted state."""
