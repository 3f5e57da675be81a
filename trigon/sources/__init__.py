"""Readers and writers: parquet tables, edge-list lines and text batches."""
