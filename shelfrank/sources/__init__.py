"""Readers and writers for listing files, Parquet tables, versioned stores and message streams."""
