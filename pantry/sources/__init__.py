"""Readers and writers: parquet tables, JSON Lines dumps, saved lookup responses,
scan lists, JSON Lines and JSON-document exports."""
