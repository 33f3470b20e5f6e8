"""Structured Streaming jobs: ingest dump lines, keep a current-product table, answer
scan lists and keep running grade counts, each resuming from its checkpoint."""

__all__ = []
