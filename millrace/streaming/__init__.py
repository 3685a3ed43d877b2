"""Continuous ingestion of files as they arrive (Structured Streaming)."""

__all__ = []
