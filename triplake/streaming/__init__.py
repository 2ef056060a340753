"""Structured Streaming consumers of the ingest topic and bounded drains."""
