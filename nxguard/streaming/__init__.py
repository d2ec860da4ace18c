"""Structured Streaming jobs over the query-log message topic."""
