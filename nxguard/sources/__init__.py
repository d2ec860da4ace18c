"""Readers and writers: Parquet tables, stored tables, text files and streams."""
