"""Readers and writers: Parquet tables, landed JSON lines, census payloads and publishing sinks."""
