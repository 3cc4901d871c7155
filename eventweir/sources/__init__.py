"""Data sources and sinks: archives, topics, tables and scratch storage."""
