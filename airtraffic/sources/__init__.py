"""Data sources and sinks: input datasets, landed responses, catalog tables and scratch storage."""
