"""Data sources and sinks: landed feeds, stored tables, the catalog archive and scratch storage."""
