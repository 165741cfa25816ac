"""Declared schemas, table readers and partitioned table writers."""
