"""Column-level building blocks, all built from Spark's own expressions (no Python UDFs)."""
