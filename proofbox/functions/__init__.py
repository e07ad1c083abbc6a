"""Shared column rules, all built from JVM-side Spark functions (no Python UDFs)."""
