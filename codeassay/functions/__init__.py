"""Scalar column functions. Each takes and returns Columns, and runs in the JVM."""
