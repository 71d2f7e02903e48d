"""Scalar SQL expression builders.

Each function takes and returns Spark SQL expression strings. Rules and measures therefore read as plain SQL,
compose freely, and run as built-in expressions inside the JVM.
"""
