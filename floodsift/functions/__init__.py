"""Scalar SQL expression builders.

Each function takes and returns Spark SQL expression strings, so evaluation stays in the JVM and a
projection over dozens of feature columns is passed to Spark in a single call.
"""
