"""Scalar expression builders. Each takes and returns Spark SQL strings, for use in DataFrame code and SQL functions."""
