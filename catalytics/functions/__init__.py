"""Shared expression builders that use only Spark's built-in functions.

They take and return Spark SQL strings. The same rule often applies to twenty columns, and a string
reaches the JVM in one call where a ``Column`` tree would need hundreds.
"""
