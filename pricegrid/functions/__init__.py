"""Column builders: calendar, supply-and-demand arithmetic and numeric helpers.

Every function returns a ``Column`` built from built-in Spark expressions, so
it stays inside whole-stage code generation.
"""
