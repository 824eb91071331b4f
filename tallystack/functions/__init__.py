"""Column expressions: text, parsing, labels and quantiles.

All of them are built from Spark SQL functions, so they run inside
whole-stage code generation rather than in Python.
"""
