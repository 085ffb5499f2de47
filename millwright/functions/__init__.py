"""Builders for scalar and aggregate expressions.

These functions take and return Spark SQL strings, the same format that source contracts use for
their expressions. Use the results with `selectExpr`, `where` or `pyspark.sql.functions.expr`.
All expressions use only Spark built-in functions and are safe under ANSI mode.
"""
