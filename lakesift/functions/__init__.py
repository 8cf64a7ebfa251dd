"""Spark SQL expression builders for value-level logic.

Every builder takes and returns SQL strings for use in ``selectExpr``, ``where`` or ``F.expr``. A mapping of
fifty columns then needs one JVM call instead of thousands, and is evaluated with Spark's built-in functions.
"""
