"""Spark SQL expression builders.

They take and return SQL strings, so they compose inside array lambdas and need no JVM
calls. Use them with ``selectExpr``, ``where`` or ``pyspark.sql.functions.expr``.
"""
