"""Scalar functions implemented as Spark SQL expressions.

Every function takes and returns SQL expression strings, so one definition works with ``selectExpr``,
``where``, ``functions.expr`` and ``spark.sql``, and runs entirely in generated JVM code.
"""
