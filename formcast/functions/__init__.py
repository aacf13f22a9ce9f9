"""Spark SQL expression builders.

Each function takes and returns SQL strings, for use in ``selectExpr``, ``filter`` or ``F.expr``.
The feature table contains thousands of expression nodes. SQL strings need one JVM call per
column, whereas ``Column`` objects need several calls per node.
"""
