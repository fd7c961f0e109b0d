"""Spark SQL expressions that decode, encode and parse message values inside the JVM.

Every function takes SQL expressions, usually column names, and returns one for ``F.expr`` or
``selectExpr``. A SQL string reaches the JVM in a single Py4J call. Building the same expressions
from ``Column`` objects would take hundreds of calls, repeated in every streaming micro-batch. Use
``sql.literal`` to embed Python values.
"""
