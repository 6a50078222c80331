"""Scalar SQL expression builders.

They take and return Spark SQL expression strings, so they compose freely, work in ``selectExpr``, ``where``
and ``spark.sql``, and send a whole expression to the JVM in one call.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expression strings to Columns for methods that need them, such as ``groupBy`` and ``agg``."""
    return [F.expr(expression) for expression in expressions]


def optimization_barrier(*columns: str) -> str:
    """Build a generator expression that emits one row with the given named columns.

    The optimiser inlines a regular column's expression into every filter that uses it, but not a generator's.
    """
    return f"inline(array(struct({', '.join(columns)})))"
