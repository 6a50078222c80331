"""Run ad hoc SQL queries against the store's tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from candlemill.sources.store import Store


def register_views(store: Store) -> None:
    """Register current snapshots of ``minute_bars``, ``live_bars`` and ``daily_closes`` as temporary views."""
    for name, df in store.tables().items():
        df.createOrReplaceTempView(name)


def run_sql(
    store: Store, statement: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run a Spark SQL query, with ``parameters`` bound to its ``:name`` markers.

    The statement is wrapped in parentheses, which is valid only for queries, so DDL and DML fail to parse.
    """
    register_views(store)
    return store.spark.sql(
        f"({statement.strip().removesuffix(';')}\n)", args=dict(parameters or {})
    )
