"""Check every built-in query that has a reference DuckDB statement against that statement's result."""

from __future__ import annotations

import pytest

from candlemill.queries import (
    analytics,
    health,
    ingest,
    rollups,
    series,
    streams,
    symbols,
    universe,
)
from tests.comparing import assert_same_table, run_sql

STATEMENTS = {
    getattr(module, constant.removesuffix("_SQL").lower()): statement
    for module in (
        analytics,
        health,
        ingest,
        rollups,
        series,
        streams,
        symbols,
        universe,
    )
    for constant, statement in vars(module).items()
    if constant.endswith("_SQL")
}


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(query, result, dataset, data_dir):
    expected = run_sql(data_dir, STATEMENTS[query])
    assert dataset == "empty" or expected.num_rows > 0
    assert_same_table(result, expected)
