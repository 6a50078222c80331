"""Pivot the daily table into a date-by-symbol matrix. Intended for output only; analytics use the long format."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions import exprs
from candlemill.functions.times import date_literal
from candlemill.operators.ordering import add_row_numbers
from candlemill.schemas import PRICE_COLUMNS, SUM_COLUMNS

DAILY_MEASURES = (*PRICE_COLUMNS, *SUM_COLUMNS, "vwap")
COLUMNS_PER_CHUNK = 10_000


class DailyMatrix(NamedTuple):
    """``header`` maps each ``symbol`` to a 1-based ``column_no``; ``rows`` has a ``cells`` array per ``date``."""

    header: DataFrame
    rows: DataFrame


def _select_cells(
    daily: DataFrame, measure: str, start: date | None, end: date | None
) -> DataFrame:
    if measure not in DAILY_MEASURES:
        raise ValueError(
            f"Unknown measure {measure!r}; choose one of {', '.join(DAILY_MEASURES)}."
        )
    if start is not None:
        daily = daily.filter(f"date >= {date_literal(start)}")
    if end is not None:
        daily = daily.filter(f"date <= {date_literal(end)}")
    return daily.selectExpr("date", "symbol", f"double({measure}) AS value")


def _null_array_expr(count: str) -> str:
    return f"array_repeat(double(NULL), int({count}))"


def _merge_chunks(chunks: DataFrame, *keys: str) -> DataFrame:
    """Concatenate the ``cells`` arrays per key, each starting at its ``column_no``, and fill gaps with nulls."""
    gap_size = "if(i = 0, 0, piece.column_no - pieces[i - 1].column_no - size(pieces[i - 1].cells))"
    return (
        chunks.groupBy(*exprs(*keys))
        .agg(*exprs("sort_array(collect_list(struct(column_no, cells))) AS pieces"))
        .selectExpr(
            "date",
            "pieces[0].column_no AS column_no",
            f"flatten(transform(pieces, (piece, i) -> concat({_null_array_expr(gap_size)}, piece.cells))) AS cells",
        )
    )


def build_daily_matrix(
    daily: DataFrame,
    measure: str = "close",
    start: date | None = None,
    end: date | None = None,
    columns_per_chunk: int = COLUMNS_PER_CHUNK,
) -> DailyMatrix:
    """Build one array per date from ``start`` through ``end``, with a cell for each symbol in sorted order.

    Missing values are null and are not forward-filled. Cells are sorted and padded in chunks of bounded
    width, so the final task for each date only has to concatenate the finished chunks.
    """
    cells = _select_cells(daily, measure, start, end)
    header = add_row_numbers(
        cells.select("symbol").distinct(), [], ["symbol"], "column_no"
    )
    indexed_cells = cells.join(header, "symbol").selectExpr(
        "date", "column_no", "array(value) AS cells"
    )
    chunks = _merge_chunks(
        indexed_cells, "date", f"column_no div {int(columns_per_chunk)}"
    )
    padded_cells = f"concat({_null_array_expr('column_no - 1')}, cells, {_null_array_expr('width - column_no + 1 - size(cells)')})"
    rows = _merge_chunks(chunks, "date").withColumn(
        "width", header.selectExpr("count(*)").scalar()
    )
    return DailyMatrix(header, rows.selectExpr("date", f"{padded_cells} AS cells"))


def pivot_daily(
    daily: DataFrame,
    symbols: Sequence[str],
    measure: str = "close",
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Pivot a daily measure to one row per date and one column for each of the given symbols."""
    cells = _select_cells(daily, measure, start, end)
    return (
        cells.groupBy("date")
        .pivot("symbol", list(dict.fromkeys(symbols)))
        .agg(F.max("value"))
    )
