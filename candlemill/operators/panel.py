"""Daily panel of close and dollar volume per symbol, aligned to a shared calendar."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from datetime import date
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame

from candlemill.execution import broadcast_if_small, materialize
from candlemill.functions import exprs
from candlemill.functions.numbers import latest, log_return, simple_return
from candlemill.functions.times import date_literal, utc_date
from candlemill.operators.bars import (
    Bars,
    Symbols,
    filter_symbols,
    select_measures,
    filter_by_open_date,
)


def aggregate_symbol_days(
    bars: Bars, start_date: date | None = None, end_date: date | None = None
) -> DataFrame:
    """Aggregate bars by UTC date and symbol into ``dollar_volume`` (0 if all null) and the latest non-null ``close``."""
    return (
        select_measures(
            filter_by_open_date(bars, start_date, end_date), "close", "quote_volume"
        )
        .groupBy(*exprs(f"{utc_date('open_time')} AS date", "symbol"))
        .agg(
            *exprs(
                "coalesce(sum(quote_volume), 0) AS dollar_volume",
                f"{latest('close')} AS close",
            )
        )
    )


@dataclass(frozen=True)
class DailyPanel:
    """Daily rows per symbol, aggregated once from minute bars and materialized for reuse."""

    days: DataFrame

    @classmethod
    def from_bars(
        cls, bars: Bars, start_date: date | None = None, end_date: date | None = None
    ) -> DailyPanel:
        """Build a panel from the bars between ``start_date`` and ``end_date``, inclusive."""
        return cls(materialize(aggregate_symbol_days(bars, start_date, end_date)))

    def restricted(self, symbols: Symbols, start_date: date) -> DailyPanel:
        """Filter the panel to ``symbols`` from ``start_date`` onward, deriving the calendar from the remaining rows."""
        return DailyPanel(
            filter_symbols(self.days, symbols).filter(
                f"date >= {date_literal(start_date)}"
            )
        )

    @cached_property
    def calendar(self) -> list[int]:
        """Sorted day numbers on which any symbol has bars. Safe to collect: about 365 per year at any data size."""
        return sorted(
            row[0]
            for row in self.days.selectExpr("unix_date(date)").distinct().collect()
        )

    def calendar_between(self, start_day: int, end_day: int) -> list[int]:
        """Return the calendar's day numbers between ``start_day`` and ``end_day``, inclusive."""
        return self.calendar[
            bisect_left(self.calendar, start_day) : bisect_right(self.calendar, end_day)
        ]

    def lookup(self, table: pa.Table) -> DataFrame:
        """Convert a calendar-derived Arrow table to a DataFrame for joining to the panel, broadcast if small."""
        return broadcast_if_small(
            self.days.sparkSession.createDataFrame(table), table.num_rows
        )

    def returns(self) -> DataFrame:
        """Return the panel with ``simple_return`` and ``log_return`` relative to the calendar's ``previous_date``.

        If a symbol is missing a date, its next return is null. If all symbols are missing it, returns span the gap.
        """
        date_lookup = pa.table(
            {
                "date": pa.array(self.calendar, pa.date32()),
                "previous_date": pa.array([None, *self.calendar][:-1], pa.date32()),
            }
        )
        window = "OVER (PARTITION BY symbol ORDER BY date)"
        return (
            self.days.join(self.lookup(date_lookup), "date")
            .selectExpr(
                "*",
                f"if(lag(date) {window} = previous_date, lag(close) {window}, NULL) AS earlier",
            )
            .selectExpr(
                *self.days.columns,
                "previous_date",
                f"{simple_return('close', 'earlier')} AS simple_return",
                f"{log_return('close', 'earlier')} AS log_return",
            )
        )
