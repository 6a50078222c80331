"""Maintain each symbol's day-to-date bar as a running aggregate in Spark's state store.

Daily aggregates are updated incrementally by each micro-batch, so neither batches nor snapshots re-read earlier ticks.
The state also tracks the minutes already aggregated, to deduplicate replays and avoid double-counting the current bar.
A day is evicted from the state on the symbol's first tick after that day's snapshot.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, DecimalType, StructType

from candlemill.functions.numbers import average_price
from candlemill.functions.times import DAY_MILLIS, DAY_MINUTES, period_index
from candlemill.plans.daily import SNAPSHOT_LEAD
from candlemill.schemas import (
    BINARY,
    DOUBLE,
    LONG,
    PRICE_COLUMNS,
    STRING,
    SUM_COLUMNS,
    schema,
)

# Trade counts are summed in a wider type so that an extreme value cannot overflow and fail the stream.
_AGGREGATE_SCHEMA = schema(
    first_ms=LONG,
    last_ms=LONG,
    **dict.fromkeys((*PRICE_COLUMNS, "volume", "quote_volume"), DOUBLE),
    num_trades=DecimalType(38),
)
_STATE_SCHEMA = schema(
    seen_by=LONG,
    current=_AGGREGATE_SCHEMA,
    days=ArrayType(schema(total=_AGGREGATE_SCHEMA, minutes=BINARY)),
)
_OUTPUT_SCHEMA = StructType([*schema(symbol=STRING, day=LONG), *_AGGREGATE_SCHEMA])
_EMPTY_DAY_STATE = None, np.empty(0, np.int64)


class _DailyAggregate(NamedTuple):
    """OHLCV aggregate of same-day bars with distinct open times."""

    first_ms: int
    last_ms: int
    open: float
    high: float
    low: float
    close: float
    volume: float
    quote_volume: float
    num_trades: Decimal

    @classmethod
    def of(cls, bars: np.ndarray) -> _DailyAggregate:
        """Aggregate a non-empty array of bar records."""
        first = bars[bars["open_ms"].argmin()]
        last = bars[bars["open_ms"].argmax()]
        prices = first["open"], bars["high"].max(), bars["low"].min(), last["close"]
        values = (
            first["open_ms"],
            last["open_ms"],
            *prices,
            bars["volume"].sum(),
            bars["quote_volume"].sum(),
        )
        return cls(
            *(value.item() for value in values),
            Decimal(sum(bars["num_trades"].tolist())),
        )

    @property
    def day(self) -> int:
        """The bars' UTC date, in days since the Unix epoch."""
        return self.first_ms // DAY_MILLIS

    def merged(self, other: _DailyAggregate | None) -> _DailyAggregate:
        """Return this aggregate merged with ``other``. Their bars may interleave in time."""
        if other is None:
            return self
        first = min(self, other)
        last = max(self, other, key=lambda agg: agg.last_ms)
        prices = (
            first.open,
            max(self.high, other.high),
            min(self.low, other.low),
            last.close,
        )
        return _DailyAggregate(
            first.first_ms,
            last.last_ms,
            *prices,
            *(left + right for left, right in zip(self[-3:], other[-3:])),
        )


def _filter_relevant_ticks(ticks: pd.DataFrame) -> pd.DataFrame:
    """Keep each symbol's first ``closes`` tick per minute and last tick before each snapshot, in arrival order."""
    ticks = ticks.sort_values("seq")
    is_first_close = ticks["closes"] & ~ticks.duplicated(
        ["symbol", "open_ms", "closes"]
    )
    return ticks.assign(closes=is_first_close)[
        is_first_close | ~ticks.duplicated(["symbol", "seen_by"], keep="last")
    ]


class _SymbolState:
    """Running aggregation state for one symbol.

    Attributes:
        currents: Current bars, keyed by the first day whose snapshot they are visible to.
        days: Maps each day to the aggregate of its closed bars and their sorted open times.
    """

    def __init__(self, state: GroupState):
        self.currents: dict[int, _DailyAggregate] = {}
        self.days: dict[int, tuple[_DailyAggregate, np.ndarray]] = {}
        if state.exists:
            snapshot_day, current_bar, days = state.get
            self.currents[snapshot_day] = _DailyAggregate(*current_bar)
            for agg, deltas in days:
                self.days[_DailyAggregate(*agg).day] = (
                    _DailyAggregate(*agg),
                    np.frombuffer(deltas, np.int64).cumsum(),
                )

    def add(self, ticks: np.ndarray) -> set[int]:
        """Merge ticks in arrival order and return the days whose bars may have changed."""
        ticks = ticks[
            ticks["seen_by"] >= max(self.currents, default=ticks["seen_by"].min())
        ]
        changed_days = self._days_with_a_current_bar()
        for i in np.flatnonzero(np.diff(ticks["seen_by"], append=np.inf)):
            self.currents[int(ticks["seen_by"][i])] = _DailyAggregate.of(
                ticks[i : i + 1]
            )

        closed_ticks = ticks[ticks["closes"]]
        tick_days = closed_ticks["open_ms"] // DAY_MILLIS
        for day in np.unique(tick_days).tolist():
            agg, minutes = self.days.get(day, _EMPTY_DAY_STATE)
            if len(
                new_bars := closed_ticks[
                    (tick_days == day) & ~np.isin(closed_ticks["open_ms"], minutes)
                ]
            ):
                self.days[day] = _DailyAggregate.of(new_bars).merged(agg), np.union1d(
                    minutes, new_bars["open_ms"]
                )
                changed_days.add(day)
        return changed_days | self._days_with_a_current_bar()

    def at_snapshot(self, day: int) -> _DailyAggregate | None:
        """Return the aggregate of a changed day's closed bars, plus the current bar if it adds a minute to that day."""
        agg, minutes = self.days.get(day, _EMPTY_DAY_STATE)
        current_bar = self.currents[
            max(snapshot_day for snapshot_day in self.currents if snapshot_day <= day)
        ]
        return (
            current_bar.merged(agg)
            if current_bar.day == day and current_bar.first_ms not in minutes
            else agg
        )

    def stored(self) -> tuple:
        """Serialize to a ``_STATE_SCHEMA`` row. Minutes are delta-encoded, as near-constant deltas compress well."""
        snapshot_day = max(self.currents)
        open_days = (entry for day, entry in self.days.items() if day >= snapshot_day)
        days = [
            (tuple(agg), np.diff(minutes, prepend=0).tobytes())
            for agg, minutes in open_days
        ]
        return snapshot_day, tuple(self.currents[snapshot_day]), days

    def _days_with_a_current_bar(self) -> set[int]:
        return {
            bar.day
            for snapshot_day, bar in self.currents.items()
            if snapshot_day <= bar.day
        }


def _update_symbol_state(
    key: tuple[str], chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge a symbol's new ticks into its state and emit each affected day's aggregate as of that day's snapshot."""
    ticks = reduce(
        lambda acc, chunk: _filter_relevant_ticks(
            pd.concat([acc, chunk], ignore_index=True)
        ),
        chunks,
        None,
    )
    symbol_state = _SymbolState(state)
    changed_days = symbol_state.add(
        ticks.drop(columns="symbol").to_records(index=False).view(np.ndarray)
    )
    state.update(symbol_state.stored())
    if changed_days:
        rows = [
            (
                key[0],
                day,
                *(symbol_state.at_snapshot(day) or [None] * len(_AGGREGATE_SCHEMA)),
            )
            for day in changed_days
        ]
        yield pd.DataFrame(rows, columns=_OUTPUT_SCHEMA.names, dtype=object)


def running_daily_bars(ticks: DataFrame) -> DataFrame:
    """Return the daily bars updated by each micro-batch of a tick stream that includes ``received_at``.

    A bar covers the ticks that arrived before its day's snapshot: the first closed tick of each minute, plus the
    symbol's latest tick if that minute has no closed tick. It is therefore final from the snapshot time onward. A null
    ``last_bar`` retracts a row whose only bar was the current one. Each input partition pre-filters irrelevant ticks,
    which reduces a hot symbol to about one tick per minute.
    """
    snapshot_day_expr = period_index(
        f"received_at + INTERVAL {SNAPSHOT_LEAD.seconds} SECONDS", DAY_MINUTES
    )
    closes_expr = f"is_closed AND {snapshot_day_expr} <= {period_index('open_time', DAY_MINUTES)} AS closes"
    projected = ticks.selectExpr(
        "symbol",
        "seq",
        f"{snapshot_day_expr} AS seen_by",
        closes_expr,
        "unix_millis(open_time) AS open_ms",
        *PRICE_COLUMNS,
        *SUM_COLUMNS,
    )
    by_symbol = projected.mapInPandas(
        lambda chunks: map(_filter_relevant_ticks, chunks), projected.schema
    ).groupBy("symbol")
    return by_symbol.applyInPandasWithState(
        _update_symbol_state,
        _OUTPUT_SCHEMA,
        _STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    ).selectExpr(
        "date_from_unix_date(int(day)) AS date",
        *("symbol", *PRICE_COLUMNS, "volume", "quote_volume"),
        "try_cast(num_trades AS BIGINT) AS num_trades",
        f"{average_price('quote_volume', 'volume')} AS vwap",
        "timestamp_millis(last_ms) AS last_bar",
    )
