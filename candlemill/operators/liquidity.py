"""Per-symbol liquidity metrics and rankings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions import exprs
from candlemill.functions.numbers import average_price
from candlemill.functions.times import days_before
from candlemill.operators.bars import (
    Bars,
    Symbols,
    filter_symbols,
    select_measures,
    filter_by_open_date,
)
from candlemill.operators.ordering import SortOrder, add_row_numbers, rank_top_n
from candlemill.operators.panel import aggregate_symbol_days


def liquidity_sort_order() -> SortOrder:
    """Return sort keys for descending dollar volume, with symbol as a deterministic tiebreaker."""
    return [F.desc("dollar_volume"), "symbol"]


def liquidity_stats(
    bars: Bars, as_of: date, lookback_days: int = 20, symbols: Symbols = None
) -> DataFrame:
    """Compute dollar volume, VWAP and average daily dollar volume per symbol, for position sizing.

    The window covers ``as_of`` and the preceding ``lookback_days``. ``avg_daily_dv`` divides by ``lookback_days``
    regardless of how many dates have data, so a symbol with gaps is treated as less liquid.
    """
    window_bars = filter_symbols(
        filter_by_open_date(bars, days_before(as_of, lookback_days), as_of), symbols
    )
    return (
        select_measures(window_bars, "volume", "quote_volume")
        .groupBy("symbol")
        .agg(
            *exprs(
                "coalesce(sum(quote_volume), 0) AS dollar_volume",
                "sum(volume) AS volume",
            )
        )
        .selectExpr(
            "symbol",
            "dollar_volume",
            f"{average_price('dollar_volume', 'volume')} AS vwap",
            f"try_divide(dollar_volume, {int(lookback_days)}) AS avg_daily_dv",
        )
    )


def avg_daily_dollar_volume(bars: Bars) -> DataFrame:
    """Compute each symbol's mean daily dollar volume over the days on which it has bars."""
    return (
        aggregate_symbol_days(bars)
        .groupBy("symbol")
        .agg(*exprs("count(*) AS days", "avg(dollar_volume) AS avg_daily_dv"))
    )


def daily_liquidity_rank(bars: Bars) -> DataFrame:
    """Rank all symbols by dollar volume within each date."""
    ranked = add_row_numbers(
        aggregate_symbol_days(bars), ["date"], liquidity_sort_order(), "place"
    )
    return ranked.selectExpr(
        "date", "symbol", "dollar_volume", "close", "int(place) AS liquidity_rank"
    )


def top_dollar_volume(bars: Bars, day: date, limit: int = 10) -> DataFrame:
    """Return the top symbols by dollar volume on ``day``, with their trade count and last close."""
    totals = (
        select_measures(
            filter_by_open_date(bars, day, day), "close", "quote_volume", "num_trades"
        )
        .groupBy("symbol")
        .agg(
            *exprs(
                "sum(quote_volume) AS dollar_volume",
                "try_sum(num_trades) AS trades",
                "max_by(close, open_time) AS last_close",
            )
        )
    )
    return rank_top_n(totals, liquidity_sort_order(), limit)


def top_taker_ratio(
    bars: Bars, since: date, min_dollar_volume: float = 1e6, limit: int = 10
) -> DataFrame:
    """Return the top symbols by taker buy ratio among those with dollar volume above ``min_dollar_volume``."""
    liquid_symbols = (
        select_measures(
            filter_by_open_date(bars, since), "quote_volume", "taker_buy_quote_volume"
        )
        .groupBy("symbol")
        .agg(
            *exprs(
                "try_divide(sum(taker_buy_quote_volume), sum(quote_volume)) AS taker_buy_ratio",
                "sum(quote_volume) AS dollar_volume",
            )
        )
        .filter(F.col("dollar_volume") > min_dollar_volume)
    )
    return rank_top_n(liquid_symbols, [F.desc("taker_buy_ratio"), "symbol"], limit)
