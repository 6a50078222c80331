"""Bar-level and daily returns and volatility."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions import exprs
from candlemill.functions.numbers import (
    CALENDAR_MINUTES,
    TRADING_DAYS,
    annualized,
    log_return,
    simple_return,
)
from candlemill.functions.times import utc_date
from candlemill.operators.bars import (
    Bars,
    deduplicate_bars,
    get_latest_bars,
    select_measures,
    filter_by_open_date,
)
from candlemill.operators.ordering import apply_rolling_window, rank_top_n
from candlemill.operators.panel import DailyPanel
from candlemill.schemas import BAR_KEY


def _with_returns(bars: DataFrame, window: str) -> DataFrame:
    return bars.selectExpr(
        "*", f"lag(close) OVER ({window}) AS previous_close"
    ).selectExpr(
        "*",
        f"{simple_return('close', 'previous_close')} AS simple_return",
        f"{log_return('close', 'previous_close')} AS log_return",
    )


def bar_returns(bars: DataFrame) -> DataFrame:
    """Compute each bar's simple and log return from the symbol's previous bar, regardless of time gaps."""
    returns = apply_rolling_window(deduplicate_bars(bars, "close"), 1, _with_returns)
    return returns.selectExpr(*BAR_KEY, "simple_return", "log_return")


def rolling_volatility(bars: DataFrame, window_size: int = 20) -> DataFrame:
    """Compute the annualized standard deviation of log returns over a rolling window of ``window_size`` bars.

    Partial windows need at least two returns. Bars with a null return still count toward the window size.
    """

    def with_volatility(df: DataFrame, window: str) -> DataFrame:
        stddev_expr = f"stddev_samp(log_return) OVER ({window} ROWS BETWEEN {window_size - 1} PRECEDING AND CURRENT ROW)"
        return _with_returns(df, window).selectExpr(
            "*", f"{annualized(stddev_expr, CALENDAR_MINUTES)} AS ann_vol"
        )

    return apply_rolling_window(
        deduplicate_bars(bars, "close"), window_size, with_volatility
    ).selectExpr(*BAR_KEY, "ann_vol")


def top_latest_volatility(
    bars: Bars, start_date: date, window_size: int = 20, limit: int = 15
) -> DataFrame:
    """Return the top symbols by annualized volatility, in percent, over their last ``window_size`` bars."""
    latest_bars = get_latest_bars(
        select_measures(filter_by_open_date(bars, start_date), "close"), window_size + 1
    )
    volatility = (
        _with_returns(latest_bars, "PARTITION BY symbol ORDER BY open_time")
        .groupBy("symbol")
        .agg(
            *exprs(
                f"round({annualized('stddev_samp(log_return)', CALENDAR_MINUTES)} * 100, 2) AS ann_vol_pct"
            )
        )
        .filter("ann_vol_pct IS NOT NULL")
    )
    return rank_top_n(volatility, [F.desc("ann_vol_pct"), "symbol"], limit)


def daily_volatility_and_flow(bars: DataFrame) -> DataFrame:
    """Compute intraday realized volatility, taker buy ratio and trade count per symbol and UTC date."""
    bars_with_date = deduplicate_bars(
        bars, "close", "quote_volume", "taker_buy_quote_volume", "num_trades"
    ).selectExpr("*", f"{utc_date('open_time')} AS date")
    return (
        _with_returns(bars_with_date, "PARTITION BY symbol, date ORDER BY open_time")
        .groupBy("symbol", "date")
        .agg(
            *exprs(
                "count(log_return) AS n_returns",
                f"{annualized('stddev_samp(log_return)', CALENDAR_MINUTES)} AS realized_vol",
                "try_divide(sum(taker_buy_quote_volume), sum(quote_volume)) AS taker_buy_ratio",
                "try_sum(num_trades) AS trades",
            )
        )
    )


def daily_returns(bars: DataFrame) -> DataFrame:
    """Compute the daily close, simple return and log return on the calendar shared by all symbols."""
    return (
        DailyPanel.from_bars(bars)
        .returns()
        .selectExpr("symbol", "date", "close", "simple_return", "log_return")
    )


def annualized_volatility(
    returns: DataFrame, periods_per_year: int = TRADING_DAYS
) -> DataFrame:
    """Compute the count and annualized standard deviation of simple returns per symbol."""
    return returns.groupBy("symbol").agg(
        *exprs(
            "count(simple_return) AS n_returns",
            f"{annualized('stddev_samp(simple_return)', periods_per_year)} AS ann_vol",
        )
    )
