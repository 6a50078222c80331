"""Returns, volatility, order flow and descriptive statistics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlemill.functions.times import days_before
from candlemill.operators import models, peers, returns, statistics
from candlemill.operators.stitching import load_series
from candlemill.queries.snapshot import TODAY, load_indexed_bars, minute_bars
from candlemill.queries.sql_parts import (
    BARS,
    DISTINCT_BARS,
    LOG_RETURN,
    SIMPLE_RETURN,
    clean_bars_sql,
    panel_returns_sql,
    stitched_bars_sql,
    symbol_days_sql,
)
from candlemill.sources.dataset import Dataset


def _bar_returns_sql(partition_by: str = "symbol", condition: str = "true") -> str:
    return f"""(
    SELECT *, {SIMPLE_RETURN} AS simple_return, {LOG_RETURN} AS log_return FROM (
        SELECT *, lag(close) OVER (PARTITION BY {partition_by} ORDER BY open_time) AS earlier
        FROM {DISTINCT_BARS} WHERE {condition}))"""


def bar_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's simple and log return relative to the symbol's previous bar."""
    return returns.bar_returns(minute_bars(spark, data_dir))


BAR_RETURNS_SQL = (
    f"SELECT symbol, open_time, simple_return, log_return FROM {_bar_returns_sql()}"
)


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annualized volatility over a rolling 20-bar window."""
    return returns.rolling_volatility(minute_bars(spark, data_dir))


ROLLING_VOLATILITY_SQL = f"""
SELECT symbol, open_time,
    stddev_samp(log_return) OVER (PARTITION BY symbol ORDER BY open_time ROWS 19 PRECEDING) * sqrt(525600) AS ann_vol
FROM {_bar_returns_sql()}
"""


def top_latest_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 symbols by volatility of their latest 20 bars within the last two days."""
    return returns.top_latest_volatility(
        load_indexed_bars(spark, data_dir), days_before(TODAY, 2)
    )


TOP_LATEST_VOLATILITY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY ann_vol_pct DESC, symbol) AS INTEGER) AS place, * FROM (
    SELECT symbol, round(stddev_samp(log_return) * sqrt(525600) * 100, 2) AS ann_vol_pct FROM (
        SELECT * FROM {_bar_returns_sql(condition="date >= DATE '2025-01-08'")}
        QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY open_time DESC) <= 20)
    GROUP BY symbol HAVING count(log_return) >= 2)
QUALIFY place <= 15
"""


def daily_volatility_and_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realized volatility, taker buy ratio and trade count per symbol-day."""
    return returns.daily_volatility_and_flow(minute_bars(spark, data_dir))


DAILY_VOLATILITY_AND_FLOW_SQL = f"""
SELECT symbol, date, count(log_return) AS n_returns, stddev_samp(log_return) * sqrt(525600) AS realized_vol,
    sum(taker_buy_quote_volume) / nullif(sum(quote_volume), 0) AS taker_buy_ratio,
    CAST(sum(num_trades) AS BIGINT) AS trades
FROM {_bar_returns_sql("symbol, date")} GROUP BY symbol, date
"""


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily closes and returns, aligned to a calendar shared by all symbols."""
    return returns.daily_returns(minute_bars(spark, data_dir))


DAILY_RETURNS_SQL = f"SELECT symbol, date, close, simple_return, log_return FROM {panel_returns_sql(symbol_days_sql())}"


def annualized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's annualized volatility of daily simple returns over the full history."""
    return returns.annualized_volatility(daily_returns(spark, data_dir))


ANNUALIZED_VOLATILITY_SQL = f"""
SELECT symbol, count(simple_return) AS n_returns, stddev_samp(simple_return) * sqrt(252) AS ann_vol
FROM ({DAILY_RETURNS_SQL}) GROUP BY symbol
"""


def describe_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact descriptive statistics for each symbol's prices and volume."""
    return statistics.describe_bars(minute_bars(spark, data_dir))


DESCRIBE_BARS_SQL = f"""
SELECT symbol, measure, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
    quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
    max(value) AS max_value
FROM {BARS} UNPIVOT INCLUDE NULLS (value FOR measure IN (open, high, low, close, volume)) GROUP BY symbol, measure
"""


def approx_bar_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and tail quantiles of each symbol's close and dollar volume."""
    return statistics.approx_bar_quantiles(minute_bars(spark, data_dir))


def symbol_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each symbol's time range, last price, liquidity and order flow over the last 30 days plus live bars."""
    dataset = Dataset(spark, data_dir)
    return statistics.symbol_summary(
        load_series(
            dataset["minute_bars"], dataset["live_bars"], TODAY, lookback_days=30
        )
    )


SYMBOL_SUMMARY_SQL = f"""
SELECT symbol, count(*) AS bars, min(open_time) AS first_time, max(open_time) AS last_time,
    last(close ORDER BY open_time) AS last_close,
    last(quote_volume / nullif(volume, 0) ORDER BY open_time) AS last_vwap,
    coalesce(sum(quote_volume), 0) / count(DISTINCT date) AS avg_daily_dv,
    avg(taker_buy_quote_volume / nullif(quote_volume, 0)) AS avg_taker_ratio
FROM {clean_bars_sql(stitched_bars_sql("2024-12-11"))} GROUP BY symbol
"""


def order_flow_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the next minute's return on the current minute's taker buy imbalance for each symbol."""
    return models.order_flow_model(minute_bars(spark, data_dir))


ORDER_FLOW_MODEL_SQL = f"""
WITH bars AS (SELECT * FROM {DISTINCT_BARS} WHERE close > 0),
examples AS (
    SELECT bar.symbol, bar.taker_buy_quote_volume / bar.quote_volume - 0.5 AS x, ln(later.close / bar.close) AS y
    FROM bars bar JOIN bars later
        ON later.symbol = bar.symbol AND epoch_us(later.open_time) = epoch_us(bar.open_time) + 60000000
    WHERE bar.quote_volume > 0 AND bar.taker_buy_quote_volume IS NOT NULL)
SELECT symbol, count(*) AS n, CASE WHEN n >= 3 AND min(x) < max(x) THEN regr_slope(y, x) END AS slope,
    avg(y) - slope * avg(x) AS intercept, CASE WHEN slope IS NOT NULL AND min(y) < max(y) THEN corr(x, y) ^ 2 END AS r2
FROM examples GROUP BY symbol
"""


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the magnitude of each daily return in 2025 with a model trained on earlier years."""
    return models.volatility_forecast(
        minute_bars(spark, data_dir), date(2024, 12, 31)
    ).forecasts


def approx_correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's five most correlated peers. The search is approximate and may miss a few in a large market."""
    return peers.correlated_peers(minute_bars(spark, data_dir))


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all symbols by the correlation of their daily returns."""
    return peers.correlation_clusters(minute_bars(spark, data_dir))


CORRELATION_CLUSTERS_SQL = f"""
WITH RECURSIVE moves AS ({DAILY_RETURNS_SQL}),
links AS MATERIALIZED (
    SELECT a.symbol, b.symbol AS peer FROM moves a JOIN moves b USING (date)
    WHERE a.log_return IS NOT NULL AND b.log_return IS NOT NULL
    GROUP BY 1, 2 HAVING count(*) >= 20 AND nullif(corr(a.log_return, b.log_return), 'NaN'::DOUBLE) >= 0.7),
reached AS (
    SELECT DISTINCT symbol AS origin, symbol FROM moves
    UNION SELECT origin, peer FROM reached JOIN links USING (symbol))
SELECT origin AS symbol, min(reached.symbol) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY origin
"""
