"""Store health checks: coverage, freshness and data quality."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import coverage, quality
from candlemill.queries.snapshot import NOW, TODAY, minute_bars
from candlemill.queries.sql_parts import (
    BAR_SELECT_LIST,
    BARS,
    DISTINCT_BARS,
    FIRST_CLOSED_TICKS,
    OPEN_DATE,
    nan_to_null_sql,
    stitched_bars_sql,
    symbol_days_sql,
)
from candlemill.sources import legacy
from candlemill.sources.dataset import Dataset
from candlemill.sources.feed import decode_closed_ticks


def symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range and number of stored days for each symbol."""
    return coverage.symbol_coverage(minute_bars(spark, data_dir))


SYMBOL_COVERAGE_SQL = """
SELECT symbol, min(file_date) AS first_date, max(file_date) AS last_date, count(DISTINCT file_date) AS present_days
FROM minute_bars GROUP BY symbol
"""


def store_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report symbol and day counts for the history table, and the symbols missing yesterday's data."""
    return coverage.store_status(minute_bars(spark, data_dir), TODAY)


STORE_STATUS_SQL = f"""
SELECT count(*) AS symbols, CAST(coalesce(sum(last_date - first_date + 1), 0) AS BIGINT) AS span_days,
    CAST(coalesce(sum(present_days), 0) AS BIGINT) AS present_days, count(*) FILTER (is_behind) AS behind_count,
    coalesce(array_to_string((list(symbol || '=' || last_date ORDER BY symbol) FILTER (is_behind))[:20], ','), '')
        AS behind
FROM (SELECT *, last_date < DATE '2025-01-09' AS is_behind FROM ({SYMBOL_COVERAGE_SQL}))
"""


def missing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each stored symbol's missing dates since the first archive date."""
    return coverage.missing_dates(minute_bars(spark, data_dir), TODAY)


MISSING_DATES_SQL = """
SELECT symbol, CAST(unnest(range(DATE '2019-09-08', DATE '2025-01-10', INTERVAL 1 DAY)) AS DATE) AS missing_date
FROM (SELECT DISTINCT symbol FROM minute_bars)
EXCEPT SELECT symbol, file_date FROM minute_bars
"""


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row, symbol and day counts and the time range for the history, live and daily tables."""
    dataset = Dataset(spark, data_dir)
    table_names = ("minute_bars", "live_bars", "daily_closes")
    summaries = (
        quality.table_summary(dataset[name]).selectExpr(f"'{name}' AS table_name", "*")
        for name in table_names
    )
    return reduce(DataFrame.unionByName, summaries)


TABLE_SUMMARY_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS table_name, count(*) AS num_rows, count(DISTINCT symbol) AS symbols,
    count(DISTINCT {OPEN_DATE}) AS days, min(open_time) AS first_time, max(open_time) AS last_time
FROM (SELECT symbol, {time_expr} AS open_time FROM {name})"""
    for name, time_expr in (
        ("minute_bars", "open_time"),
        ("live_bars", "open_time"),
        ("daily_closes", "date::TIMESTAMP AT TIME ZONE 'UTC'"),
    )
)


def diagnose_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each symbol for stale live bars, lagging history and daily closes that are still provisional."""
    dataset = Dataset(spark, data_dir)
    return quality.diagnose_store(
        dataset["minute_bars"], dataset["live_bars"], dataset["daily_closes"], NOW
    )


DIAGNOSE_STORE_SQL = """
SELECT symbol, last_file_date, last_live_bar, last_official_date, coalesce(provisional_days, 0) AS provisional_days,
    coalesce(last_file_date < DATE '2025-01-09', true) AS is_behind,
    coalesce(last_live_bar < TIMESTAMPTZ '2025-01-10 23:48:00+00', true) AS is_stale
FROM (SELECT symbol, max(file_date) AS last_file_date FROM minute_bars GROUP BY symbol)
FULL JOIN (SELECT symbol, max(open_time) AS last_live_bar FROM live_bars GROUP BY symbol) USING (symbol)
FULL JOIN (
    SELECT symbol, max(date) FILTER (provisional IS NOT TRUE) AS last_official_date,
        count(*) FILTER (provisional) AS provisional_days
    FROM daily_closes GROUP BY symbol) USING (symbol)
"""


def live_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the live feed is stale or has low symbol coverage."""
    return quality.live_health(Dataset(spark, data_dir)["live_bars"], NOW)


LIVE_HEALTH_SQL = f"""
SELECT count(DISTINCT symbol) AS live_symbols, count(DISTINCT symbol) FILTER (is_today) AS symbols_today,
    symbols_today / nullif(live_symbols, 0) AS coverage, max(open_time) FILTER (is_today) AS newest_bar,
    (epoch_us(TIMESTAMPTZ '2025-01-10 23:58:00+00') - epoch_us(newest_bar)) / 6e7 AS age_minutes,
    coalesce(age_minutes > 10, true) AS is_stale, coalesce(coverage < 0.5, false) AS is_degraded
FROM (SELECT *, {OPEN_DATE} = DATE '2025-01-10' AS is_today FROM live_bars)
"""


def provisional_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count provisional rows on the daily table's six latest dates to check that they are being finalized."""
    return quality.provisional_audit(Dataset(spark, data_dir)["daily_closes"])


PROVISIONAL_AUDIT_SQL = """
SELECT date, count(*) AS num_rows, count(*) FILTER (provisional) AS provisional_rows,
    (SELECT count(DISTINCT date) FROM daily_closes WHERE provisional) AS provisional_days,
    (SELECT max(date) FROM daily_closes WHERE provisional) AS newest_provisional
FROM daily_closes GROUP BY date ORDER BY date DESC LIMIT 6
"""


def provisional_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative difference between each provisional close and the official close derived from history."""
    dataset = Dataset(spark, data_dir)
    return quality.provisional_drift(dataset["daily_closes"], dataset.history())


PROVISIONAL_DRIFT_SQL = f"""
SELECT date, symbol, {nan_to_null_sql("daily.close")} AS provisional_close, official.close AS official_close,
    provisional_close / nullif(official_close, 0) - 1 AS drift, official.dollar_volume IS NOT NULL AS can_finalize
FROM daily_closes daily LEFT JOIN {symbol_days_sql()} official USING (date, symbol) WHERE provisional
"""


def max_bar_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's largest gap between consecutive bars over the last two days and today."""
    dataset = Dataset(spark, data_dir)
    return quality.max_bar_gap(dataset["minute_bars"], dataset["live_bars"], TODAY)


MAX_BAR_GAP_SQL = f"""
SELECT symbol, count(*) AS bars, min(open_time) AS first_time, max(open_time) AS last_time,
    max(step) // 1000 AS max_gap_ms
FROM (SELECT *, epoch_us(open_time) - epoch_us(lag(open_time) OVER (PARTITION BY symbol ORDER BY open_time)) AS step
    FROM {stitched_bars_sql("2025-01-08")})
GROUP BY symbol
"""


def bar_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, incomplete and invalid bars per symbol."""
    return quality.bar_quality_audit(minute_bars(spark, data_dir))


BAR_QUALITY_AUDIT_SQL = f"""
SELECT symbol, count(*) AS num_rows, count(open_time) - count(DISTINCT open_time) AS repeated_rows,
    count(*) FILTER ({BAR_SELECT_LIST.replace(",", " IS NULL OR")} IS NULL) AS incomplete,
    count(*) FILTER (least(open, high, low, close) <= 0 OR greatest(open, low, close) > high
        OR least(open, high, close) < low) AS bad_price,
    count(*) FILTER (least(volume, quote_volume, taker_buy_base_volume, taker_buy_quote_volume, num_trades) < 0
        OR taker_buy_base_volume > volume OR taker_buy_quote_volume > quote_volume) AS bad_volume,
    count(*) FILTER (epoch_us(open_time) % 60000000 != 0 OR date != file_date
        OR epoch_us(close_time) - epoch_us(open_time) != 59999000) AS bad_time
FROM {BARS} GROUP BY symbol
"""


def feed_history_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed against archived history, counting missing bars and mismatched closes."""
    dataset = Dataset(spark, data_dir)
    return quality.feed_history_reconciliation(
        decode_closed_ticks(dataset["feed_messages"]), dataset.history()
    )


FEED_HISTORY_RECONCILIATION_SQL = f"""
SELECT symbol, {OPEN_DATE} AS date, count(*) FILTER (feed.close = archived.close) AS same_close,
    count(*) FILTER (seq IS NOT NULL AND file_date IS NOT NULL) - same_close AS other_close,
    count(*) - count(file_date) AS feed_only, count(*) - count(seq) AS history_only
FROM {FIRST_CLOSED_TICKS} feed FULL JOIN {DISTINCT_BARS} archived USING (symbol, open_time)
GROUP BY 1, 2 HAVING count(seq) > 0 AND count(file_date) > 0
"""


def bad_timestamp_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the symbols and days in the legacy store with timestamps outside the years 1900 to 9999."""
    return legacy.bad_timestamp_audit(Dataset(spark, data_dir)["store_files"])


def timestamp_type_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find legacy store files whose timestamp column type differs from the most common type."""
    return legacy.timestamp_type_audit(Dataset(spark, data_dir)["store_files"])
