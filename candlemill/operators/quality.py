"""Read-only data quality checks for the stored bars, the live tier and the daily table."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame

from candlemill.execution import materialize
from candlemill.functions import exprs
from candlemill.functions.numbers import nan_to_null, simple_return
from candlemill.functions.times import (
    DAY_MINUTES,
    MINUTE_MICROS,
    as_utc,
    date_literal,
    days_before,
    in_date_range,
    period_index,
    time_literal,
    time_span,
    utc_date,
    utc_midnight,
)
from candlemill.operators.bars import (
    Bars,
    get_all_bars,
    deduplicate_bars,
    scan_lookback,
    select_measures,
)
from candlemill.operators.ordering import apply_rolling_window
from candlemill.operators.panel import aggregate_symbol_days
from candlemill.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    PRICE_COLUMNS,
    TAKER_VOLUME_COLUMNS,
    SUM_COLUMNS,
)

# The feed is stale when its latest bar is older than MAX_STALENESS, and degraded when the fraction of
# symbols with a bar today is below MIN_COVERAGE.
MAX_STALENESS = timedelta(minutes=10)
MIN_COVERAGE = 0.5

_BAR_LENGTH_MICROS = 59_999_000

# A row fails a check if any of its conditions is true. Comparisons with null do not count as failures.
_FAULT_CONDITIONS = {
    "incomplete": [f"{name} IS NULL" for name in BAR_COLUMNS],
    "bad_price": [
        f"{name} <= 0 OR {name} > high OR {name} < low" for name in PRICE_COLUMNS
    ],
    "bad_volume": [
        *(f"{name} < 0" for name in (*SUM_COLUMNS, *TAKER_VOLUME_COLUMNS)),
        "taker_buy_base_volume > volume",
        "taker_buy_quote_volume > quote_volume",
    ],
    "bad_time": [
        f"pmod(unix_micros(open_time), {MINUTE_MICROS}) != 0",
        f"{utc_date('open_time')} != file_date",
        f"unix_micros(close_time) != unix_micros(open_time) + {_BAR_LENGTH_MICROS}",
    ],
}


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _filter_to_date_range(bars: Bars, reference_df: DataFrame) -> DataFrame:
    """Filter bars to the inclusive ``date`` range of ``reference_df``, using literal bounds for predicate pushdown."""
    start_day, end_day = reference_df.selectExpr(
        "min(unix_date(date))", "max(unix_date(date))"
    ).first()
    if start_day is None:
        return get_all_bars(bars).limit(0)
    start_time, end_time = time_span(start_day, end_day)
    candidates = (
        bars if isinstance(bars, DataFrame) else bars.covering(start_day, end_day)
    )
    return candidates.filter(f"open_time >= {start_time} AND open_time <= {end_time}")


def bar_quality_audit(history: DataFrame) -> DataFrame:
    """Count total rows, duplicate rows and failures of each quality check per symbol.

    Distinct timestamps are counted exactly with an hourly bitmap (one bit per minute), so only about 1/60 of the
    rows are shuffled. Timestamps that are not minute-aligned get separate bitmaps.
    """
    fault_exprs = {
        name: f"count_if({' OR '.join(conditions)}) AS {name}"
        for name, conditions in _FAULT_CONDITIONS.items()
    }
    minute_bit = f"shiftleft(1L, int(pmod({period_index('open_time', 1)}, 60)))"
    hourly_counts = (
        select_measures(history, "file_date", *BAR_COLUMNS[1:])
        .groupBy(
            *exprs(
                "symbol",
                period_index("open_time", 60),
                f"pmod(unix_micros(open_time), {MINUTE_MICROS})",
            )
        )
        .agg(
            *exprs(
                "count(*) AS num_rows",
                f"count(open_time) - coalesce(bit_count(bit_or({minute_bit})), 0) AS repeated_rows",
                *fault_exprs.values(),
            )
        )
    )
    count_cols = ["num_rows", "repeated_rows", *fault_exprs]
    return hourly_counts.groupBy("symbol").agg(
        *exprs(*(f"sum({name}) AS {name}" for name in count_cols))
    )


def max_bar_gap(
    history: DataFrame, live: DataFrame, today: date, lookback_days: int | None = 2
) -> DataFrame:
    """Return each symbol's largest interval between bars in recent history and the live tier; 60,000 ms means no gaps."""

    def add_step_ms(df: DataFrame, window_spec: str) -> DataFrame:
        previous_micros = f"unix_micros(lag(open_time) OVER ({window_spec}))"
        return df.selectExpr(
            "*", f"(unix_micros(open_time) - {previous_micros}) div 1000 AS step_ms"
        )

    bar_times = deduplicate_bars(
        _union_by_name(scan_lookback(history, today, lookback_days), live)
    )
    return (
        apply_rolling_window(bar_times, 1, add_step_ms)
        .groupBy("symbol")
        .agg(
            *exprs(
                "count(*) AS bars",
                "min(open_time) AS first_time",
                "max(open_time) AS last_time",
                "max(step_ms) AS max_gap_ms",
            )
        )
    )


def table_summary(df: DataFrame) -> DataFrame:
    """Return one row with the exact row, symbol and day counts and the time range of a bar or daily table."""
    time_expr = "open_time" if "open_time" in df.columns else utc_midnight("date")
    return (
        df.groupBy(
            *exprs("symbol", f"{period_index(time_expr, DAY_MINUTES)} AS day_no")
        )
        .agg(
            *exprs(
                "count(*) AS num_rows",
                f"min({time_expr}) AS first_time",
                f"max({time_expr}) AS last_time",
            )
        )
        .selectExpr(
            "coalesce(sum(num_rows), 0) AS num_rows",
            "count(DISTINCT symbol) AS symbols",
            "count(DISTINCT day_no) AS days",
            "min(first_time) AS first_time",
            "max(last_time) AS last_time",
        )
    )


def live_health(
    live: DataFrame, now: datetime, max_staleness: timedelta = MAX_STALENESS
) -> DataFrame:
    """Return one row reporting the feed's freshness (``is_stale``) and symbol coverage (``is_degraded``)."""
    today = as_utc(now).date()
    return (
        live.groupBy("symbol")
        .agg(
            *exprs(
                f"max(if({in_date_range('open_time', today, today)}, open_time, NULL)) AS last_bar"
            )
        )
        .selectExpr(
            "count(*) AS live_symbols",
            "count(last_bar) AS symbols_today",
            "try_divide(count(last_bar), count(*)) AS coverage",
            "max(last_bar) AS newest_bar",
        )
        .selectExpr(
            "*",
            f"(unix_micros({time_literal(now)}) - unix_micros(newest_bar)) / {MINUTE_MICROS} AS age_minutes",
            f"coalesce(newest_bar < {time_literal(now - max_staleness)}, true) AS is_stale",
            f"coalesce(coverage < {MIN_COVERAGE}, false) AS is_degraded",
        )
    )


def diagnose_store(
    history: DataFrame,
    live: DataFrame,
    daily: DataFrame,
    now: datetime,
    max_staleness: timedelta = MAX_STALENESS,
) -> DataFrame:
    """Report high-water marks for each symbol in any of the three tables, flagging lagging history and stale live data."""
    yesterday = days_before(as_utc(now).date(), 1)
    combined = _union_by_name(
        history.selectExpr("symbol", "file_date"),
        live.selectExpr("symbol", "open_time"),
        daily.selectExpr("symbol", "date", "provisional"),
    )
    return combined.groupBy("symbol").agg(
        *exprs(
            "max(file_date) AS last_file_date",
            "max(open_time) AS last_live_bar",
            "max(if(provisional, NULL, date)) AS last_official_date",
            "count_if(provisional) AS provisional_days",
            f"coalesce(max(file_date) < {date_literal(yesterday)}, true) AS is_behind",
            f"coalesce(max(open_time) < {time_literal(now - max_staleness)}, true) AS is_stale",
        )
    )


def provisional_audit(daily: DataFrame, num_dates: int = 6) -> DataFrame:
    """Count total and provisional rows on the latest dates, along with the overall number of provisional dates.

    Recent dates should reach zero provisional rows within a day or two; otherwise the daily update is stuck.
    """
    daily_counts = daily.groupBy("date").agg(
        *exprs("count(*) AS num_rows", "count_if(provisional) AS provisional_rows")
    )
    # Unpartitioned windows are safe here: there is only one row per calendar date.
    with_totals = daily_counts.selectExpr(
        "*",
        "count_if(provisional_rows > 0) OVER () AS provisional_days",
        "max(if(provisional_rows > 0, date, NULL)) OVER () AS newest_provisional",
    )
    return with_totals.orderBy("date", ascending=False).limit(num_dates)


def provisional_drift(daily: DataFrame, history: Bars) -> DataFrame:
    """Compute each provisional close's drift from the current close in history, and whether it can be finalized."""
    provisional = daily.filter("provisional").selectExpr(
        "date", "symbol", f"{nan_to_null('close')} AS provisional_close"
    )
    official = aggregate_symbol_days(
        _filter_to_date_range(history, provisional)
    ).selectExpr("date", "symbol", "close AS official_close", "true AS has_bars")
    return provisional.join(official, ["date", "symbol"], "left").selectExpr(
        "* EXCEPT (has_bars)",
        f"{simple_return('provisional_close', 'official_close')} AS drift",
        "has_bars IS NOT NULL AS can_finalize",
    )


def feed_history_reconciliation(closed_ticks: DataFrame, history: Bars) -> DataFrame:
    """Count matching, mismatched, feed-only and history-only bars for each symbol-day present in both sources.

    The first closed tick of each minute is used as the feed's bar. History is scanned only over the feed's date range.
    """
    feed_ticks = materialize(
        closed_ticks.selectExpr(
            *BAR_KEY, f"{utc_date('open_time')} AS date", "seq", "close AS feed_close"
        )
    )
    stored_bars = _filter_to_date_range(history, feed_ticks).selectExpr(
        *BAR_KEY, "close AS stored_close", "true AS is_stored"
    )
    reconciled = (
        _union_by_name(feed_ticks, stored_bars)
        .groupBy(*BAR_KEY)
        .agg(
            *exprs(
                "count(seq) > 0 AS in_feed",
                "count(is_stored) > 0 AS in_history",
                "coalesce(min_by(feed_close, seq) = max(stored_close), false) AS agrees",
            )
        )
    )
    return (
        reconciled.groupBy(*exprs("symbol", f"{utc_date('open_time')} AS date"))
        .agg(
            *exprs(
                "count_if(agrees) AS same_close",
                "count_if(in_feed AND in_history AND NOT agrees) AS other_close",
                "count_if(NOT in_history) AS feed_only",
                "count_if(NOT in_feed) AS history_only",
            )
        )
        .filter("same_close + other_close + least(feed_only, history_only) > 0")
    )
