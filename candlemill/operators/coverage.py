"""Date coverage, gap detection and backfill planning for the bar history.

Every function that takes ``history`` also accepts its much smaller inventory and returns the same result.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from candlemill.execution import materialize
from candlemill.functions import exprs
from candlemill.functions.times import date_literal, days_before
from candlemill.operators.bars import filter_symbols
from candlemill.operators.symbols import create_symbol_df

# The first day for which the venue publishes archives of perpetual futures.
FIRST_ARCHIVE_DAY = date(2019, 9, 8)
# Archives arrive up to several days late, and not for all symbols at once, so this many days are rechecked.
CATCH_UP_DAYS = 14


def catch_up_start(today: date, window_days: int = CATCH_UP_DAYS) -> date:
    """Return the first day of the catch-up window, which ends yesterday and spans at least one day."""
    return days_before(today, max(window_days, 1))


def stored_symbols(history: DataFrame) -> DataFrame:
    """Return the distinct symbols in the history."""
    return history.select("symbol").distinct()


def stored_days(history: DataFrame) -> DataFrame:
    """Return the distinct (``symbol``, ``file_date``) pairs in the history."""
    return history.select("symbol", "file_date").distinct()


def symbol_coverage(history: DataFrame) -> DataFrame:
    """Return the first date, last date and number of stored days for each symbol."""
    return (
        stored_days(history)
        .groupBy("symbol")
        .agg(
            *exprs(
                "min(file_date) AS first_date",
                "max(file_date) AS last_date",
                "count(*) AS present_days",
            )
        )
    )


def store_status(history: DataFrame, today: date, max_reported: int = 20) -> DataFrame:
    """Return a one-row summary of the history's size and its stale symbols, whose data ends before yesterday.

    ``span_days`` counts from each symbol's first to its last day, including gaps; ``present_days`` counts
    only stored days. ``behind`` lists the first ``max_reported`` stale symbols with their last date.
    """
    is_stale = f"last_date < {date_literal(days_before(today, 1))}"
    coverage = materialize(symbol_coverage(history))
    stale_entries = "sort_array(collect_list(struct(symbol, concat(symbol, '=', string(last_date)) AS entry))).entry"
    stale_summary = (
        coverage.filter(is_stale)
        .orderBy("symbol")
        .limit(max_reported)
        .selectExpr(f"array_join({stale_entries}, ',')")
    )
    return coverage.selectExpr(
        "count(*) AS symbols",
        "coalesce(sum(datediff(last_date, first_date) + 1), 0) AS span_days",
        "coalesce(sum(present_days), 0) AS present_days",
        f"count_if({is_stale}) AS behind_count",
    ).withColumn("behind", stale_summary.scalar())


def holdings(
    history: DataFrame, start: date, end: date, listed_symbols: DataFrame | None = None
) -> DataFrame:
    """Summarize the stored data for each symbol in ``history`` or ``listed_symbols``.

    Each row has the symbol's bar count (``bars``), an ``is_listed`` flag, and an array of its stored dates in
    ``[start, end)`` (``present``). The array's size is bounded by the length of that range.
    """
    in_range = f"file_date >= {date_literal(start)} AND file_date < {date_literal(end)}"
    bar_count = "sum(num_rows)" if "num_rows" in history.columns else "count(*)"
    daily_counts = history.groupBy(
        *exprs("symbol", f"if({in_range}, file_date, NULL) AS day")
    ).agg(*exprs(f"{bar_count} AS bars", "false AS is_listed"))
    if listed_symbols is not None:
        daily_counts = daily_counts.unionByName(
            listed_symbols.selectExpr(
                "symbol", "date(NULL) AS day", "0L AS bars", "true AS is_listed"
            )
        )
    return daily_counts.groupBy("symbol").agg(
        *exprs(
            "sum(bars) AS bars",
            "bool_or(is_listed) AS is_listed",
            "collect_list(day) AS present",
        )
    )


def _repartition_for_explode(df: DataFrame) -> DataFrame:
    """Repartition ``holdings`` output, which fits in one task but explodes to thousands of dates per row.

    The partition key must differ from the existing one, or Spark would eliminate the shuffle as redundant.
    """
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *exprs("xxhash64(symbol)")
    )


def missing_days_expr(start_expr: str, end: date) -> str:
    """Build a SQL expression that explodes a ``holdings`` row into its missing dates in ``[start_expr, end)``."""
    expected_dates = f"sequence({start_expr}, {date_literal(days_before(end, 1))})"
    return f"explode(if({start_expr} < {date_literal(end)}, array_except({expected_dates}, present), NULL))"


def missing_dates(
    history: DataFrame,
    today: date,
    start: date = FIRST_ARCHIVE_DAY,
    symbol: str | None = None,
) -> DataFrame:
    """Return the missing dates from ``start`` through yesterday for each stored symbol, or only for ``symbol``."""
    if symbol is None:
        coverage = holdings(history, start, today)
    else:
        coverage = holdings(
            filter_symbols(history, [symbol]),
            start,
            today,
            create_symbol_df(history.sparkSession, [symbol]),
        )
    return _repartition_for_explode(coverage).selectExpr(
        "symbol", f"{missing_days_expr(date_literal(start), today)} AS missing_date"
    )


def backfill_plan(
    history: DataFrame,
    listed_symbols: DataFrame,
    today: date,
    start: date = FIRST_ARCHIVE_DAY,
    window_days: int = CATCH_UP_DAYS,
) -> DataFrame:
    """List the archives and checksum files to fetch for missing dates.

    Mode 'initial' covers ``listed_symbols`` from ``start``; mode 'daily' covers the stored symbols
    over the catch-up window. Today is always excluded because its archive does not exist yet.
    """
    window_start = catch_up_start(today, window_days)
    modes = f"stack(2, 'initial', {date_literal(start)}, is_listed, 'daily', {date_literal(window_start)}, bars > 0)"
    return (
        _repartition_for_explode(
            holdings(history, min(start, window_start), today, listed_symbols)
        )
        .selectExpr("symbol", "present", f"{modes} AS (mode, first_day, is_covered)")
        .filter("is_covered")
        .selectExpr(
            "mode", "symbol", f"{missing_days_expr('first_day', today)} AS file_date"
        )
        .selectExpr(
            "*",
            "concat(symbol, '/1m/', symbol, '-1m-', string(file_date), '.zip') AS archive_path",
        )
        .selectExpr("*", "concat(archive_path, '.CHECKSUM') AS checksum_path")
    )
