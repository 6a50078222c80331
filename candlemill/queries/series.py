"""Queries that read stored bars: scans, the live tier, stitched series, exports and ad hoc SQL."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlemill.functions.times import as_utc
from candlemill.operators import bars, matrix, stitching
from candlemill.plans import research
from candlemill.queries.snapshot import TODAY, minute_bars, create_seeded_store
from candlemill.queries.sql_parts import (
    BAR_SELECT_LIST,
    BARS,
    OPEN_DATE,
    STORED_DAILY,
    stitched_bars_sql,
)
from candlemill.schemas import BAR_COLUMNS
from candlemill.session import new_work_dir
from candlemill.sources.dataset import Dataset
from candlemill.sources.json_files import read_bar_records
from candlemill.sources.sql import run_sql


def scan_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one symbol's stored bars for December 2024."""
    return bars.scan_bars(
        minute_bars(spark, data_dir), ["ZORQAUSDT"], date(2024, 12, 1), date(2025, 1, 1)
    )


SCAN_BARS_SQL = """
SELECT * FROM minute_bars
WHERE symbol = 'ZORQAUSDT' AND file_date >= DATE '2024-12-01' AND file_date < DATE '2025-01-01'
"""


def scan_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 20 days of stored bars for a symbol list parsed from raw user input."""
    symbols = bars.parse_symbol_list(
        " zorqausdt, MIVROUSDT,,TulxeUsdt ,NOSUCHUSDT,ZORQAUSDT"
    )
    return bars.scan_lookback(minute_bars(spark, data_dir), TODAY, 20, symbols)


SCAN_PANEL_SQL = """
SELECT * FROM minute_bars
WHERE symbol IN ('ZORQAUSDT', 'MIVROUSDT', 'TULXEUSDT', 'NOSUCHUSDT')
    AND file_date BETWEEN DATE '2024-12-21' AND DATE '2025-01-09'
"""


def lookback_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 30 days of stored bars for all symbols."""
    return bars.scan_lookback(minute_bars(spark, data_dir), TODAY, 30)


LOOKBACK_SLICE_SQL = "SELECT * FROM minute_bars WHERE file_date BETWEEN DATE '2024-12-11' AND DATE '2025-01-09'"


def filter_valid_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored bars whose open time is within the valid year range for rollups."""
    return bars.filter_valid_years(minute_bars(spark, data_dir))


FILTER_VALID_YEARS_SQL = (
    f"SELECT * FROM minute_bars WHERE year({OPEN_DATE}) BETWEEN 1900 AND 9999"
)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the daily table to the current schema, treating rows with no ``provisional`` flag as official."""
    return bars.conform_daily(Dataset(spark, data_dir)["daily_closes"])


CONFORM_SCHEMA_SQL = f"SELECT * FROM {STORED_DAILY}"


def bar_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute VWAP, dollar volume and taker buy ratio for each stored bar."""
    return bars.bar_metrics(minute_bars(spark, data_dir))


BAR_METRICS_SQL = f"""
SELECT symbol, open_time, quote_volume / nullif(volume, 0) AS vwap, quote_volume AS dollar_volume,
    taker_buy_quote_volume / nullif(quote_volume, 0) AS taker_buy_ratio
FROM {BARS}
"""


def latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 20 stored bars for each symbol."""
    return bars.get_latest_bars(minute_bars(spark, data_dir)).selectExpr(
        "symbol", "recency", *BAR_COLUMNS
    )


LATEST_ROWS_SQL = f"""
SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY open_time DESC) AS INTEGER) AS recency, {BAR_SELECT_LIST}
FROM (SELECT DISTINCT * FROM minute_bars WHERE open_time IS NOT NULL) QUALIFY recency <= 20
"""


def live_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live tier numbered in collector order: closed bars by arrival, then the current bar."""
    return stitching.live_view(Dataset(spark, data_dir)["live_bars"])


LIVE_VIEW_SQL = f"""
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY tier = 'current', row_no) AS position, tier, {BAR_SELECT_LIST}
FROM live_bars
"""


def stitch_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all historical and live bars into one series per symbol."""
    dataset = Dataset(spark, data_dir)
    return stitching.load_series(dataset["minute_bars"], dataset["live_bars"], TODAY)


STITCH_BARS_SQL = f"SELECT * FROM {stitched_bars_sql()}"


def daily_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot daily closes to one array per date; ``daily_matrix_header`` maps array positions to symbols."""
    return matrix.build_daily_matrix(
        Dataset(spark, data_dir)["daily_closes"]
    ).rows.toDF("date", "closes")


DAILY_MATRIX_SQL = """
SELECT date, list(close ORDER BY symbol) AS closes
FROM (SELECT date, unnest((SELECT list(DISTINCT symbol) FROM daily_closes)) AS symbol
    FROM (SELECT DISTINCT date FROM daily_closes))
LEFT JOIN daily_closes USING (date, symbol) GROUP BY date
"""


def daily_matrix_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbol for each column of ``daily_matrix``."""
    return matrix.build_daily_matrix(Dataset(spark, data_dir)["daily_closes"]).header


DAILY_MATRIX_HEADER_SQL = """
SELECT symbol, row_number() OVER (ORDER BY symbol) AS column_no FROM (SELECT DISTINCT symbol FROM daily_closes)
"""


def export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the last 20 days and the live bars as JSON records, and read them back."""
    location = new_work_dir(spark, "export")
    research.export_json(create_seeded_store(Dataset(spark, data_dir)), location, TODAY)
    return read_bar_records(spark, location)


def _records_sql(relation: str, time_format: str) -> str:
    def column_sql(name: str) -> str:
        if name.endswith("_time"):
            return f"strftime({name} AT TIME ZONE 'UTC', '{time_format}') AS {name}"
        return (
            name
            if name == "num_trades"
            else f"CASE WHEN isfinite({name}) THEN {name} END AS {name}"
        )

    return f"SELECT symbol, {', '.join(map(column_sql, BAR_COLUMNS))} FROM {relation}"


EXPORT_JSON_SQL = _records_sql(stitched_bars_sql("2024-12-21"), "%Y-%m-%dT%H:%M:%SZ")


def export_current_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each symbol's current bar as JSON with full-precision timestamps, and read the records back."""
    location = new_work_dir(spark, "export")
    research.export_current_bars(
        create_seeded_store(Dataset(spark, data_dir)), location
    )
    return read_bar_records(spark, location)


EXPORT_CURRENT_BARS_SQL = _records_sql(
    "live_bars WHERE tier = 'current'", "%Y-%m-%dT%H:%M:%S.%g+00:00"
)


def sql_over_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a parameterised SQL query on the stored tables for each bar's close and VWAP since 2024."""
    statement = """
        SELECT symbol, open_time, close, try_divide(quote_volume, volume) AS vwap
        FROM minute_bars WHERE open_time >= :since
    """
    return run_sql(
        create_seeded_store(Dataset(spark, data_dir)),
        statement,
        {"since": as_utc(date(2024, 1, 1))},
    )


SQL_OVER_BARS_SQL = """
SELECT symbol, open_time, close, quote_volume / nullif(volume, 0) AS vwap
FROM minute_bars WHERE open_time >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
"""
