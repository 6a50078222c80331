"""Queries for resampled bars and the daily table: rollups and the jobs that maintain them."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from candlemill.execution import materialize
from candlemill.functions.times import days_before, next_day, time_literal
from candlemill.operators import rollups
from candlemill.operators.quality import table_summary
from candlemill.plans import daily, publish, research
from candlemill.queries import symbols
from candlemill.queries.snapshot import (
    NOW,
    TODAY,
    YESTERDAY,
    create_empty_store,
    load_indexed_bars,
    minute_bars,
    create_seeded_store,
)
from candlemill.queries.sql_parts import (
    BARS,
    OHLCV,
    OPEN_DATE,
    STORED_DAILY,
    TAKER_SUMS,
    VALID_YEARS,
    VWAP,
    bucket_start_sql,
    live_daily_bars_sql,
    upsert_provisional_sql,
)
from candlemill.session import new_work_dir
from candlemill.sources.dataset import Dataset
from candlemill.sources.store import Store

_LIVE_TODAY = f"(SELECT * FROM live_bars WHERE {OPEN_DATE} = DATE '2025-01-10')"


def daily_ohlcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate minute bars to OHLCV and VWAP per symbol and UTC day."""
    return rollups.daily_ohlcv(minute_bars(spark, data_dir))


DAILY_OHLCV_SQL = f"SELECT date, symbol, {OHLCV}, {VWAP} FROM {BARS} WHERE {VALID_YEARS} GROUP BY date, symbol"


def live_daily_ohlcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return today's running daily bar for each symbol in the live tier."""
    return rollups.live_daily_ohlcv(Dataset(spark, data_dir)["live_bars"], TODAY)


LIVE_DAILY_OHLCV_SQL = f"SELECT * FROM {live_daily_bars_sql(_LIVE_TODAY)}"


def hourly_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly VWAP, dollar volume and trade count for the last seven days."""
    return rollups.hourly_vwap(
        load_indexed_bars(spark, data_dir), days_before(TODAY, 7)
    )


HOURLY_VWAP_SQL = f"""
SELECT symbol, {bucket_start_sql(60)} AS hour, sum(quote_volume) / nullif(sum(volume), 0) AS vwap,
    sum(quote_volume) AS dollar_volume, CAST(sum(num_trades) AS BIGINT) AS trades
FROM {BARS} WHERE date >= DATE '2025-01-03' GROUP BY 1, 2
"""


def _rebuild_resampled_bars(
    spark: SparkSession, data_dir: str, widths: list[int]
) -> DataFrame:
    location = new_work_dir(spark, "resampled")
    research.build_resampled(minute_bars(spark, data_dir), location, widths)
    return research.read_resampled(spark, location)


def _resampled_sql(minutes: int) -> str:
    return f"""
SELECT {bucket_start_sql(minutes)} AS open_time, symbol, {OHLCV}, {TAKER_SUMS}, {VWAP}
FROM {BARS} WHERE {VALID_YEARS} GROUP BY 1, 2
"""


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the 30-minute table from the full history."""
    return _rebuild_resampled_bars(spark, data_dir, [30]).drop("width_minutes")


RESAMPLE_BARS_SQL = _resampled_sql(30)


def resample_multi_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five-minute, hourly, four-hour and weekly bars in a single pass over the history."""
    return _rebuild_resampled_bars(spark, data_dir, [5, 60, 240, 10_080])


RESAMPLE_MULTI_WIDTH_SQL = " UNION ALL ".join(
    f"SELECT {minutes} AS width_minutes, * FROM ({_resampled_sql(minutes)})"
    for minutes in (5, 60, 240, 10_080)
)


def build_daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the official daily table from the full history."""
    table = create_empty_store(spark).daily
    daily.build_daily_closes(minute_bars(spark, data_dir), table)
    return table.read()


BUILD_DAILY_CLOSES_SQL = f"SELECT *, false AS provisional FROM ({DAILY_OHLCV_SQL})"


def materialize_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily and 30-minute tables and return summary statistics for each written table."""
    daily_summary = table_summary(build_daily_closes(spark, data_dir)).selectExpr(
        "'daily_closes' AS table_name", "*"
    )
    return daily_summary.unionByName(
        table_summary(resample_bars(spark, data_dir)).selectExpr(
            "'bars_30m' AS table_name", "*"
        )
    )


MATERIALIZE_ROLLUP_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS table_name, count(*) AS num_rows, count(DISTINCT symbol) AS symbols,
    count(DISTINCT {OPEN_DATE}) AS days, min(open_time) AS first_time, max(open_time) AS last_time
FROM ({_resampled_sql(minutes)})"""
    for name, minutes in (("daily_closes", 1_440), ("bars_30m", 30))
)


def upsert_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the last 14 days from history and return the daily table."""
    store = create_seeded_store(Dataset(spark, data_dir))
    daily.upsert_daily(store, YESTERDAY)
    return store.daily.read()


UPSERT_DAILY_SQL = f"""
WITH fresh AS (
    SELECT date, symbol, {OHLCV}, {VWAP}, false AS provisional FROM {BARS}
    WHERE {VALID_YEARS} AND file_date BETWEEN DATE '2024-12-27' AND DATE '2025-01-09' GROUP BY date, symbol)
SELECT * FROM fresh UNION ALL SELECT * FROM {STORED_DAILY} ANTI JOIN fresh USING (date, symbol)
"""


def upsert_provisional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert today's provisional close from the live tier and return the daily table."""
    store = create_seeded_store(Dataset(spark, data_dir))
    daily.upsert_provisional(store, TODAY, NOW)
    return store.daily.read()


UPSERT_PROVISIONAL_SQL = upsert_provisional_sql(_LIVE_TODAY)


def daily_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily table after the scheduled job loads late-arriving archives and marks their days official."""
    dataset = Dataset(spark, data_dir)
    store = create_seeded_store(dataset)
    daily.daily_update(
        store, dataset["day_archives"], dataset["archive_checksums"], TODAY
    )
    return store.daily.read()


def midnight_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily table after closing today, first provisionally and then from the available archives."""
    dataset = Dataset(spark, data_dir)
    store = create_seeded_store(dataset)
    daily.midnight_rollover(
        store, dataset["day_archives"], dataset["archive_checksums"], TODAY
    )
    return store.daily.read()


def keep_daily_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the daily table at its fixed path after the evening update, provisional close and next update."""
    dataset = Dataset(spark, data_dir)
    path = f"{new_work_dir(spark, 'outputs')}/{publish.DAILY_PATH}"
    store = Store(spark, new_work_dir(spark, "store"), dataset, daily_path=path)

    def run_update(run_date: date, run_time: time) -> None:
        archives = dataset["day_archives"].filter(
            f"landed_at <= {time_literal(datetime.combine(run_date, run_time))}"
        )
        daily.daily_update(store, archives, dataset["archive_checksums"], run_date)

    def read_snapshot(version: int) -> DataFrame:
        return materialize(
            spark.read.parquet(path).selectExpr(f"{version} AS edition", "*")
        )

    run_update(TODAY, time(23, 30))
    snapshots = read_snapshot(1)
    daily.upsert_provisional(store, TODAY, NOW)
    snapshots = snapshots.union(read_snapshot(2))
    run_update(next_day(TODAY), time(5))
    return snapshots.union(read_snapshot(3))


def publish_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored daily table, overwrite it with a rebuild of all outputs, and read the outputs back."""
    dataset = Dataset(spark, data_dir)
    location = new_work_dir(spark, "outputs")
    publish.publish_daily(dataset["daily_closes"], location)
    publish.publish_outputs(
        dataset["minute_bars"],
        dataset["coin_lists"],
        dataset["catalog_pages"],
        location,
    )
    return publish.read_outputs(spark, location)


PUBLISH_OUTPUTS_SQL = f"""
SELECT * FROM ({BUILD_DAILY_CLOSES_SQL})
JOIN (
    SELECT {OPEN_DATE} AS date, symbol, count(*) AS half_hours, CAST(sum(num_trades) AS BIGINT) AS half_hour_trades
    FROM ({RESAMPLE_BARS_SQL}) GROUP BY 1, 2) USING (date, symbol)
LEFT JOIN (SELECT symbol, coin FROM ({symbols.BUILD_SYMBOL_MAP_SQL}) WHERE is_reverse) USING (symbol)
"""
