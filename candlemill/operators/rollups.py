"""Aggregate one-minute bars into hourly, daily and custom time buckets.

All aggregates support map-side partial aggregation, so only one row per bucket and input partition is shuffled.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame

from candlemill.functions import exprs
from candlemill.functions.numbers import average_price, earliest, latest
from candlemill.functions.times import bucket_start, in_valid_years, utc_date
from candlemill.operators.bars import (
    Bars,
    filter_valid_years,
    select_measures,
    filter_by_open_date,
)
from candlemill.operators.stitching import distinct_live_bars
from candlemill.schemas import PRICE_COLUMNS, TAKER_VOLUME_COLUMNS, SUM_COLUMNS

_DAY_KEYS = (f"{utc_date('open_time')} AS date", "symbol")


def _aggregate_ohlcv(
    bars: DataFrame,
    group_keys: Sequence[str],
    sum_columns: Sequence[str],
    *extra_aggs: str,
) -> DataFrame:
    """Aggregate OHLC prices, column sums and VWAP per group. Each aggregate ignores nulls independently."""
    return bars.groupBy(*exprs(*group_keys)).agg(
        *exprs(
            f"{earliest('open')} AS open",
            "max(high) AS high",
            "min(low) AS low",
            f"{latest('close')} AS close",
            *(f"try_sum({name}) AS {name}" for name in sum_columns),
            f"{average_price('sum(quote_volume)', 'sum(volume)')} AS vwap",
            *extra_aggs,
        )
    )


def daily_ohlcv(bars: DataFrame) -> DataFrame:
    """Aggregate to one bar per UTC date and symbol. Drops invalid timestamps but does not deduplicate the input."""
    return _aggregate_ohlcv(
        select_measures(filter_valid_years(bars), *PRICE_COLUMNS, *SUM_COLUMNS),
        _DAY_KEYS,
        SUM_COLUMNS,
    )


def official_closes(bars: DataFrame) -> DataFrame:
    """Build official (non-provisional) daily table rows from archived bars."""
    return daily_ohlcv(bars).selectExpr("*", "false AS provisional")


def archive_closes(decoded_bars: DataFrame) -> DataFrame:
    """Build the official daily row for each archive, setting ``failure`` if any of its decoded rows failed.

    Bars outside the archive's ``file_date`` are excluded. A row with ``failure`` set only reports the error,
    and its aggregates must not be used.
    """
    matches_file_date = (
        f"{in_valid_years('open_time')} AND {utc_date('open_time')} = file_date"
    )
    bars = select_measures(
        decoded_bars.filter(f"failure IS NOT NULL OR {matches_file_date}"),
        *PRICE_COLUMNS,
        *SUM_COLUMNS,
        "file_date",
        "failure",
    )
    closes = _aggregate_ohlcv(
        bars, ("file_date AS date", "symbol"), SUM_COLUMNS, "max(failure) AS failure"
    )
    return closes.selectExpr("*", "false AS provisional")


def live_daily_ohlcv(live_bars: DataFrame, day: date | None = None) -> DataFrame:
    """Aggregate live bars, including the in-progress bar, into daily bars with a ``last_bar`` timestamp.

    Minutes present in both tiers are deduplicated. If ``day`` is None, all dates in the live tier are aggregated.
    """
    bars = select_measures(
        distinct_live_bars(filter_by_open_date(live_bars, day, day)),
        *PRICE_COLUMNS,
        *SUM_COLUMNS,
    )
    return _aggregate_ohlcv(bars, _DAY_KEYS, SUM_COLUMNS, "max(open_time) AS last_bar")


def resample(bars: DataFrame, bucket_widths: Collection[int] = (30,)) -> DataFrame:
    """Resample bars to each bucket width in minutes, labeled by bucket start. Empty buckets are omitted.

    All widths share one scan and one shuffle, and are partially aggregated while adjacent minutes are co-located.
    """
    if not bucket_widths or min(bucket_widths) < 1:
        raise ValueError("Widths must be one or more positive numbers of minutes.")
    sum_columns = (*SUM_COLUMNS, *TAKER_VOLUME_COLUMNS)
    explode_widths_expr = f"explode(array({', '.join(map(str, sorted(set(bucket_widths))))})) AS width_minutes"
    exploded_bars = select_measures(
        filter_by_open_date(bars), *PRICE_COLUMNS, *sum_columns
    ).selectExpr("*", explode_widths_expr)
    group_keys = (
        "width_minutes",
        f"{bucket_start('open_time', 'width_minutes')} AS bucket",
        "symbol",
    )
    return _aggregate_ohlcv(exploded_bars, group_keys, sum_columns).withColumnRenamed(
        "bucket", "open_time"
    )


def hourly_vwap(bars: Bars, start_date: date) -> DataFrame:
    """Compute VWAP, dollar volume and trade count per symbol and UTC hour from ``start_date`` onward."""
    return (
        select_measures(filter_by_open_date(bars, start_date), *SUM_COLUMNS)
        .groupBy(*exprs("symbol", f"{bucket_start('open_time', 60)} AS hour"))
        .agg(
            *exprs(
                "try_divide(sum(quote_volume), sum(volume)) AS vwap",
                "sum(quote_volume) AS dollar_volume",
                "try_sum(num_trades) AS trades",
            )
        )
    )
