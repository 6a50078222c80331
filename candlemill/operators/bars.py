"""Filter, clean and enrich one-minute bars."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlemill import schemas
from candlemill.functions.numbers import nan_to_null
from candlemill.functions.times import (
    date_literal,
    day_number,
    days_before,
    in_valid_years,
    normalize_epoch,
    in_date_range,
)
from candlemill.operators.ordering import top_per_group
from candlemill.schemas import BAR_DOUBLE_COLUMNS, BAR_KEY, BAR_TIMESTAMP_COLUMNS


class TimeIndexed(Protocol):
    """Bars with an inventory, such as a store's history, which lets time-range operators prune partitions."""

    def read(self) -> DataFrame:
        """Return all bars."""

    def covering(self, first: int | None, last: int | None) -> DataFrame:
        """Read the date partitions containing all bars that open on day numbers ``first`` through ``last``."""


Bars = DataFrame | TimeIndexed
Symbols = Collection[str] | DataFrame | None


def get_all_bars(bars: Bars) -> DataFrame:
    """Return all bars as a DataFrame, with no time filter."""
    return bars if isinstance(bars, DataFrame) else bars.read()


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform ``df`` to ``schema``. Missing columns and failed casts become null; extra columns are dropped."""
    input_columns = set(df.columns)
    source_exprs = {
        name: name if name in input_columns else "NULL" for name in schema.names
    }
    return df.selectExpr(
        *(
            f"try_cast({source_exprs[field.name]} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        )
    )


def conform_daily(df: DataFrame) -> DataFrame:
    """Conform ``df`` to the daily schema. Rows that predate the ``provisional`` flag are treated as official."""
    return conform_schema(df, schemas.DAILY_CLOSES).fillna({"provisional": False})


def normalize_epochs(
    df: DataFrame, columns: Collection[str] = BAR_TIMESTAMP_COLUMNS
) -> DataFrame:
    """Convert integer columns that mix epoch milliseconds and microseconds to timestamps."""
    return df.withColumns({name: F.expr(normalize_epoch(name)) for name in columns})


def filter_valid_years(bars: DataFrame) -> DataFrame:
    """Keep bars dated 1900 to 9999. Bars with a null ``open_time`` are dropped."""
    return bars.filter(in_valid_years("open_time"))


def select_measures(bars: DataFrame, *columns: str) -> DataFrame:
    """Select ``symbol``, ``open_time`` and the given columns, replacing NaN with null."""
    measure_exprs = (
        f"{nan_to_null(name)} AS {name}" if name in BAR_DOUBLE_COLUMNS else name
        for name in columns
    )
    return bars.selectExpr(*BAR_KEY, *measure_exprs)


def filter_by_open_date(
    bars: Bars, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Keep bars that open on UTC dates ``first`` through ``last``. Bars with a null ``open_time`` are always dropped."""
    if (first or last) and not isinstance(bars, DataFrame):
        bars = bars.covering(first and day_number(first), last and day_number(last))
    return get_all_bars(bars).filter(in_date_range("open_time", first, last))


def deduplicate_bars(bars: DataFrame, *columns: str) -> DataFrame:
    """Select the given measures and deduplicate on the bar key, dropping bars with a null ``open_time``."""
    return select_measures(filter_by_open_date(bars), *columns).dropDuplicates(
        list(BAR_KEY)
    )


def parse_symbol_list(text: str) -> list[str]:
    """Parse a comma-separated string into a sorted list of distinct, uppercase symbols."""
    return sorted({symbol.strip().upper() for symbol in text.split(",")} - {""})


def filter_symbols(df: DataFrame, symbols: Symbols) -> DataFrame:
    """Filter by a list of symbols (pushed down to the scan) or a DataFrame of them. None keeps all rows."""
    if symbols is None:
        return df
    if isinstance(symbols, DataFrame):
        return df.join(symbols, "symbol", "left_semi").selectExpr(*df.columns)
    return df.filter(
        F.col("symbol").isin([symbols] if isinstance(symbols, str) else list(symbols))
    )


def scan_bars(
    history: DataFrame,
    symbols: Symbols = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Scan bars with ``file_date`` in ``[start, end)``, pruning all other partitions."""
    if start is not None:
        history = history.filter(f"file_date >= {date_literal(start)}")
    if end is not None:
        history = history.filter(f"file_date < {date_literal(end)}")
    return filter_symbols(history, symbols)


def scan_lookback(
    history: DataFrame,
    today: date,
    lookback_days: int | None = None,
    symbols: Symbols = None,
) -> DataFrame:
    """Scan the partitions for the ``lookback_days`` days before ``today``. None is unbounded; 0 returns no rows."""
    start = None if lookback_days is None else days_before(today, lookback_days)
    return scan_bars(history, symbols, start, today)


def get_latest_bars(bars: DataFrame, count: int = 20) -> DataFrame:
    """Return the latest ``count`` distinct bars per symbol, with ``recency`` 1 for the most recent.

    Each input partition is first reduced to its latest timestamps, so most of the history is never shuffled,
    and heavily duplicated bars stay spread across partitions until they are deduplicated.
    """
    candidates = (
        filter_by_open_date(bars)
        .selectExpr("*", "spark_partition_id() AS _salt")
        .selectExpr(
            "*",
            "dense_rank() OVER (PARTITION BY symbol, _salt ORDER BY open_time DESC) AS _age",
        )
        .filter(f"_age <= {int(count)}")
        .drop("_salt", "_age")
        .dropDuplicates(list(BAR_KEY))
    )
    return top_per_group(
        candidates, ["symbol"], [F.desc("open_time")], count, "recency"
    )


def bar_metrics(bars: DataFrame) -> DataFrame:
    """Compute VWAP, dollar volume and taker buy ratio for each bar."""
    return select_measures(
        bars, "volume", "quote_volume", "taker_buy_quote_volume"
    ).selectExpr(
        *BAR_KEY,
        "try_divide(quote_volume, volume) AS vwap",
        "quote_volume AS dollar_volume",
        "try_divide(taker_buy_quote_volume, quote_volume) AS taker_buy_ratio",
    )
