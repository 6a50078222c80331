"""Schemas of the raw inputs and the stored tables. All times and dates are UTC."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Fields of a one-minute bar, in the order they appear in archives and backfill pages.
BAR_FIELDS = {
    "open_time": TIMESTAMP,
    "open": DOUBLE,
    "high": DOUBLE,
    "low": DOUBLE,
    "close": DOUBLE,
    "volume": DOUBLE,
    "close_time": TIMESTAMP,
    "quote_volume": DOUBLE,
    "num_trades": LONG,
    "taker_buy_base_volume": DOUBLE,
    "taker_buy_quote_volume": DOUBLE,
}
BAR_COLUMNS = tuple(BAR_FIELDS)
BAR_TIMESTAMP_COLUMNS = tuple(
    name for name, data_type in BAR_FIELDS.items() if data_type == TIMESTAMP
)
BAR_DOUBLE_COLUMNS = tuple(
    name for name, data_type in BAR_FIELDS.items() if data_type == DOUBLE
)
BAR_KEY = ("symbol", "open_time")
DAY_KEY = ("symbol", "file_date")
PRICE_COLUMNS = ("open", "high", "low", "close")
SUM_COLUMNS = ("volume", "quote_volume", "num_trades")
TAKER_VOLUME_COLUMNS = ("taker_buy_base_volume", "taker_buy_quote_volume")

_OHLCV_FIELDS = {name: BAR_FIELDS[name] for name in (*PRICE_COLUMNS, *SUM_COLUMNS)}
_TAKER_FIELDS = {name: BAR_FIELDS[name] for name in TAKER_VOLUME_COLUMNS}

# Stored tables.
MINUTE_BARS = schema(symbol=STRING, file_date=DATE, **BAR_FIELDS)
HISTORY = schema(
    symbol=STRING, file_date=DATE, **BAR_FIELDS, line_no=INT, source_checksum=STRING
)
INVENTORY = schema(
    symbol=STRING,
    file_date=DATE,
    num_rows=LONG,
    first_time=TIMESTAMP,
    last_time=TIMESTAMP,
    missing_minutes=LONG,
)
LIVE_BARS = schema(symbol=STRING, tier=STRING, row_no=LONG, **BAR_FIELDS)
TICKS = schema(seq=LONG, symbol=STRING, **BAR_FIELDS, is_closed=BOOLEAN)
GAPS = schema(
    seq=LONG, symbol=STRING, gap_start=TIMESTAMP, gap_end=TIMESTAMP, missing_bars=LONG
)
DAILY_CLOSES = schema(
    date=DATE, symbol=STRING, **_OHLCV_FIELDS, vwap=DOUBLE, provisional=BOOLEAN
)
RESAMPLED_BARS = schema(
    width_minutes=INT,
    open_time=TIMESTAMP,
    symbol=STRING,
    **_OHLCV_FIELDS,
    **_TAKER_FIELDS,
    vwap=DOUBLE,
)

# Raw inputs.
DAY_ARCHIVES = schema(
    file_name=STRING, symbol=STRING, file_date=DATE, landed_at=TIMESTAMP, content=BINARY
)
ARCHIVE_CHECKSUMS = schema(file_name=STRING, body=STRING)
FEED_MESSAGES = schema(seq=LONG, received_at=TIMESTAMP, channel=STRING, payload=STRING)
REST_PAGES = schema(
    request_id=LONG, symbol=STRING, start_ms=LONG, end_ms=LONG, body=STRING
)
LATE_PAGES = schema(
    request_id=LONG,
    symbol=STRING,
    start_ms=LONG,
    end_ms=LONG,
    landed_at=TIMESTAMP,
    body=STRING,
)
CATALOG_PAGES = schema(catalog_id=LONG, fetched_at=TIMESTAMP, body=STRING)
COIN_LISTS = schema(list_id=LONG, body=STRING)
STORE_FILES = schema(file_path=STRING, content=BINARY)
