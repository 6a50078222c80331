"""Pieces that the DuckDB statements beside the queries share. Each is an expression or a subquery."""

from __future__ import annotations

from candlemill.schemas import BAR_COLUMNS, BAR_DOUBLE_COLUMNS, TAKER_VOLUME_COLUMNS

BAR_SELECT_LIST = ", ".join(BAR_COLUMNS)
DAILY_SELECT_LIST = (
    "date, symbol, open, high, low, close, volume, quote_volume, num_trades, vwap"
)
OPEN_DATE = "CAST(open_time AT TIME ZONE 'UTC' AS DATE)"
VALID_YEARS = "year(date) BETWEEN 1900 AND 9999"

OHLCV = """
    arg_min(open, open_time) AS open, max(high) AS high, min(low) AS low, arg_max(close, open_time) AS close,
    sum(volume) AS volume, sum(quote_volume) AS quote_volume, CAST(sum(num_trades) AS BIGINT) AS num_trades"""
TAKER_SUMS = ", ".join(f"sum({name}) AS {name}" for name in TAKER_VOLUME_COLUMNS)
VWAP = "CASE WHEN sum(volume) > 0 THEN sum(quote_volume) / sum(volume) END AS vwap"
LOG_RETURN = "CASE WHEN close > 0 AND earlier > 0 THEN ln(close / earlier) END"
SIMPLE_RETURN = "close / nullif(earlier, 0) - 1"


def nan_to_null_sql(value: str) -> str:
    """A value with NaN as null."""
    return f"CASE WHEN NOT isnan({value}) THEN {value} END"


def clean_bars_sql(bars: str) -> str:
    """Bars with NaN as null and their UTC ``date``."""
    replaced = ", ".join(
        f"{nan_to_null_sql(name)} AS {name}" for name in BAR_DOUBLE_COLUMNS
    )
    return f"(SELECT * REPLACE ({replaced}), {OPEN_DATE} AS date FROM {bars})"


BARS = clean_bars_sql("minute_bars")
DISTINCT_BARS = clean_bars_sql(
    "(SELECT DISTINCT * FROM minute_bars WHERE open_time IS NOT NULL)"
)
STORED_DAILY = (
    "(SELECT * REPLACE (coalesce(provisional, false) AS provisional) FROM daily_closes)"
)


def bucket_start_sql(minutes: int | str, time: str = "open_time") -> str:
    """The start of a time's bucket."""
    return f"time_bucket(to_minutes({minutes}), {time} AT TIME ZONE 'UTC', TIMESTAMP '2000-01-03') AT TIME ZONE 'UTC'"


def symbol_days_sql(condition: str = "true", bars: str = BARS) -> str:
    """Dollar volume and close per symbol and date."""
    return f"""(
    SELECT symbol, date, coalesce(sum(quote_volume), 0) AS dollar_volume, arg_max(close, open_time) AS close
    FROM {bars} WHERE open_time IS NOT NULL AND {condition} GROUP BY symbol, date)"""


def panel_returns_sql(days: str) -> str:
    """Symbol-days with their returns against the previous date that any of them has."""
    return f"""(
    WITH panel AS (SELECT *, dense_rank() OVER (ORDER BY date) AS step FROM {days})
    SELECT *, {SIMPLE_RETURN} AS simple_return, {LOG_RETURN} AS log_return
    FROM panel LEFT JOIN (SELECT symbol, step + 1 AS step, close AS earlier FROM panel) USING (symbol, step))"""


def stitched_bars_sql(first_day: str = "0001-01-01") -> str:
    """History from a day through yesterday and the live tier, with each minute once."""
    return f"""(
    SELECT symbol, tier, {BAR_SELECT_LIST} FROM (
        SELECT symbol, 'history' AS tier, 0 AS row_no, {BAR_SELECT_LIST} FROM minute_bars
        WHERE file_date >= DATE '{first_day}' AND file_date < DATE '2025-01-10' AND open_time IS NOT NULL
        UNION ALL SELECT symbol, tier, row_no, {BAR_SELECT_LIST} FROM live_bars)
    QUALIFY row_number() OVER (
        PARTITION BY symbol, open_time ORDER BY list_position(['history', 'intraday', 'current'], tier), row_no) = 1)"""


def live_daily_bars_sql(live: str) -> str:
    """Daily bars from a live tier, with each minute once."""
    minutes = f"""(
    SELECT * FROM {live}
    QUALIFY row_number() OVER (PARTITION BY symbol, open_time ORDER BY tier = 'current', row_no) = 1)"""
    return f"(SELECT date, symbol, {OHLCV}, {VWAP}, max(open_time) AS last_bar FROM {clean_bars_sql(minutes)} GROUP BY 1, 2)"


def upsert_provisional_sql(live: str) -> str:
    """The daily table after publishing each day of a live tier at its 23:58, where that is allowed."""
    return f"""
WITH fresh AS (
    SELECT * FROM {live_daily_bars_sql(live)}
    WHERE date NOT IN (SELECT date FROM {STORED_DAILY} WHERE NOT provisional)
    QUALIFY (max(last_bar) OVER (PARTITION BY date)) AT TIME ZONE 'UTC' >= date + TIME '23:48:00')
SELECT {DAILY_SELECT_LIST}, true AS provisional FROM fresh
UNION ALL SELECT * FROM {STORED_DAILY} WHERE date NOT IN (SELECT date FROM fresh)
"""


def epoch_to_timestamp_sql(epoch: str) -> str:
    """An epoch in milliseconds or microseconds as a timestamp."""
    return f"epoch_ms(CASE WHEN {epoch} > 5000000000000 THEN {epoch} // 1000 ELSE {epoch} END) AT TIME ZONE 'UTC'"


LISTED_SYMBOLS = """(
    SELECT DISTINCT listing ->> 'symbol' AS symbol FROM (
        SELECT unnest(json_extract(CASE WHEN json_valid(body) THEN body END, '$.symbols[*]')) AS listing
        FROM catalog_pages WHERE fetched_at = (SELECT max(fetched_at) FROM catalog_pages))
    WHERE (listing ->> 'quoteAsset') = 'USDT' AND (listing ->> 'status') = 'TRADING'
        AND (listing ->> 'contractType') = 'PERPETUAL' AND json_type(listing, '$.symbol') = 'VARCHAR'
        AND regexp_full_match(listing ->> 'symbol', '[A-Za-z0-9]+'))"""


def _double_field_sql(key: str) -> str:
    return f"TRY_CAST(event ->> '$.k.{key}' AS DOUBLE)"


def _bigint_field_sql(key: str) -> str:
    return f"CASE WHEN json_type(event, '$.k.{key}') LIKE '%BIGINT' THEN TRY_CAST(event ->> '$.k.{key}' AS BIGINT) END"


TICKS = f"""(
    SELECT * REPLACE ({epoch_to_timestamp_sql("open_time")} AS open_time, {epoch_to_timestamp_sql("close_time")} AS close_time) FROM (
        SELECT seq, event ->> 's' AS symbol, {_bigint_field_sql("t")} AS open_time, {_double_field_sql("o")} AS open,
            {_double_field_sql("h")} AS high, {_double_field_sql("l")} AS low, {_double_field_sql("c")} AS close, {_double_field_sql("v")} AS volume,
            {_bigint_field_sql("T")} AS close_time, {_double_field_sql("q")} AS quote_volume, {_bigint_field_sql("n")} AS num_trades,
            {_double_field_sql("V")} AS taker_buy_base_volume, {_double_field_sql("Q")} AS taker_buy_quote_volume,
            (event ->> '$.k.x') = 'true' AS is_closed
        FROM (
            SELECT seq, CASE WHEN json_exists(document, '$.data') THEN document -> 'data' ELSE document END AS event
            FROM (SELECT seq, CAST(CASE WHEN json_valid(payload) THEN payload END AS JSON) AS document
                FROM feed_messages))
        WHERE json_type(event, '$.s') = 'VARCHAR' AND json_type(event, '$.k.x') = 'BOOLEAN')
    WHERE open_time IS NOT NULL AND close_time IS NOT NULL AND num_trades IS NOT NULL
        AND {" AND ".join(f"isfinite({name})" for name in BAR_DOUBLE_COLUMNS)})"""

FIRST_CLOSED_TICKS = f"""(
    SELECT * FROM {TICKS} WHERE is_closed
    QUALIFY row_number() OVER (PARTITION BY symbol, open_time ORDER BY seq) = 1)"""


def page_bars_sql(pages: str) -> str:
    """The closed bars in a table of pages."""
    return f"""(
    WITH page_rows AS (
        SELECT request_id, symbol, end_ms, generate_subscripts(entries, 1) AS row_no,
            [TRY_CAST(cell AS DOUBLE) FOR cell IN json_extract_string(unnest(entries), '$[*]')[:11]] AS cells
        FROM (SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]') AS entries FROM {pages})),
    sound AS MATERIALIZED (
        SELECT * FROM page_rows
        QUALIFY bool_and(coalesce(len([1 FOR cell IN cells IF isfinite(cell)]) = 11, false))
            OVER (PARTITION BY request_id))
    SELECT * EXCLUDE (end_ms) FROM (
        SELECT request_id, CAST(row_no AS INTEGER) AS row_no, symbol, {epoch_to_timestamp_sql("cells[1]::BIGINT")} AS open_time,
            cells[2] AS open, cells[3] AS high, cells[4] AS low, cells[5] AS close, cells[6] AS volume,
            {epoch_to_timestamp_sql("cells[7]::BIGINT")} AS close_time, cells[8] AS quote_volume,
            trunc(cells[9])::BIGINT AS num_trades, cells[10] AS taker_buy_base_volume,
            cells[11] AS taker_buy_quote_volume, end_ms
        FROM sound)
    WHERE epoch_ms(close_time) < end_ms)"""
