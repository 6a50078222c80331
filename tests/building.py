"""Builders of small inputs. All symbols, prices, messages and files here are made up for the tests."""

from __future__ import annotations

import hashlib
import io
import json
import os
import zipfile
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlemill import schemas
from candlemill.sources.dataset import TABLE_SCHEMAS

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MILLISECOND = timedelta(milliseconds=1)
MINUTE = timedelta(minutes=1)
DAY = timedelta(days=1)
TODAY = date(2025, 1, 10)
YESTERDAY = TODAY - DAY


def at(day: date, time_of_day: str = "00:00") -> datetime:
    return datetime.fromisoformat(f"{day}T{time_of_day}+00:00")


def to_epoch_millis(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // MILLISECOND


def make_bar(
    symbol: str, open_time: datetime | None, price: float | None = 100.0, **changes
) -> dict:
    return {
        "symbol": symbol,
        "file_date": open_time.date() if open_time else YESTERDAY,
        "open_time": open_time,
        **dict.fromkeys(schemas.PRICE_COLUMNS, price),
        "volume": 10.0,
        "close_time": open_time and open_time + MINUTE - MILLISECOND,
        "quote_volume": 1000.0,
        "num_trades": 3,
        "taker_buy_base_volume": 4.0,
        "taker_buy_quote_volume": 400.0,
        **changes,
    }


def make_daily_bars(
    symbol: str, closes: list[float | None], end_date: date = YESTERDAY, **changes
) -> list[dict]:
    """Build one bar per day, ending on ``end_date``. Days whose close is None are skipped."""
    days = [end_date - DAY * days_ago for days_ago in reversed(range(len(closes)))]
    return [
        make_bar(symbol, at(day), close, **changes)
        for day, close in zip(days, closes)
        if close is not None
    ]


def make_live_bar(
    symbol: str,
    time_of_day: str,
    tier: str = "intraday",
    row_no: int = 1,
    day: date = TODAY,
    **changes,
) -> dict:
    return {
        **make_bar(symbol, at(day, time_of_day), **changes),
        "tier": tier,
        "row_no": row_no,
    }


def make_daily_row(
    symbol: str, day: date, provisional: bool | None, close: float | None = 1.0
) -> dict:
    return {"date": day, "symbol": symbol, "close": close, "provisional": provisional}


def cells(row: dict, epoch_factor: int = 1) -> list:
    """Serialize a bar for archives and REST pages: epoch times and counts as integers, other fields as strings."""

    def serialize_value(value):
        if isinstance(value, datetime):
            return to_epoch_millis(value) * epoch_factor + epoch_factor - 1
        return value if isinstance(value, int) else str(value)

    return [*(serialize_value(row[name]) for name in schemas.BAR_COLUMNS), "0"]


def to_csv_text(rows: list[dict], epoch_factor: int = 1) -> str:
    return "".join(",".join(map(str, cells(row, epoch_factor))) + "\n" for row in rows)


def make_zip(*members: str | bytes) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for index, member in enumerate(members):
            zip_file.writestr(zipfile.ZipInfo(f"{9 - index}.csv"), member)
    return buffer.getvalue()


def make_archive(
    symbol: str,
    day: date,
    content: bytes | None = None,
    landed_at: datetime | None = None,
) -> dict:
    """Build an archive record. The default content is a valid ZIP with two bars closing at 100 and 101."""
    if content is None:
        content = make_zip(
            to_csv_text(
                [make_bar(symbol, at(day)), make_bar(symbol, at(day, "00:01"), 101.0)]
            )
        )
    return {
        "file_name": f"{symbol}-1m-{day}.zip",
        "symbol": symbol,
        "file_date": day,
        "landed_at": landed_at or at(day + DAY, "04:00"),
        "content": content,
    }


def make_checksum_file(archive: dict, template: str = "{digest}  {name}\n") -> dict:
    digest = hashlib.sha256(archive["content"]).hexdigest()
    text = template.format(
        digest=digest, upper=digest.upper(), name=archive["file_name"]
    )
    return {"file_name": archive["file_name"] + ".CHECKSUM", "body": text}


def make_event(
    row: dict, closed: bool = True, epoch_factor: int = 1, **changes
) -> dict:
    return {
        "s": row["symbol"],
        "k": {
            **dict(zip("tohlcvTqnVQ", cells(row, epoch_factor))),
            "x": closed,
            **changes,
        },
    }


def make_message(
    seq: int, payload: dict | str | None, received_at: datetime | None = None
) -> dict:
    """Build a feed message. Dict payloads are wrapped in a JSON ``data`` envelope; strings are used as is."""
    text = json.dumps({"data": payload}) if isinstance(payload, dict) else payload
    return {
        "seq": seq,
        "received_at": received_at or at(TODAY, "12:00"),
        "channel": None,
        "payload": text,
    }


def page(
    request_id: int, rows: list[dict], end: datetime, body: str | None = None
) -> dict:
    return {
        "request_id": request_id,
        "symbol": rows[0]["symbol"],
        "start_ms": to_epoch_millis(rows[0]["open_time"]),
        "end_ms": to_epoch_millis(end),
        "body": json.dumps([cells(row) for row in rows]) if body is None else body,
    }


def make_listing(symbol, **changes) -> dict:
    return {
        "symbol": symbol,
        "quoteAsset": "USDT",
        "status": "TRADING",
        "contractType": "PERPETUAL",
        **changes,
    }


def make_catalog(
    listings: list, catalog_id: int = 1, fetched_at: datetime | None = None
) -> dict:
    return {
        "catalog_id": catalog_id,
        "fetched_at": fetched_at or at(TODAY),
        "body": json.dumps({"symbols": listings}),
    }


def make_store_file(
    path: str, open_times: list[int | None], kind: pa.DataType | None = None, **columns
) -> dict:
    """Build a legacy Parquet file with the given epoch times and a ``close`` column. Columns set to None are omitted."""
    kind = kind or pa.timestamp("ms", "UTC")
    close_times = [time and time + 59_999 for time in open_times]
    all_columns = {
        "close": [float(index) for index in range(len(open_times))],
        "open_time": pa.array(open_times, pa.int64()).cast(kind),
        "close_time": pa.array(close_times, pa.int64()).cast(kind),
        **columns,
    }
    buffer = io.BytesIO()
    pq.write_table(
        pa.table(
            {name: values for name, values in all_columns.items() if values is not None}
        ),
        buffer,
    )
    return {"file_path": path, "content": buffer.getvalue()}


def table(rows: list[dict], schema: StructType = schemas.MINUTE_BARS) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: list[dict], schema: StructType = schemas.MINUTE_BARS
) -> DataFrame:
    return spark.createDataFrame(table(rows, schema), schema)


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    assert tables.keys() <= TABLE_SCHEMAS.keys()
    for table_name in TABLE_SCHEMAS:
        append_file(folder, table_name, tables.get(table_name, []))
    return str(folder)


def append_file(folder: str | Path, table_name: str, rows: list[dict]) -> None:
    """Append a Parquet file to a dataset table, with a later modification time than its existing files."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    temp_path = table_dir / ".draft"
    pq.write_table(table(rows, TABLE_SCHEMAS[table_name]), temp_path)
    mtime = at(TODAY).timestamp() + file_index
    os.utime(temp_path, (mtime, mtime))
    temp_path.rename(table_dir / f"{file_index:04}.parquet")
