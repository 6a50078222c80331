"""Row-by-row reference implementations of jobs that SQL cannot express. They share no logic with the library."""

from __future__ import annotations

import hashlib
import io
import math
import re
import zipfile
from datetime import date, datetime

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from candlemill.schemas import BAR_COLUMNS
from tests.building import DAY, EPOCH, MILLISECOND, at, to_epoch_millis

VALID_MILLIS = range(
    to_epoch_millis(at(date(1900, 1, 1))),
    to_epoch_millis(at(date(9999, 12, 31))) + 86_400_000,
)


def read(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def epoch_to_datetime(epoch: int | None) -> datetime | None:
    return (
        None
        if epoch is None
        else EPOCH + MILLISECOND * (epoch // 1000 if epoch > 5e12 else epoch)
    )


def _parse_cell(column_name: str, text: str):
    try:
        value = float(text)
    except ValueError:
        return None
    if math.isnan(value):
        return None
    if column_name.endswith("_time"):
        return epoch_to_datetime(int(value))
    return int(value) if column_name == "num_trades" else value


def parse_archive_bars(archive: dict) -> list[dict] | None:
    """Parse the bars in an archive, or return None if it is unreadable."""
    try:
        zip_file = zipfile.ZipFile(io.BytesIO(archive["content"]))
        text = zip_file.read(zip_file.namelist()[0]).decode("utf-8-sig", "replace")
    except (zipfile.BadZipFile, IndexError):
        return None
    lines = [line.split(",") for line in text.splitlines() if line.strip()]
    if not lines or len(lines[0]) < 11:
        return None
    metadata = {"symbol": archive["symbol"], "file_date": archive["file_date"]}
    return [
        {
            **metadata,
            **{
                name: _parse_cell(name, cell)
                for name, cell in zip(BAR_COLUMNS, line + [""] * 11)
            },
        }
        for line in (lines if lines[0][0].isdigit() else lines[1:])
    ]


def load_archives(data_dir: str) -> dict[tuple[str, date], dict]:
    """Load all archives keyed by (symbol, date), with the published ``checksum`` and parsed ``bars`` of valid ones."""
    sidecars = {
        row["file_name"]: row["body"] for row in read(data_dir, "archive_checksums")
    }
    archives = {}
    for archive in read(data_dir, "day_archives"):
        body = sidecars.get(archive["file_name"] + ".CHECKSUM", "")
        is_verified = not body or body.lower().split()[:1] == [
            hashlib.sha256(archive["content"]).hexdigest()
        ]
        bars = parse_archive_bars(archive) if is_verified else None
        checksum = body.split()[0] if body and bars is not None else None
        result = {"bars": bars, "checksum": checksum, "is_verified": is_verified}
        archives[archive["symbol"], archive["file_date"]] = {**archive, **result}
    return archives


def load(
    data_dir: str,
    history: list[dict],
    symbols: set[str],
    start: date,
    today: date,
    now: datetime | None = None,
) -> tuple[list[dict], list[dict]]:
    """Return the load result for each missing symbol-day and the bars added from archives landed by ``now``."""
    archives = {
        key: row
        for key, row in load_archives(data_dir).items()
        if now is None or row["landed_at"] <= now
    }
    stored_keys = {(row["symbol"], row["file_date"]) for row in history}
    missing_keys = {
        (symbol, start + DAY * offset)
        for symbol in symbols
        for offset in range((today - start).days)
    } - stored_keys
    results, added_bars = [], []
    for symbol, day in sorted(missing_keys):
        archive = archives.get((symbol, day), {})
        bars = archive.get("bars")
        status = (
            "skipped" if not archive else "failed" if bars is None else "downloaded"
        )
        details = {
            "bars_added": len(bars or []),
            "source_checksum": archive.get("checksum"),
        }
        results.append(
            {"symbol": symbol, "file_date": day, "status": status, **details}
        )
        added_bars += bars or []
    return results, added_bars


def dollar_volume(bars: list[dict]) -> float | None:
    values = [
        value
        for row in bars
        if (value := row["quote_volume"]) is not None and not math.isnan(value)
    ]
    return sum(values) if values else None


def compute_day_totals(data_dir: str, is_loaded) -> list[dict]:
    """Compute totals per symbol-day from stored bars, falling back to valid archives that satisfy ``is_loaded``."""
    stored_days = {}
    for row in read(data_dir, "minute_bars"):
        stored_days.setdefault(
            (row["symbol"], row["file_date"]), {"bars": [], "checksum": None}
        )["bars"].append(row)
    loaded_days = {
        key: archive
        for key, archive in load_archives(data_dir).items()
        if archive["bars"] and is_loaded(*key)
    }
    return [
        {
            "symbol": symbol,
            "file_date": day,
            "bars_stored": len(day_data["bars"]),
            "dollar_volume": dollar_volume(day_data["bars"]),
            "source_checksum": day_data["checksum"],
        }
        for (symbol, day), day_data in (loaded_days | stored_days).items()
    ]


def read_legacy_file(content: bytes) -> pa.Table | None:
    try:
        return pq.read_table(io.BytesIO(content))
    except pa.ArrowInvalid:
        return None


def parse_legacy_path(path: str) -> dict | None:
    """Parse the symbol, tier and date from a legacy store path, or return None if it is unrecognized."""
    match path.split("/"):
        case ["live", symbol, "intraday.parquet"]:
            return {"symbol": symbol, "tier": "intraday", "file_date": None}
        case ["live", symbol, "current_bar.parquet"]:
            return {"symbol": symbol, "tier": "current", "file_date": None}
        case ["historical", symbol, "1m", name] if re.fullmatch(
            r"....-..-..\.parquet", name
        ):
            day = pd.to_datetime(name[:10], errors="coerce")
            return (
                None
                if pd.isna(day)
                else {"symbol": symbol, "tier": "history", "file_date": day.date()}
            )
    return None


def read_int_column(table: pa.Table, name: str) -> list[int | None]:
    return (
        table[name].cast(pa.int64()).to_pylist()
        if name in table.column_names
        else [None] * len(table)
    )


def read_legacy_bars(files: list[dict]) -> list[dict]:
    """Read all bars from legacy store files, with timestamps as epoch milliseconds."""
    bars = []
    for file in files:
        metadata, table = parse_legacy_path(file["file_path"]), read_legacy_file(
            file["content"]
        )
        if metadata is None or table is None:
            continue
        columns = {}
        for name in set(BAR_COLUMNS) & set(table.column_names):
            if name.endswith("_time"):
                divisor = 1000 if "[us" in str(table[name].type) else 1
                columns[name] = [
                    value and value // divisor for value in read_int_column(table, name)
                ]
            elif name == "num_trades":
                columns[name] = [
                    None if pd.isna(value) else int(value)
                    for value in table[name].to_pylist()
                ]
            else:
                columns[name] = [
                    None if value is None else float(value)
                    for value in table[name].to_pylist()
                ]
        bars += [
            {**metadata, **dict.fromkeys(BAR_COLUMNS), **dict(zip(columns, row))}
            for row in zip(*columns.values())
        ]
    return bars


def filter_valid_times(bars: list[dict]) -> list[dict]:
    def parse_millis(millis: int | None) -> datetime | None:
        return (
            EPOCH + MILLISECOND * millis
            if millis is not None and millis in VALID_MILLIS
            else None
        )

    parsed_bars = [
        {
            **row,
            "open_time": parse_millis(row["open_time"]),
            "close_time": parse_millis(row["close_time"]),
        }
        for row in bars
    ]
    return [row for row in parsed_bars if row["open_time"]]


def read_legacy_series(
    files: list[dict], symbols, start: date, today: date
) -> list[dict]:
    """Read legacy history in [``start``, ``today``) and live bars for ``symbols``, deduplicated by symbol and open time."""
    bars = [
        row
        for row in filter_valid_times(read_legacy_bars(files))
        if start <= (row["file_date"] or start) < today
    ]
    bars.sort(
        key=lambda row: (
            ["history", "intraday", "current"].index(row["tier"]),
            row["file_date"] or start,
        )
    )
    bars_by_key = {}
    for row in bars:
        del row["file_date"]
        if row["symbol"] in symbols:
            bars_by_key.setdefault((row["symbol"], row["open_time"]), row)
    return list(bars_by_key.values())


def correlations(returns: pd.DataFrame) -> pd.DataFrame:
    """Compute the correlation matrix of log returns, with NaN on the diagonal and for pairs that are not comparable."""
    matrix = returns.pivot(index="date", columns="symbol", values="log_return").corr(
        min_periods=20
    )
    return matrix.where(matrix.index.to_numpy()[:, None] != matrix.columns.to_numpy())


def find_connected_components(nodes, edges) -> dict[str, str]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
