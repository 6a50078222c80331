"""Check built-in queries with no SQL equivalent against brute-force implementations or their error bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from candlemill.queries import analytics, health, ingest, rollups, streams, universe
from candlemill.queries.sql_parts import STORED_DAILY, TICKS
from candlemill.schemas import DAILY_CLOSES
from tests import brute_force
from tests.brute_force import VALID_MILLIS, read
from tests.building import (
    DAY,
    EPOCH,
    MILLISECOND,
    TODAY,
    at,
    make_bar,
    to_epoch_millis,
    table,
)
from tests.comparing import assert_same_rows, to_records, run_sql


def parametrize_query(query):
    return pytest.mark.parametrize("query", [query])


def fetch_sql_rows(data_dir, statement, **replacements):
    return to_records(run_sql(data_dir, statement, **replacements))


def get_listed_symbols(data_dir):
    return {
        row["symbol"] for row in fetch_sql_rows(data_dir, ingest.SELECT_INSTRUMENTS_SQL)
    }


def simulate_catch_up(data_dir, today):
    history = read(data_dir, "minute_bars")
    outcomes, added = brute_force.load(
        data_dir, history, {row["symbol"] for row in history}, today - DAY * 14, today
    )
    return outcomes, [
        row for row in history + added if today - DAY * 14 <= row["file_date"] < today
    ]


def merged(data_dir, bars, daily_statement=f"SELECT * FROM {STORED_DAILY}"):
    official = fetch_sql_rows(
        data_dir, rollups.BUILD_DAILY_CLOSES_SQL, minute_bars=table(bars)
    )
    by_key = {
        (row["date"], row["symbol"]): row
        for row in fetch_sql_rows(data_dir, daily_statement) + official
    }
    return table(list(by_key.values()), DAILY_CLOSES)


@parametrize_query(ingest.decode_archives)
def test_decode_archives(result, data_dir):
    expected = [
        row
        for archive in read(data_dir, "day_archives")
        for row in brute_force.parse_archive_bars(archive) or []
    ]
    assert_same_rows(result, expected)


@parametrize_query(ingest.unreadable_archives)
def test_unreadable_archives(result, data_dir):
    expected = [
        row["file_name"]
        for row in read(data_dir, "day_archives")
        if brute_force.parse_archive_bars(row) is None
    ]
    unreadable = to_records(result)
    assert sorted(row["file_name"] for row in unreadable) == sorted(expected)
    assert all(row["reason"] for row in unreadable)


@parametrize_query(ingest.ingest_history)
def test_ingest_history(result, data_dir):
    history = read(data_dir, "minute_bars")
    symbols = get_listed_symbols(data_dir)
    outcomes, added = brute_force.load(
        data_dir, history, symbols, date(2019, 9, 8), TODAY
    )
    day_counts = Counter((row["symbol"], row["status"]) for row in outcomes)
    added_counts, total_counts = (
        Counter(row["symbol"] for row in rows) for rows in (added, history + added)
    )
    expected = [
        {
            "symbol": symbol,
            **{
                status: day_counts[symbol, status]
                for status in ("downloaded", "skipped", "failed")
            },
            "bars_added": added_counts[symbol],
            "bars_stored": total_counts[symbol],
        }
        for symbol in symbols
    ]
    assert_same_rows(result, expected)


@parametrize_query(ingest.backfill_recent_history)
def test_backfill_recent_history(result, data_dir):
    assert_same_rows(result, simulate_catch_up(data_dir, TODAY)[0])


@parametrize_query(ingest.overlapping_loads)
def test_overlapping_loads(result, data_dir):
    listed_symbols = get_listed_symbols(data_dir)
    stored_symbols = {row["symbol"] for row in read(data_dir, "minute_bars")}

    def is_in_load_window(symbol, day):
        start = (
            date(2019, 9, 8)
            if symbol in listed_symbols
            else TODAY - DAY * 14 if symbol in stored_symbols else TODAY
        )
        return start <= day < TODAY

    assert_same_rows(
        result, brute_force.compute_day_totals(data_dir, is_in_load_window)
    )


@parametrize_query(ingest.history_inventory)
def test_history_inventory(result, data_dir):
    history = read(data_dir, "minute_bars")
    times_by_key = defaultdict(list)
    added = brute_force.load(
        data_dir, history, {row["symbol"] for row in history}, TODAY - DAY * 14, TODAY
    )[1]
    for row in history + added:
        times_by_key[row["symbol"], row["file_date"]].append(row["open_time"])
    expected = [
        {
            "symbol": symbol,
            "file_date": day,
            "num_rows": len(times),
            "first_time": min(filter(None, times), default=None),
            "last_time": max(filter(None, times), default=None),
            "missing_minutes": 1_440
            - len(
                {
                    (time.hour, time.minute)
                    for time in times
                    if time and time.date() == day
                }
            ),
        }
        for (symbol, day), times in times_by_key.items()
    ]
    assert_same_rows(result, expected)


def replay_daily_updates(data_dir):
    """Return the daily table after applying every scheduled update and snapshot in chronological order."""
    messages, history = read(data_dir, "feed_messages"), read(data_dir, "minute_bars")
    daily = run_sql(data_dir, f"SELECT * FROM {STORED_DAILY}")
    received_times = [row["received_at"] for row in messages]
    first = min(received_times, default=at(TODAY))
    last = max(received_times, default=at(TODAY))
    days = [first.date() + DAY * offset for offset in range((last - first).days + 2)]
    for run_at in (
        at(day, time_of_day)
        for day in days
        for time_of_day in ("05:00", "11:00", "17:00", "23:30", "23:58")
    ):
        today, start = run_at.date(), run_at.date() - DAY * 14
        if not first <= run_at <= last:
            continue
        if run_at.minute == 58:
            snapshots = fetch_sql_rows(
                data_dir, streams.STREAM_PROVISIONAL_CLOSE_SQL, daily_closes=daily
            )
            rows = [row for row in to_records(daily) if row["date"] != today]
            rows += [row for row in snapshots if row["date"] == today]
        else:
            history += brute_force.load(
                data_dir,
                history,
                {row["symbol"] for row in history},
                start,
                today,
                run_at,
            )[1]
            recent_bars = table(
                [row for row in history if start <= row["file_date"] < today]
            )
            rows = to_records(daily) + fetch_sql_rows(
                data_dir, rollups.BUILD_DAILY_CLOSES_SQL, minute_bars=recent_bars
            )
        daily = table(
            list({(row["date"], row["symbol"]): row for row in rows}.values()),
            DAILY_CLOSES,
        )
    return daily


@parametrize_query(streams.stream_with_scheduled_updates)
def test_stream_with_scheduled_updates(result, data_dir):
    assert_same_rows(result, replay_daily_updates(data_dir))


@parametrize_query(rollups.daily_update)
def test_daily_update(result, data_dir):
    assert_same_rows(result, merged(data_dir, simulate_catch_up(data_dir, TODAY)[1]))


@parametrize_query(rollups.keep_daily_published)
def test_keep_daily_published(result, data_dir):
    history = read(data_dir, "minute_bars")

    def apply_daily_update(daily, now):
        today, start = now.date(), now.date() - DAY * 14
        history.extend(
            brute_force.load(
                data_dir, history, {row["symbol"] for row in history}, start, today, now
            )[1]
        )
        recent_bars = table(
            [row for row in history if start <= row["file_date"] < today]
        )
        rows = daily + fetch_sql_rows(
            data_dir, rollups.BUILD_DAILY_CLOSES_SQL, minute_bars=recent_bars
        )
        return list({(row["date"], row["symbol"]): row for row in rows}.values())

    first = apply_daily_update(
        fetch_sql_rows(data_dir, f"SELECT * FROM {STORED_DAILY}"), at(TODAY, "23:30")
    )
    second = fetch_sql_rows(
        data_dir,
        rollups.UPSERT_PROVISIONAL_SQL,
        daily_closes=table(first, DAILY_CLOSES),
    )
    editions = first, second, apply_daily_update(second, at(TODAY + DAY, "05:00"))
    assert_same_rows(
        result,
        [
            {"edition": number, **row}
            for number, rows in enumerate(editions, 1)
            for row in rows
        ],
    )


@parametrize_query(rollups.midnight_rollover)
def test_midnight_rollover(result, data_dir):
    outcomes, recent_bars = simulate_catch_up(data_dir, TODAY + DAY)
    has_new_archives = any(row["status"] != "skipped" for row in outcomes)
    expected = merged(
        data_dir,
        recent_bars if has_new_archives else [],
        rollups.UPSERT_PROVISIONAL_SQL,
    )
    assert_same_rows(result, expected)


@parametrize_query(streams.stream_archive_closes)
def test_stream_archive_closes(result, data_dir):
    stored_keys = {
        (row["symbol"], row["file_date"]) for row in read(data_dir, "minute_bars")
    }
    bars = [
        row
        for key, archive in brute_force.load_archives(data_dir).items()
        if key not in stored_keys and archive["file_date"] < archive["landed_at"].date()
        for row in archive["bars"] or []
        if row["open_time"] and row["open_time"].date() == row["file_date"]
    ]
    assert_same_rows(result, merged(data_dir, bars))


@parametrize_query(streams.bootstrap_store)
def test_bootstrap_store(result, data_dir):
    symbols = get_listed_symbols(data_dir)
    history = brute_force.load(data_dir, [], symbols, date(2019, 9, 8), TODAY)[1]
    subscribed = table([make_bar(symbol, None) for symbol in symbols])
    live = fetch_sql_rows(
        data_dir,
        f"{streams.STREAM_LIVE_STORE_SQL} ORDER BY tier DESC",
        minute_bars=subscribed,
    )
    bars_by_key = {}
    for row in [
        {**row, "tier": "history"} for row in history if row["open_time"]
    ] + live:
        row.pop("file_date", None)
        bars_by_key.setdefault((row["symbol"], row["open_time"]), row)
    assert_same_rows(result, bars_by_key.values())


@parametrize_query(ingest.scan_path_layout)
def test_scan_path_layout(result, data_dir):
    expected = brute_force.filter_valid_times(
        brute_force.read_legacy_bars(read(data_dir, "store_files"))
    )
    assert_same_rows(result, expected)


@parametrize_query(ingest.export_legacy_store)
def test_export_legacy_store(result, data_dir):
    rows_by_path, expected = defaultdict(list), []
    for row in sorted(
        read(data_dir, "minute_bars"), key=lambda row: row["open_time"] or at(TODAY)
    ):
        if row["file_date"] < TODAY:
            rows_by_path[
                f"historical/{row['symbol']}/1m/{row['file_date']}.parquet"
            ].append(row)
    for row in sorted(read(data_dir, "live_bars"), key=lambda row: row["row_no"]):
        rows_by_path[
            f"live/{row['symbol']}/{row['tier'].replace('current', 'current_bar')}.parquet"
        ].append(row)
    for path, rows in rows_by_path.items():
        times = [
            EPOCH + MILLISECOND * to_epoch_millis(row["open_time"])
            for row in rows
            if row["open_time"]
        ]
        if rows[0]["symbol"].isascii() and rows[0]["symbol"].isalnum():
            time_bounds = {
                "first_time": times[0] if times else None,
                "last_time": times[-1] if times else None,
            }
            file_stats = {
                "file_path": path,
                "time_type": "timestamp_ms",
                "num_rows": len(rows),
                **time_bounds,
            }
            expected.append(
                {**file_stats, "dollar_volume": brute_force.dollar_volume(rows)}
            )
    assert_same_rows(result, expected)


def read_legacy_history(data_dir):
    bars = brute_force.read_legacy_bars(read(data_dir, "store_files"))
    return [
        row
        for row in bars
        if row.pop("tier") == "history" and row["open_time"] is not None
    ]


@parametrize_query(health.bad_timestamp_audit)
def test_bad_timestamp_audit(result, data_dir):
    invalid_times = defaultdict(list)
    for row in read_legacy_history(data_dir):
        if row["open_time"] not in VALID_MILLIS:
            invalid_times[row["symbol"], row["open_time"] // 86_400_000].append(
                row["open_time"]
            )
    expected = [
        {
            "symbol": symbol,
            "epoch_day": day,
            "bars": len(times),
            "min_open_ms": min(times),
            "max_open_ms": max(times),
        }
        for (symbol, day), times in invalid_times.items()
    ]
    assert_same_rows(result, expected)


@parametrize_query(ingest.normalize_epochs)
def test_normalize_epochs(result, data_dir):
    def normalize_epoch(epoch):
        time = brute_force.epoch_to_datetime(epoch)
        return time if time and time.year >= 1900 else None

    expected = [
        {
            name: normalize_epoch(row[name]) if name.endswith("_time") else row[name]
            for name in result.column_names
        }
        for row in brute_force.read_legacy_bars(read(data_dir, "store_files"))
    ]
    assert result.column_names == [
        "symbol",
        "tier",
        "file_date",
        "open_time",
        "close_time",
    ]
    assert_same_rows(result, expected)


@parametrize_query(ingest.import_legacy_history)
def test_import_legacy_history(result, data_dir):
    bars = [row for row in read_legacy_history(data_dir) if row["file_date"] < TODAY]
    for row in bars:
        if row["open_time"] > 5e12:
            row.update(
                {
                    name: row[name] and row[name] // 1000
                    for name in ("open_time", "close_time")
                }
            )
    assert_same_rows(result, brute_force.filter_valid_times(bars))


@parametrize_query(health.timestamp_type_audit)
def test_timestamp_type_audit(result, data_dir):
    type_names = {
        "timestamp[ms": "timestamp_ms",
        "timestamp[us": "timestamp_us",
        "int64": "int64",
    }
    file_stats, row_counts = [], Counter()
    for file in read(data_dir, "store_files"):
        if (brute_force.parse_legacy_path(file["file_path"]) or {}).get(
            "tier"
        ) == "history":
            table = brute_force.read_legacy_file(file["content"])
            if table is None:
                time_type, num_rows = "unreadable", 0
            else:
                arrow_type = (
                    str(table["open_time"].type)
                    if "open_time" in table.column_names
                    else ""
                )
                time_type, num_rows = type_names.get(arrow_type[:12], "other"), len(
                    table
                )
            file_stats.append(
                {
                    "file_path": file["file_path"],
                    "time_type": time_type,
                    "num_rows": num_rows,
                }
            )
            row_counts[time_type] += num_rows
    dominant_type = min(
        row_counts,
        key=lambda time_type: (-row_counts[time_type], time_type),
        default=None,
    )
    expected = [
        {
            **row,
            "type_rows": row_counts[row["time_type"]],
            "deviates": row["time_type"] != dominant_type,
        }
        for row in file_stats
    ]
    assert_same_rows(result, expected)


def compute_repair_outcomes(data_dir):
    outcomes = []
    for file in read(data_dir, "store_files"):
        if file["file_path"].startswith("historical/") and file["file_path"].endswith(
            ".parquet"
        ):
            outcome = {
                "status": "error",
                "num_rows": None,
                "min_open_ms": None,
                "max_open_ms": None,
            }
            table = brute_force.read_legacy_file(file["content"])
            if table is not None and "open_time" in table.column_names:
                raw_times = [
                    time
                    for time in brute_force.read_int_column(table, "open_time")
                    if time is not None
                ]
                is_micros_column = max(raw_times, default=0) > 5e12 and "[us" in str(
                    table["open_time"].type
                )
                repaired_times = [
                    time // 1000 if time > 5e12 or is_micros_column else time
                    for time in raw_times
                ]
                outcome = {
                    "status": "ok" if raw_times == repaired_times else "fixed",
                    "num_rows": len(table),
                    "min_open_ms": min(repaired_times, default=None),
                    "max_open_ms": max(repaired_times, default=None),
                }
            outcomes.append({"file_path": file["file_path"], **outcome})
    return outcomes


@parametrize_query(ingest.repair_timestamps)
def test_repair_timestamps(result, data_dir):
    assert_same_rows(result, compute_repair_outcomes(data_dir))


@parametrize_query(ingest.job_summary)
def test_job_summary(result, data_dir):
    bar_counts = defaultdict(list)
    for row in simulate_catch_up(data_dir, TODAY)[0]:
        bar_counts["backfill", row["status"]].append(row["bars_added"])
    for row in compute_repair_outcomes(data_dir):
        bar_counts["repair", row["status"]].append(row["num_rows"] or 0)
    expected = [
        {"job": job, "status": status, "files": len(counts), "bars": sum(counts)}
        for (job, status), counts in bar_counts.items()
    ]
    assert_same_rows(result, expected)


@parametrize_query(universe.universe_exit_buffer)
def test_universe_exit_buffer(result, data_dir):
    ranks = {
        (row["date"], row["symbol"]): row["liquidity_rank"]
        for row in fetch_sql_rows(data_dir, universe.DAILY_LIQUIDITY_RANK_SQL)
    }
    candidates = fetch_sql_rows(
        data_dir, f"{universe.UNIVERSE_HISTORY_SQL} ORDER BY place"
    )
    days, members, expected = sorted({day for day, _ in ranks}), {}, []
    for day_number, day in enumerate(days, 1):
        members = {
            symbol: since
            for symbol, since in members.items()
            if any(
                ranks.get((recent_day, symbol), math.inf) <= 75
                for recent_day in days[:day_number][-5:]
            )
        }
        for row in candidates:
            if row["as_of"] == day and len(members) < 50:
                members.setdefault(row["symbol"], day)
        expected += [
            {"date": day, "symbol": symbol, "member_since": since}
            for symbol, since in members.items()
        ]
    assert_same_rows(result, expected)


@parametrize_query(analytics.approx_bar_quantiles)
def test_approx_bar_quantiles_rank_error_is_within_one_percent(result, data_dir):
    values_by_key = defaultdict(list)
    for row in read(data_dir, "minute_bars"):
        for measure in ("close", "quote_volume"):
            if row[measure] is not None and not math.isnan(row[measure]):
                values_by_key[row["symbol"], measure].append(row[measure])
    estimates = to_records(result)
    keys = [(row["symbol"], row["measure"], row["percent"]) for row in estimates]
    assert sorted(keys) == sorted(
        (*key, percent) for key in values_by_key for percent in (1, 25, 50, 75, 99)
    )
    for row in estimates:
        values = np.array(values_by_key[row["symbol"], row["measure"]])
        assert row["n"] == len(values) and row["estimate"] in values
        assert (values < row["estimate"]).sum() <= len(values) * (
            row["percent"] + 1
        ) / 100 + 1
        assert (values <= row["estimate"]).sum() >= len(values) * (
            row["percent"] - 1
        ) / 100 - 1


@parametrize_query(streams.approx_feed_coverage)
def test_approx_feed_coverage_is_within_five_percent(result, data_dir):
    exact_sql = f"""
        SELECT date_trunc('hour', received_at) AS hour, count(*) AS messages, count(*) - count(symbol) AS rejected,
            count(DISTINCT symbol) AS symbols, count(DISTINCT (symbol, open_time)) FILTER (is_closed) AS closed_bars
        FROM feed_messages LEFT JOIN {TICKS} USING (seq) GROUP BY 1 ORDER BY 1
    """
    estimates = to_records(result.sort_by("hour"))
    for actual, expected in zip(
        estimates, fetch_sql_rows(data_dir, exact_sql), strict=True
    ):
        for name in ("symbols", "closed_bars"):
            exact_count = expected.pop(name)
            assert abs(actual.pop(name) - exact_count) <= 0.05 * exact_count
        assert actual == expected


@parametrize_query(analytics.approx_correlated_peers)
def test_approx_peers_have_exact_correlations_and_at_least_90_percent_recall(
    result, data_dir
):
    matrix = brute_force.correlations(
        run_sql(data_dir, analytics.DAILY_RETURNS_SQL).to_pandas()
    )
    exact_top = {symbol: matrix[symbol].dropna().nlargest(5) for symbol in matrix}
    approx_top = defaultdict(list)
    for row in to_records(result.sort_by("place")):
        assert row["correlation"] == pytest.approx(
            matrix.at[row["symbol"], row["peer"]], abs=1e-12
        )
        approx_top[row["symbol"]].append(row["correlation"])
        assert row["place"] == len(approx_top[row["symbol"]]) <= 5 and row[
            "correlation"
        ] == min(approx_top[row["symbol"]])
    hits = sum(
        value >= exact_top[symbol].min() - 1e-9
        for symbol, values in approx_top.items()
        for value in values
    )
    assert hits >= 0.9 * sum(map(len, exact_top.values()))


@parametrize_query(analytics.volatility_forecast)
def test_volatility_forecast_covers_holdout_set_and_beats_mean_baseline(
    result, data_dir
):
    examples_sql = f"SELECT symbol, date, abs(log_return) AS actual FROM ({analytics.DAILY_RETURNS_SQL}) WHERE actual >= 0"
    assert_same_rows(
        result.drop_columns("forecast"),
        run_sql(data_dir, f"{examples_sql} AND year(date) >= 2025"),
    )
    actual, forecast = (result[name].to_numpy() for name in ("actual", "forecast"))
    assert np.isfinite(forecast).all() and (forecast >= 0).all()
    if len(result) >= 500:
        train_mean = (
            run_sql(data_dir, f"{examples_sql} AND year(date) < 2025")["actual"]
            .to_numpy()
            .mean()
        )
        assert (
            np.square(actual - forecast).mean()
            < 0.9 * np.square(actual - train_mean).mean()
        )
