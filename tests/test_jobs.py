"""Tests for batch job reporting, skip conditions, idempotency and failure recovery."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from candlemill import execution
from candlemill.plans import daily, ingest, research
from candlemill.schemas import DAILY_CLOSES, DAY_ARCHIVES
from candlemill.sources.history import History
from candlemill.sources.store import Store
from candlemill.sources.tables import VersionedTable
from tests.building import (
    DAY,
    TODAY,
    YESTERDAY,
    make_archive,
    at,
    make_bar,
    make_daily_bars,
    make_daily_row,
    make_df,
    make_live_bar,
    make_checksum_file,
    table,
)
from tests.comparing import assert_same_rows, column, to_records
from tests.stopping import Stop, inject_failure_once

NOW = at(TODAY, "23:58")


def closes(store) -> dict:
    return {
        (row.date, row.symbol): (row.close, row.provisional)
        for row in store.daily.read().collect()
    }


def get_report_counts(report) -> tuple[int, int, int]:
    return report.downloaded, report.skipped, report.failed


def test_invalid_archives_fail_in_isolation_and_are_retried(store, dataset_of):
    days = [TODAY - DAY * age for age in range(5)]
    archives = [
        make_archive("A", days[0]),
        make_archive("A", days[1]),
        make_archive("A", days[2]),
        make_archive("A", days[3], b"no zip"),
    ]
    data = dataset_of(
        day_archives=archives,
        archive_checksums=[
            make_checksum_file(archives[1], " {upper}"),
            make_checksum_file(archives[2], "0"),
        ],
    )

    def run_ingest(checksums):
        return ingest.ingest_history(
            store,
            data["catalog_pages"],
            data["day_archives"],
            checksums,
            TODAY,
            days[4],
            ["A"],
        )

    report = run_ingest(data["archive_checksums"])
    assert get_report_counts(report) == (1, 1, 2)
    assert column(report.failures().orderBy("file_date"), "reason") == [
        "BadZipFile: File is not a zip file",
        "checksum mismatch",
    ]
    assert (
        column(store.history.read(), "source_checksum")
        == [make_checksum_file(archives[1], "{upper}")["body"]] * 2
    )
    (parquet_path,) = Path(store.root, "history").rglob("*.parquet")
    assert pq.read_metadata(parquet_path).row_group(0).column(0).compression == "ZSTD"

    assert (
        get_report_counts(run_ingest(data["archive_checksums"])) == (0, 1, 2)
        and store.history.read().count() == 2
    )
    assert_same_rows(
        store.archive_log.read()
        .filter("reason IS NOT NULL")
        .select(report.failures().columns),
        report.failures(),
    )
    assert (
        get_report_counts(run_ingest(None)) == (1, 1, 1)
        and store.history.read().count() == 4
    )


def test_daily_update_is_noop_on_empty_history(store, dataset_of):
    data = dataset_of(day_archives=[make_archive("A", YESTERDAY)])
    assert get_report_counts(
        daily.daily_update(
            store, data["day_archives"], data["archive_checksums"], TODAY
        )
    ) == (0, 0, 0)
    assert not Path(store.root).exists()


def test_full_build_overwrites_table_with_sorted_rows_unless_input_is_empty(
    spark, store_of
):
    store = store_of(daily_closes=[make_daily_row("OLD", TODAY - DAY * 400, False)])
    assert (
        daily.build_daily_closes(make_df(spark, [make_bar("A", None)]), store.daily)
        is None
    )
    assert column(store.daily.read(), "symbol") == ["OLD"]
    summary = daily.build_daily_closes(
        make_df(
            spark, make_daily_bars("B", [1.0] * 3) + make_daily_bars("A", [1.0] * 2)
        ),
        store.daily,
    )
    assert summary.asDict() == {"num_rows": 5, "symbols": 2, "days": 3}
    (partition_dir,) = Path(store.root, "daily", "data").glob("*/part=*")
    assert (
        pq.read_table(partition_dir)["symbol"].to_pylist()
        == column(store.daily.read(), "symbol")
        == list("BABAB")
    )


def test_resampled_bars_can_be_read_by_width(spark, tmp_path):
    output_path = str(tmp_path / "bars")
    assert (
        research.build_resampled(make_df(spark, []), output_path) is None
        and not Path(output_path).exists()
    )
    summary = research.build_resampled(
        make_df(spark, make_daily_bars("A", [1.0, 2.0])), output_path, [60, 10_080]
    )
    assert tuple(summary) == (3, 1, "2025-01-06 00:00:00", "2025-01-09 00:00:00")
    assert pq.read_table(output_path)["width_minutes"].to_pylist() == [60, 60, 10_080]
    weekly_df = research.read_resampled(spark, output_path).filter(
        "width_minutes = 10080"
    )
    assert [(row.open, row.close) for row in weekly_df.collect()] == [(1, 2)]


def test_written_bars_are_ordered_by_symbol_and_time(spark, store, tmp_path):
    keys = [
        (symbol, at(YESTERDAY, time_of_day))
        for symbol in "ABC"
        for time_of_day in ("01:00", "02:00", "03:00")
    ]
    bars_df = make_df(spark, [make_bar(*key) for key in keys[::-1]])
    store.history.append(bars_df, TODAY)
    research.build_resampled(bars_df, str(tmp_path / "wider"))
    for output_dir in (Path(store.root, "history"), tmp_path / "wider"):
        rows = [
            row
            for path in sorted(output_dir.rglob("*.parquet"))
            for row in pq.ParquetFile(path).read().to_pylist()
        ]
        assert [(row["symbol"], row["open_time"]) for row in rows] == keys


def test_official_rows_are_upserted_by_symbol(store_of):
    store = store_of(
        daily_closes=[
            make_daily_row("A", YESTERDAY, True),
            make_daily_row("B", YESTERDAY, True),
            make_daily_row("D", YESTERDAY, None),
        ],
        minute_bars=[
            make_bar("A", at(YESTERDAY)),
            make_bar("C", at(YESTERDAY)),
            make_bar("A", at(YESTERDAY - DAY)),
        ],
    )
    assert (
        not daily.upsert_daily(store, YESTERDAY - DAY * 30)
        and store.daily.version().number == 0
    )
    expected = {"A": (100, False), "B": (1, True), "C": (100, False), "D": (1, False)}
    for _ in range(2):
        assert daily.upsert_daily(store, YESTERDAY, window_days=0)
        assert closes(store) == {
            (YESTERDAY, symbol): row for symbol, row in expected.items()
        }


def test_legacy_file_without_provisional_column_is_treated_as_official(spark, store):
    Path(store.root, "daily").mkdir(parents=True)
    legacy_table = table(
        [make_daily_row("OLD", YESTERDAY, None)], DAILY_CLOSES
    ).drop_columns("provisional")
    pq.write_table(legacy_table, Path(store.root, "daily", "closes.parquet"))
    store.history.append(make_df(spark, [make_bar("A", at(YESTERDAY))]), TODAY)
    daily.upsert_daily(store, YESTERDAY)
    assert closes(store) == {
        (YESTERDAY, "OLD"): (1, False),
        (YESTERDAY, "A"): (100, False),
    }


def test_missing_daily_table_is_built_from_full_history_not_live_bars(spark, store):
    assert (
        daily.upsert_provisional(store, TODAY, NOW).skip_reason == daily.SKIP_NO_TABLE
    )
    store.history.append(make_df(spark, [make_bar("A", at(TODAY - DAY * 99))]), TODAY)
    assert daily.upsert_daily(store, YESTERDAY) and list(closes(store)) == [
        (TODAY - DAY * 99, "A")
    ]


@pytest.mark.parametrize(
    ("live", "flag", "reason"),
    [
        (make_live_bar("A", "23:48"), True, None),
        (make_live_bar("A", "23:47:59.999"), True, daily.SKIP_STALE_FEED),
        (make_live_bar("A", "23:57", day=YESTERDAY), True, daily.SKIP_NO_BARS),
        (make_live_bar("A", "23:57"), False, daily.SKIP_ALREADY_OFFICIAL),
        (make_live_bar("A", "23:57"), None, daily.SKIP_ALREADY_OFFICIAL),
    ],
)
def test_provisional_upsert_replaces_entire_day_or_is_skipped(
    store_of, live, flag, reason
):
    store = store_of(
        live_bars=[live],
        daily_closes=[
            make_daily_row("A", YESTERDAY, False),
            make_daily_row("B", TODAY, flag),
        ],
    )
    result = daily.upsert_provisional(store, TODAY, NOW)
    assert (result.skip_reason, result.is_degraded) == (reason, False)
    expected_today = (
        {(TODAY, "A"): (100, True)}
        if result.written
        else {(TODAY, "B"): (1, bool(flag))}
    )
    assert closes(store) == {(YESTERDAY, "A"): (1, False), **expected_today}


def test_provisional_upsert_is_skipped_on_concurrent_official_write(
    spark, store_of, monkeypatch
):
    store = store_of(live_bars=[make_live_bar("A", "23:57")])
    concurrent_table = Store(spark, store.root).daily
    original_replace_where = store.daily.replace_where

    def replace_after_concurrent_upsert(*args):
        concurrent_table.upsert(
            make_df(spark, [make_daily_row("B", TODAY, False)], DAILY_CLOSES),
            daily.DAILY_KEY,
        )
        original_replace_where(*args)

    monkeypatch.setattr(store.daily, "replace_where", replace_after_concurrent_upsert)
    assert (
        daily.upsert_provisional(store, TODAY, NOW).skip_reason
        == daily.SKIP_ALREADY_OFFICIAL
    )
    assert closes(store) == {(TODAY, "B"): (1, False)}


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_archive_content_is_shuffled_once_regardless_of_join_strategy(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(execution, "BROADCAST_ROWS", broadcast_rows)
    session = spark.newSession()
    plans = []
    original_stage = History.stage
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def capture_plan_and_stage(history, bars, today):
        plans.append(bars._jdf.queryExecution().executedPlan().toString())
        return original_stage(history, bars, today)

    monkeypatch.setattr(History, "stage", capture_plan_and_stage)
    store = Store(session, tmp_path)
    archives_df = make_df(
        session, [make_archive(symbol, YESTERDAY) for symbol in "AB"], DAY_ARCHIVES
    )
    ingest.ingest_history(
        store, archives_df, archives_df, None, TODAY, YESTERDAY, ["A"]
    )
    assert column(store.history.read(), "symbol") == ["A", "A"]
    assert plans[0].split("LocalTableScan")[0].count("Exchange") == 1


def test_degraded_feed_is_published_with_warning(store_of, caplog):
    stale_bars = [make_live_bar(symbol, "12:00", day=YESTERDAY) for symbol in "BC"]
    store = store_of(
        live_bars=[
            make_live_bar("A", "23:57"),
            make_live_bar("A", "23:57", "current"),
            *stale_bars,
        ]
    )
    result = daily.upsert_provisional(store, TODAY, NOW)
    assert result.written and result.is_degraded and "degraded" in caplog.text
    assert column(store.daily.read(), "volume") == [10]


@pytest.mark.parametrize(
    "stage", [(History, "commit"), (VersionedTable, "upsert")], ids=["load", "merge"]
)
def test_daily_update_recovers_after_failure(store_of, dataset_of, monkeypatch, stage):
    store = store_of(
        minute_bars=[make_bar("A", at(TODAY - DAY * 30))],
        daily_closes=[make_daily_row("A", YESTERDAY, True)],
    )
    archives_df = dataset_of(
        day_archives=[make_archive("A", YESTERDAY), make_archive("A", TODAY)]
    )["day_archives"]
    inject_failure_once(monkeypatch, *stage)
    with pytest.raises(Stop):
        daily.daily_update(store, archives_df, None, TODAY)
    assert closes(store) == {(YESTERDAY, "A"): (1, True)}
    daily.daily_update(store, archives_df, None, TODAY)
    assert (
        closes(store) == {(YESTERDAY, "A"): (101, False)}
        and store.history.read().count() == 3
    )


@pytest.fixture
def evening_store(store_of):
    live_bars = [
        make_live_bar(symbol, *time_and_tier)
        for symbol in "AB"
        for time_and_tier in (("23:56", "intraday"), ("23:57", "current"))
    ]
    return store_of(
        minute_bars=[make_bar("A", at(YESTERDAY))],
        live_bars=live_bars,
        daily_closes=[make_daily_row("A", YESTERDAY, True)],
    )


def test_rollover_without_archives_clears_intraday_tier_and_keeps_provisional_rows(
    evening_store, dataset_of
):
    snapshot, _ = daily.midnight_rollover(
        evening_store, dataset_of()["day_archives"], None, TODAY
    )
    assert snapshot.written and closes(evening_store)[YESTERDAY, "A"] == (1, True)
    assert column(evening_store.live.read(), "tier") == ["current"] * 2


def test_rollover_recovers_from_failure_before_upsert_and_keeps_snapshot(
    evening_store, dataset_of, monkeypatch
):
    archives_df = dataset_of(day_archives=[make_archive("A", TODAY)])["day_archives"]
    inject_failure_once(monkeypatch, daily, "upsert_daily")
    with pytest.raises(Stop):
        daily.midnight_rollover(evening_store, archives_df, None, TODAY)
    daily.midnight_rollover(evening_store, archives_df, None, TODAY)
    rows = to_records(
        evening_store.daily.read()
        .orderBy("date", "symbol")
        .select("close", "volume", "provisional")
    )
    assert [tuple(row.values()) for row in rows] == [
        (100, 10, False),
        (101, 20, False),
        (100, 20, True),
    ]
