"""Tests that live streaming state stays bounded and micro-batches read only the data they need."""

from __future__ import annotations

import os
import random
import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from candlemill.plans import daily
from candlemill.queries import streams
from candlemill.sources import files
from candlemill.sources.dataset import Dataset
from candlemill.sources.store import Store
from candlemill.sources.tables import AppendLog
from candlemill.streaming import closes, gaps, live
from tests.building import (
    DAY,
    MINUTE,
    TODAY,
    YESTERDAY,
    at,
    make_bar,
    make_event,
    append_file,
    make_message,
    page,
)
from tests.comparing import assert_same_rows, column, run_sql


def make_tick(seq: int, open_time, received_at=None, closed: bool = True) -> dict:
    return make_message(
        seq,
        make_event(make_bar("A", open_time), closed),
        received_at or open_time + MINUTE,
    )


def read_state_store(spark, state_dir: str):
    return spark.read.load(f"{state_dir}/checkpoint", "statestore")


def test_running_bars_match_batch_aggregation_and_closed_days_are_evicted_from_state(
    spark, store, dataset_of
):
    rng = random.Random(7)
    data = dataset_of()
    now = at(YESTERDAY - DAY, "23:50")
    for batch in range(6):
        messages = []
        for seq in range(batch * 100, batch * 100 + 100):
            now += DAY - MINUTE * 20 if seq in (230, 460) else MINUTE / 12
            open_time = now.replace(second=0) + rng.choice(
                [MINUTE * 0] * 6 + [-MINUTE, -MINUTE * 7, -DAY, DAY]
            )
            row = make_bar(
                rng.choice("AAAABCD"),
                open_time,
                float(rng.randint(1, 99)),
                volume=float(seq),
            )
            messages.append(make_message(seq, make_event(row, rng.random() < 0.3), now))
        append_file(data.folder, "feed_messages", rng.sample(messages, len(messages)))
    feed_df = Dataset(spark, data.folder, files_per_batch=1).stream("feed_messages")
    closes.start_provisional_closes(store, feed_df).awaitTermination()
    expected = run_sql(data.folder, streams.STREAM_RUNNING_DAILY_SQL)
    assert_same_rows(closes.provisional_snapshots(store).running_bars(), expected)
    state_df = read_state_store(spark, store.state_folder("provisional_closes"))
    assert (
        len(expected) > 12
        and max(
            column(state_df.selectExpr("size(value.groupState.days) AS days"), "days")
        )
        <= 2
    )


def test_running_bar_built_only_from_superseded_current_bar_is_retracted(
    store, dataset_of
):
    data = dataset_of()
    snapshots = closes.provisional_snapshots(store)
    open_tick = make_tick(1, at(TODAY, "12:00"), closed=False)
    late_tick = make_tick(2, at(YESTERDAY), at(TODAY, "13:00"))
    for tick, expected_count in ((open_tick, 1), (late_tick, 0)):
        append_file(data.folder, "feed_messages", [tick])
        snapshots.start(data.stream("feed_messages")).awaitTermination()
        assert snapshots.running_bars().count() == expected_count


def test_gap_filling_prunes_page_partitions_and_accepts_late_pages(
    spark, store, dataset_of
):
    old_bar = make_bar("A", at(TODAY - DAY * 9))
    rows = [make_bar("A", at(YESTERDAY, "23:58") + MINUTE * step) for step in range(4)]
    data = dataset_of(
        rest_pages=[
            page(1, [old_bar], at(TODAY)),
            page(2, rows[1:2], at(TODAY, "01:00")),
        ]
    )

    def ingest_and_get_sources(table_name: str, records: list[dict]) -> list[str]:
        append_file(data.folder, table_name, records)
        gaps.start_gap_filling(
            store, data.stream("feed_messages"), data.stream("rest_pages")
        ).awaitTermination()
        return column(
            store.live.closed_bars([YESTERDAY, TODAY]).orderBy("open_time"), "source"
        )

    assert ingest_and_get_sources(
        "feed_messages", [make_tick(1, rows[0]["open_time"])]
    ) == ["feed"]
    # Corrupt the files so that rereading the raw pages or scanning an unrelated day's partition fails.
    old_partition = Path(store.root, "live", "pages", f"day={old_bar['file_date']}")
    for path in [
        *old_partition.rglob("*.parquet"),
        *Path(data.folder, "rest_pages.parquet").iterdir(),
    ]:
        path.write_bytes(b"not Parquet")
    later_messages = [
        make_tick(2, rows[3]["open_time"]),
        make_message(3, "pong", at(TODAY + DAY * 30)),
    ]
    assert ingest_and_get_sources("feed_messages", later_messages) == [
        "feed",
        "fill",
        "feed",
    ]
    assert ingest_and_get_sources(
        "rest_pages", [page(3, rows[2:], at(TODAY, "01:00"))]
    ) == ["feed", "fill", "fill", "feed"]
    assert (
        old_partition.is_dir()
        and read_state_store(spark, store.state_folder("live")).count() == 1
    )


@pytest.mark.parametrize("start", [gaps.start_gap_detection, gaps.start_gap_filling])
def test_gaps_and_state_are_computed_from_single_feed_scan(
    store, dataset_of, monkeypatch, start
):
    monkeypatch.setattr("candlemill.sources.dataset.underuses_cores", lambda df: False)
    data = dataset_of(
        feed_messages=[make_tick(seq, at(TODAY) + MINUTE * 2 * seq) for seq in range(5)]
    )
    query = start(store, data.stream("feed_messages"))
    query.awaitTermination()
    assert (query.lastProgress.numInputRows, store.live.gaps.read().count()) == (5, 4)


def test_page_file_with_old_mtime_still_fills_gap(store, dataset_of):
    rows = [make_bar("A", at(TODAY) + MINUTE * step) for step in range(3)]
    data = dataset_of(
        feed_messages=[make_tick(seq, rows[seq]["open_time"]) for seq in (0, 2)]
    )
    gaps.start_gap_filling(
        store, data.stream("feed_messages"), data.stream("rest_pages")
    ).awaitTermination()
    append_file(data.folder, "rest_pages", [page(1, rows, at(TODAY, "01:00"))])
    os.utime(
        max(Path(data.folder, "rest_pages.parquet").iterdir()),
        (at(TODAY - DAY * 30).timestamp(),) * 2,
    )
    gaps.start_gap_filling(
        store, data.stream("feed_messages"), data.stream("rest_pages")
    ).awaitTermination()
    assert column(store.live.closed_bars().orderBy("open_time"), "source") == [
        "feed",
        "fill",
        "feed",
    ]


def test_closed_days_expire_and_unused_paths_are_safe_to_delete(
    spark, store_of, dataset_of
):
    rows = [make_bar("A", at(YESTERDAY, "23:55") + MINUTE * step) for step in range(9)]
    data = dataset_of(rest_pages=[page(1, rows, at(TODAY, "01:00"))])
    root = store_of(daily_closes=[]).root
    open_times = [row["open_time"] for row in rows]

    def ingest_and_vacuum(*messages: dict) -> dict:
        append_file(data.folder, "feed_messages", list(messages))
        sources = data.stream("feed_messages"), data.stream("rest_pages")
        live.start_live_store(
            Store(spark, root), *sources, symbols=["A", "B"], keep_days=0
        ).awaitTermination()
        for path in (
            Path(path.removeprefix("file:"))
            for path in Store(spark, root).unused_paths()
        ):
            assert path.is_relative_to(root)
            shutil.rmtree(path) if path.is_dir() else path.unlink()
        return {
            (kind, symbol): count
            for kind, symbol, count, *_ in Store(spark, root).live.holdings().collect()
        }

    stalled_symbol_tick = make_message(
        3, make_event(make_bar("B", open_times[2])), open_times[3]
    )
    initial_counts = ingest_and_vacuum(
        make_tick(1, open_times[0]),
        make_tick(2, open_times[2]),
        stalled_symbol_tick,
        make_message(4, "pong", open_times[3]),
    )
    assert (
        initial_counts["intraday", "A"],
        initial_counts["gap", "A"],
        initial_counts["rejected", ""],
    ) == (3, 1, 1)
    expected_counts = {
        ("intraday", "A"): 3,
        ("gap", "A"): 1,
        ("current", "A"): 1,
        ("current", "B"): 1,
    }
    assert (
        ingest_and_vacuum(
            make_tick(5, open_times[3], open_times[7]), make_tick(6, open_times[7])
        )
        == expected_counts
    )
    assert ingest_and_vacuum(make_tick(7, open_times[8])) == expected_counts | {
        ("intraday", "A"): 4
    }
    assert {path.name for path in Path(root, "live").glob("*/day=*")} == {
        f"day={TODAY}"
    }
    assert (
        daily.upsert_provisional(
            Store(spark, root), YESTERDAY, open_times[3]
        ).skip_reason
        == daily.SKIP_NO_BARS
    )


def test_stream_running_past_midnight_deletes_its_expired_files(
    spark, store, dataset_of, monkeypatch
):
    monkeypatch.setattr(files, "RETENTION_SECONDS", 0)
    data = dataset_of(feed_messages=[make_tick(0, at(TODAY - DAY * 2))])
    for seq, day in enumerate((YESTERDAY, TODAY), 1):
        append_file(data.folder, "feed_messages", [make_tick(seq, at(day))])
    feed_df = Dataset(spark, data.folder, files_per_batch=1).stream("feed_messages")
    live.start_live_store(store, feed_df, symbols="A").awaitTermination()
    retained_partitions = {
        path.parent.parent.name
        for path in Path(store.root, "live", "bars").rglob("*.parquet")
    }
    assert retained_partitions == {f"day={YESTERDAY}", f"day={TODAY}"}


def test_compaction_bounds_active_files_per_day_across_many_runs(spark, tmp_path):
    def open_log() -> AppendLog:
        return AppendLog(spark, str(tmp_path), spark.range(0).schema, f"DATE '{TODAY}'")

    def append_and_count_files(row_id: int) -> int:
        open_log().append(
            spark.range(row_id, row_id + 1, numPartitions=1), is_laid_out=True
        )
        return len(open_log().entries().inputFiles())

    with ThreadPoolExecutor(4) as pool:
        assert max(pool.map(append_and_count_files, range(102))) < 40
    assert (
        sorted(column(open_log().entries(), "id")) == list(range(102))
        and len(open_log().entries().inputFiles()) == 3
    )
