"""Test that each streaming job matches the equivalent batch query over all messages when it runs in
several micro-batches and restarts after a mid-batch failure."""

from __future__ import annotations

import threading
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from candlemill.operators.coverage import stored_symbols
from candlemill.plans import daily
from candlemill.queries import ingest, streams
from candlemill.sources.dataset import TABLE_SCHEMAS, Dataset
from candlemill.sources.feed import filter_rejected_messages, filter_valid_ticks
from candlemill.sources.store import Store
from candlemill.sources.tables import AppendLog, VersionedTable
from candlemill.streaming import (
    aggregates,
    closes,
    deployment,
    gaps,
    live,
    stalls,
    ticks,
)
from candlemill.streaming.runner import await_all
from tests.brute_force import read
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
from tests.comparing import assert_same_rows, column, to_records, run_sql
from tests.stopping import Stop, inject_failure_once
from tests.test_queries_against_brute_force import replay_daily_updates


class DatasetReplay:
    """Replay the edge-case dataset with one table split into three files, one per micro-batch."""

    def __init__(
        self,
        spark,
        source: str,
        folder: Path,
        name: str = "feed_messages",
        order_by: str = "seq",
    ):
        self.source = source
        self.name = name
        self.location = str(folder / "job")
        for other_table in TABLE_SCHEMAS.keys() - {name}:
            (folder / f"{other_table}.parquet").symlink_to(
                f"{source}/{other_table}.parquet"
            )
        rows = sorted(read(source, name), key=lambda row: row[order_by])
        boundaries = [0, len(rows) * 5 // 10, len(rows) * 9 // 10, len(rows)]
        for start, end in zip(boundaries, boundaries[1:]):
            append_file(folder, name, rows[start:end][::-1])
        self.data = Dataset(spark, folder, files_per_batch=1)

    def run_with_a_stop(self, start_query) -> None:
        """Run a job until it hits the injected failure, then restart it and run to completion."""
        with pytest.raises(StreamingQueryException, match="Stop"):
            start_query(self.data.stream(self.name)).awaitTermination()
        start_query(self.data.stream(self.name)).awaitTermination()

    def run_repeating_the_last_batch(self, start_query) -> None:
        """Run a job, delete its last checkpoint commit, and restart it to replay that batch."""
        start_query(self.data.stream(self.name)).awaitTermination()
        for commit_file in Path(self.location, "checkpoint", "commits").glob("*2*"):
            commit_file.unlink()
        start_query(self.data.stream(self.name)).awaitTermination()

    def pages(self):
        return self.data.stream("rest_pages")

    def expected(self, sql: str):
        return run_sql(self.source, sql)


@pytest.fixture
def replay(spark, datasets, tmp_path) -> DatasetReplay:
    return DatasetReplay(spark, datasets["awkward"], tmp_path)


def test_tick_stream_writes_ticks_and_rejects_idempotently(spark, replay):
    symbols = stored_symbols(replay.data["minute_bars"])
    replay.run_repeating_the_last_batch(
        lambda messages: ticks.start_tick_stream(messages, symbols, replay.location)
    )
    parsed_df = ticks.read_parsed_messages(spark, replay.location)
    assert_same_rows(
        filter_valid_ticks(parsed_df), replay.expected(streams.STREAM_TICKS_SQL)
    )
    assert_same_rows(
        filter_rejected_messages(parsed_df),
        replay.expected(ingest.REJECTED_MESSAGES_SQL),
    )


def test_closed_bar_stream_is_idempotent_and_partitioned_by_date(spark, replay):
    replay.run_repeating_the_last_batch(
        lambda messages: ticks.start_closed_bar_stream(messages, replay.location)
    )
    assert_same_rows(
        ticks.read_closed_bars(spark, replay.location),
        replay.expected(streams.STREAM_CLOSED_BARS_SQL),
    )
    assert Path(replay.location, "table", f"date={TODAY}").is_dir()


def test_current_bar_stream_recovers_from_failure(spark, replay, monkeypatch):
    inject_failure_once(monkeypatch, VersionedTable, "replace", call=2, after=True)
    replay.run_with_a_stop(
        lambda messages: ticks.start_current_bar_stream(messages, replay.location)
    )
    assert_same_rows(
        ticks.current_bar_table(spark, replay.location).read(),
        replay.expected(streams.STREAM_CURRENT_BAR_SQL),
    )


@pytest.mark.parametrize(
    ("merge_every", "step"),
    [(1, ("replace", 1)), (9, ("replace_where", 2))],
    ids=["merging", "adding"],
)
def test_intraday_buffer_evicts_in_arrival_order(
    spark, replay, monkeypatch, merge_every, step
):
    buffer = ticks.IntradayBuffer(spark, replay.location, 25, merge_every)
    inject_failure_once(monkeypatch, VersionedTable, *step, after=True)
    replay.run_with_a_stop(buffer.start)
    assert_same_rows(
        buffer.read(),
        replay.expected(streams.STREAM_INTRADAY_BUFFER_SQL.replace("<= 1440", "<= 25")),
    )


@pytest.mark.parametrize(
    "after",
    [False, True],
    ids=["before its gaps are saved", "after its gaps are saved"],
)
def test_each_gap_is_reported_once(store, replay, monkeypatch, after):
    inject_failure_once(monkeypatch, AppendLog, "append", call=2, after=after)
    replay.run_with_a_stop(lambda messages: gaps.start_gap_detection(store, messages))
    assert_same_rows(
        store.live.gaps.read(), replay.expected(streams.STREAM_GAP_DETECT_SQL)
    )
    assert [path.name for path in Path(store.root, "live").iterdir()] == ["gaps"]


def test_gap_filling_recovers_from_failure(store, replay, monkeypatch):
    inject_failure_once(monkeypatch, AppendLog, "append", call=4, after=True)
    replay.run_with_a_stop(
        lambda messages: gaps.start_gap_filling(store, messages, replay.pages())
    )
    assert_same_rows(
        store.live.closed_bars().drop("landed_at"),
        replay.expected(streams.STREAM_GAP_FILL_SQL),
    )


def test_live_job_recovers_from_failure_and_invokes_callbacks(
    store, replay, monkeypatch
):
    inject_failure_once(monkeypatch, VersionedTable, "replace", call=2)
    seen_ticks, seen_bars = set(), set()
    replay.run_with_a_stop(
        lambda messages: live.follow_feed(
            store,
            messages,
            replay.pages(),
            symbols=stored_symbols(replay.data["minute_bars"]),
            on_tick=lambda df: seen_ticks.update(column(df, "seq")),
            on_bar=lambda df: seen_bars.update(
                (row["symbol"], row["open_time"]) for row in to_records(df)
            ),
        )
    )
    assert_same_rows(
        store.live.read().drop("row_no"), replay.expected(streams.STREAM_LIVE_STORE_SQL)
    )
    assert_same_rows(
        store.live.rejects.read(), replay.expected(ingest.REJECTED_MESSAGES_SQL)
    )
    assert seen_ticks == set(
        replay.expected(streams.STREAM_TICKS_SQL)["seq"].to_pylist()
    )
    assert seen_bars == {
        (row["symbol"], row["open_time"])
        for row in to_records(store.live.closed_bars())
    }
    assert not Path(store.root, "history").exists()


@pytest.mark.parametrize(
    "step",
    [("replace_where", 1), ("upsert", 2)],
    ids=["after publishing", "after its running bars are saved"],
)
def test_provisional_closes_recover_from_failure(spark, replay, monkeypatch, step):
    store = Store(
        spark, replay.location, replay.data, daily_path=f"{replay.location}/published"
    )
    inject_failure_once(monkeypatch, VersionedTable, *step, after=True)
    replay.run_with_a_stop(
        lambda messages: closes.start_provisional_closes(store, messages)
    )
    assert_same_rows(
        store.daily.read(), replay.expected(streams.STREAM_PROVISIONAL_CLOSE_SQL)
    )
    assert column(closes.snapshot_log(store).read().orderBy("date"), "skip_reason") == [
        daily.SKIP_STALE_FEED,
        None,
        None,
    ]
    running_bars_df = closes.provisional_snapshots(store).running_bars()
    assert_same_rows(running_bars_df, replay.expected(streams.STREAM_RUNNING_DAILY_SQL))
    assert_same_rows(
        spark.read.parquet(f"{replay.location}/published"), store.daily.read()
    )


def test_resampling_recovers_from_failure(spark, replay, monkeypatch):
    inject_failure_once(monkeypatch, VersionedTable, "upsert", call=2, after=True)
    replay.run_with_a_stop(
        lambda messages: aggregates.start_resampling(messages, replay.location)
    )
    table = aggregates.live_resampled_table(spark, replay.location)
    assert_same_rows(table.read(), replay.expected(streams.STREAM_RESAMPLE_BARS_SQL))


def test_feed_coverage_recovers_from_failure(spark, replay, monkeypatch):
    inject_failure_once(monkeypatch, VersionedTable, "upsert", call=2, after=True)
    replay.run_with_a_stop(
        lambda messages: aggregates.start_feed_coverage(messages, replay.location)
    )
    coverage_df = aggregates.read_feed_coverage(spark, replay.location)
    assert_same_rows(
        coverage_df, aggregates.feed_coverage(replay.data["feed_messages"])
    )


def test_feed_coverage_counts_message_arriving_nine_days_late(spark, tmp_path):
    for seq, day in enumerate([TODAY - DAY * 9, TODAY, TODAY, TODAY - DAY * 9]):
        append_file(
            tmp_path,
            "feed_messages",
            [make_message(seq, make_event(make_bar(f"S{seq}", at(day))), at(day))],
        )
    messages = Dataset(spark, tmp_path, files_per_batch=1).stream("feed_messages")
    aggregates.start_feed_coverage(messages, str(tmp_path / "job")).awaitTermination()
    assert (
        aggregates.read_feed_coverage(spark, str(tmp_path / "job"))
        .drop("hour")
        .collect()
        == [(2, 0, 2, 2)] * 2
    )


@pytest.mark.parametrize(
    "after",
    [False, True],
    ids=["before its state is saved", "after its state is saved"],
)
def test_stall_alerts_recover_from_failure(spark, replay, monkeypatch, after):
    inject_failure_once(monkeypatch, VersionedTable, "replace", call=2, after=after)
    replay.run_with_a_stop(
        lambda messages: stalls.StallAlerts(spark, replay.location).start(messages)
    )
    alerts_df = stalls.StallAlerts(spark, replay.location).read()
    assert_same_rows(alerts_df, replay.expected(streams.STREAM_STALL_ALERTS_SQL))


def test_alert_opens_during_stall_and_resolves_only_on_newer_bar(
    spark, dataset_of, tmp_path
):
    dataset = dataset_of()
    alerts = stalls.StallAlerts(spark, str(tmp_path), MINUTE * 2)

    def ingest_and_get_alerts(arrival_minute: int, bar_minute: int) -> list[tuple]:
        tick = make_event(make_bar("A", at(TODAY) + MINUTE * bar_minute))
        append_file(
            dataset.folder,
            "feed_messages",
            [make_message(arrival_minute, tick, at(TODAY) + MINUTE * arrival_minute)],
        )
        alerts.start(dataset.stream("feed_messages")).awaitTermination()
        return [(row["resumed_at"], row["age_ms"]) for row in to_records(alerts.read())]

    assert ingest_and_get_alerts(2, 0) == []
    assert ingest_and_get_alerts(3, 0) == [(None, 180_000)]
    assert ingest_and_get_alerts(5, 4) == [(at(TODAY, "00:05"), 300_000)]


def test_late_pages_backfill_gaps_after_feed_ends(
    spark, datasets, store, tmp_path, monkeypatch
):
    replay = DatasetReplay(
        spark, datasets["awkward"], tmp_path, "late_pages", "landed_at"
    )
    gaps.start_gap_filling(
        store, replay.data.stream("feed_messages"), replay.pages()
    ).awaitTermination()
    inject_failure_once(monkeypatch, AppendLog, "append", call=2, after=True)
    replay.run_with_a_stop(lambda pages: gaps.start_refills(store, pages))
    assert_same_rows(store.live.closed_bars(), replay.expected(streams.REFILL_GAPS_SQL))
    assert "refill" in column(store.live.closed_bars(), "source")


def test_checkpoint_loss_does_not_skip_data(spark, store, replay, tmp_path):
    """After checkpoint loss, the live tier is unchanged; the buffer raises because its parts are keyed by batch ID."""
    symbols = stored_symbols(replay.data["minute_bars"])
    buffer = ticks.IntradayBuffer(spark, replay.location)
    single_batch_stream = Dataset(spark, replay.data.folder).stream("feed_messages")
    for run in range(2):
        live.follow_feed(
            store, single_batch_stream, replay.pages(), symbols=symbols
        ).awaitTermination()
        Path(store.state_folder("live"), "checkpoint").rename(tmp_path / f"lost-{run}")
    assert_same_rows(
        store.live.read().drop("row_no"), replay.expected(streams.STREAM_LIVE_STORE_SQL)
    )

    buffer.start(replay.data.stream("feed_messages")).awaitTermination()
    Path(replay.location, "checkpoint").rename(tmp_path / "lost")
    with pytest.raises(StreamingQueryException, match="was it reset"):
        buffer.start(single_batch_stream).awaitTermination()


def test_live_tier_rejects_different_job_type(store, dataset_of):
    messages = dataset_of(
        feed_messages=[make_message(1, make_event(make_bar("A", at(TODAY))))]
    ).stream("feed_messages")
    gaps.start_gap_detection(store, messages).awaitTermination()
    with pytest.raises(ValueError, match="is kept by gap detection"):
        live.follow_feed(store, messages)


def test_live_batch_with_rejects_gaps_and_fills_stays_within_spark_job_limit(
    spark, store, datasets
):
    dataset = Dataset(spark, datasets["awkward"])
    query = live.follow_feed(
        store, dataset.stream("feed_messages"), dataset.stream("rest_pages")
    )
    query.awaitTermination()
    assert (
        0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup(query.runId)) <= 14
    )


def test_scheduled_updates_and_snapshots_recover_from_failure(
    spark, replay, monkeypatch
):
    store = Store(spark, replay.location, replay.data)
    inject_failure_once(monkeypatch, deployment, "upsert_daily", call=2)
    with pytest.raises(StreamingQueryException, match="Stop"):
        await_all(*deployment.start_with_scheduled_updates(store, replay.data))
    await_all(*deployment.start_with_scheduled_updates(store, replay.data))
    assert_same_rows(store.daily.read(), replay_daily_updates(replay.source))
    assert (
        deployment.update_log(store).read().count() == 9
        and closes.snapshot_log(store).read().count() == 3
    )
    assert store.live.today() == TODAY and "fill" in column(
        store.live.closed_bars(), "source"
    )


def test_scheduled_update_does_not_block_live_tier(store_of, dataset_of, monkeypatch):
    messages = [
        make_message(
            1, make_event(make_bar("A", at(TODAY, "04:59"))), at(TODAY, "05:00")
        )
    ]
    store = store_of(minute_bars=[make_bar("A", at(YESTERDAY))])
    release_event = threading.Event()
    monkeypatch.setattr(
        deployment, "upsert_daily", lambda *args: release_event.wait(120)
    )
    feed_query, update_query = deployment.start_with_scheduled_updates(
        store, dataset_of(feed_messages=messages)
    )
    try:
        assert (
            feed_query.awaitTermination(100)
            and store.live.read().count() == 2
            and update_query.isActive
        )
    finally:
        release_event.set()
        await_all(feed_query, update_query)
    assert deployment.update_log(store).read().count() == 1


def test_archive_closes_recover_from_failure(spark, datasets, tmp_path, monkeypatch):
    replay = DatasetReplay(
        spark, datasets["awkward"], tmp_path, "day_archives", "landed_at"
    )
    store = Store(spark, replay.location, replay.data)
    inject_failure_once(monkeypatch, VersionedTable, "upsert", call=2, after=True)
    replay.run_with_a_stop(
        lambda archives: closes.start_archive_closes(
            store, archives, lambda: replay.data["archive_checksums"]
        )
    )
    assert_same_rows(
        store.daily.read(), streams.stream_archive_closes(spark, replay.source)
    )
    statuses = column(closes.landing_log(store).read(), "status")
    assert len(statuses) == replay.data["day_archives"].count() and set(statuses) == {
        "downloaded",
        "refused",
        "failed",
    }


def test_intraday_buffer_is_readable_while_stream_is_active(
    spark, dataset_of, tmp_path
):
    dataset = dataset_of()
    buffer = ticks.IntradayBuffer(spark, str(tmp_path), length=2)
    query = buffer.start(dataset.stream("feed_messages"), interval="200 milliseconds")
    try:
        for new_seqs, expected_seqs in (([1], [1]), ([2, 3], [2, 3])):
            append_file(
                dataset.folder,
                "feed_messages",
                [
                    make_message(seq, make_event(make_bar("A", at(TODAY))))
                    for seq in new_seqs
                ],
            )
            # The first call may return based on a file listing taken before the new file was written.
            query.processAllAvailable()
            query.processAllAvailable()
            assert sorted(column(buffer.read(), "seq")) == expected_seqs
    finally:
        query.stop()


def test_day_rollover_clears_intraday_tier_and_late_pages_backfill_gaps(
    store_of, dataset_of
):
    bars = [
        make_bar("A", at(YESTERDAY, "23:00") + MINUTE * offset) for offset in range(4)
    ]
    events = [
        make_event(bars[0]),
        make_event(bars[3]),
        make_event({**bars[0], "symbol": "UNSTORED"}),
    ]
    dataset = dataset_of(
        feed_messages=[
            make_message(seq, tick, at(YESTERDAY, "23:30"))
            for seq, tick in enumerate(events)
        ]
    )
    store = store_of(minute_bars=[make_bar("A", at(YESTERDAY - DAY))])

    def run_and_get_tiers():
        live.start_live_store(
            store, dataset.stream("feed_messages"), dataset.stream("rest_pages")
        ).awaitTermination()
        return sorted(column(store.live.read(), "tier"))

    assert run_and_get_tiers() == ["current", "intraday", "intraday"]
    assert column(store.live.gaps.read(), "missing_bars") == [2]
    append_file(dataset.folder, "feed_messages", [make_message(9, "pong", at(TODAY))])
    assert run_and_get_tiers() == ["current"]

    append_file(dataset.folder, "rest_pages", [page(1, bars, at(TODAY))])
    gaps.refill_gaps(store, dataset["rest_pages"], [YESTERDAY])
    assert column(
        store.live.closed_bars([YESTERDAY]).orderBy("open_time"), "source"
    ) == [
        "feed",
        "fill",
        "fill",
        "feed",
    ]
