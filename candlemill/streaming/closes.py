"""Streaming updates to the daily table: provisional closes from the feed and official closes from archives."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import asdict
from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from candlemill.execution import broadcast_if_small, cached
from candlemill.functions.times import EPOCH, days_between, next_day, utc_date
from candlemill.operators.coverage import stored_days
from candlemill.operators.quality import MAX_STALENESS
from candlemill.operators.rollups import archive_closes
from candlemill.plans.daily import (
    DAILY_KEY,
    SNAPSHOT_LEAD,
    publish_provisional,
    snapshot_time,
)
from candlemill.schemas import (
    BOOLEAN,
    DAILY_CLOSES,
    DATE,
    DAY_KEY,
    LONG,
    STRING,
    TIMESTAMP,
    schema,
)
from candlemill.sources.archives import verify_and_decode, with_published_checksum
from candlemill.sources.feed import parse_messages
from candlemill.sources.files import DateWatermark
from candlemill.sources.store import Store
from candlemill.sources.tables import AppendLog, VersionedTable
from candlemill.streaming.runner import start_foreach_batch
from candlemill.streaming.running import running_daily_bars

_RUNNING_BARS_SCHEMA = StructType([*DAILY_CLOSES[:-1], *schema(last_bar=TIMESTAMP)])
_SNAPSHOT_LOG_SCHEMA = schema(
    date=DATE, skip_reason=STRING, symbols=LONG, is_degraded=BOOLEAN
)
_LANDING_LOG_SCHEMA = schema(
    file_name=STRING, symbol=STRING, file_date=DATE, status=STRING, reason=STRING
)


def snapshot_log(store: Store) -> AppendLog:
    """Return the log of daily snapshot attempts, with each day's coverage and skip reason, if any."""
    return AppendLog(
        store.spark,
        f"{store.root}/snapshot_log",
        _SNAPSHOT_LOG_SCHEMA,
        "trunc(date, 'YEAR')",
    )


def landing_log(store: Store) -> AppendLog:
    """Return the log of each streamed archive's status ('downloaded', 'refused' or 'failed') and reason."""
    return AppendLog(
        store.spark,
        f"{store.root}/landing_log",
        _LANDING_LOG_SCHEMA,
        "trunc(file_date, 'MONTH')",
    )


class DailySnapshots:
    """Publishes each day's provisional closes from ticks received until two minutes before midnight.

    Snapshots are driven by message timestamps: the first message at or after the cutoff triggers one. Replaying
    old messages therefore produces the same table as processing them live. Daily bars are updated incrementally
    as ticks arrive, so a snapshot processes one row per symbol.
    """

    def __init__(
        self, store: Store, location: str, max_staleness: timedelta = MAX_STALENESS
    ):
        self._store = store
        self._location = location
        self._max_staleness = max_staleness
        self._running = VersionedTable(
            store.spark, f"{location}/running", _RUNNING_BARS_SCHEMA, "date"
        )
        self._next_day = DateWatermark(store.spark, f"{location}/days")
        self._log = snapshot_log(store)

    def running_bars(self, days: Collection[date] | None = None) -> DataFrame:
        """Return each symbol's running bar for all or selected days. Bars stop updating at their day's snapshot."""
        return self._running.read(days).filter("last_bar IS NOT NULL")

    def start(
        self,
        messages: DataFrame,
        on_advance: Callable[[datetime], None] | None = None,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start a stream that consumes the feed and takes snapshots as they become due.

        ``on_advance`` is a callback for work that must be ordered relative to the snapshots. It is called with the
        batch's first message time, each snapshot time just before that snapshot, and the last message time.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                bounds = batch_df.selectExpr(
                    "unix_micros(min(received_at))", "unix_micros(max(received_at))"
                ).first()
                self._running.upsert(batch_df.filter("symbol IS NOT NULL"), DAILY_KEY)
            if None not in tuple(bounds):
                self._take_due(
                    *(EPOCH + timedelta(microseconds=micros) for micros in bounds),
                    on_advance,
                )

        bars = running_daily_bars(parse_messages(messages).filter("is_valid"))
        updates = bars.unionByName(
            messages.select("received_at"), allowMissingColumns=True
        )
        return start_foreach_batch(updates, process_batch, self._location, interval)

    def _take_due(
        self,
        start: datetime,
        end: datetime,
        on_advance: Callable[[datetime], None] | None,
    ) -> None:
        next_snapshot_day = (end + SNAPSHOT_LEAD).date()
        due_days = days_between(
            self._next_day.get() or (start + SNAPSHOT_LEAD).date(), next_snapshot_day
        )
        if on_advance is not None:
            on_advance(start)
            for day in due_days:
                on_advance(snapshot_time(day))
                self.take([day])
                self._next_day.advance(next_day(day))
            on_advance(end)
        elif due_days:
            self.take(due_days)
        self._next_day.advance(next_snapshot_day)

    def take(self, days: Collection[date]) -> None:
        """Publish the running bars for ``days`` as provisional closes, and log the reason for any skipped day."""
        snapshot_times = {day: snapshot_time(day) for day in days}
        all_bars = self._running.read()
        outcomes = publish_provisional(
            self._store.daily,
            self.running_bars(days),
            snapshot_times,
            all_bars,
            self._max_staleness,
        )
        report = pa.Table.from_pylist(
            [asdict(outcome) for outcome in outcomes]
        ).rename_columns({"day": "date"})
        self._log.append(
            self._store.spark.createDataFrame(report, _SNAPSHOT_LOG_SCHEMA).coalesce(1),
            is_laid_out=True,
        )


def provisional_snapshots(
    store: Store, max_staleness: timedelta = MAX_STALENESS
) -> DailySnapshots:
    """Return the ``DailySnapshots`` used by ``start_provisional_closes`` for a store."""
    return DailySnapshots(
        store, store.state_folder("provisional_closes"), max_staleness
    )


def start_provisional_closes(
    store: Store,
    messages: DataFrame,
    max_staleness: timedelta = MAX_STALENESS,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that publishes each day's provisional closes directly from the feed, without a scheduler."""
    return provisional_snapshots(store, max_staleness).start(
        messages, interval=interval
    )


def _with_rejection_reason(archives: DataFrame, history: DataFrame) -> DataFrame:
    """Add a ``reason`` column for archives that can be rejected without being opened; it is null for the rest."""
    stored = stored_days(history).selectExpr("*", "true AS is_stored")
    superseded = "row_number() OVER (PARTITION BY symbol, file_date ORDER BY landed_at DESC, file_name) > 1"
    return archives.join(stored, ["symbol", "file_date"], "left").selectExpr(
        "file_name",
        "symbol",
        "file_date",
        f"CASE WHEN file_date >= {utc_date('landed_at')} THEN 'the day was not over when it landed'"
        f" WHEN is_stored THEN 'history already holds the day' WHEN {superseded} THEN 'a later one landed' END"
        " AS reason",
    )


def _build_landing_outcomes(prechecked: DataFrame, closes: DataFrame) -> DataFrame:
    failures = closes.filter("failure IS NOT NULL").selectExpr(
        "symbol", "date AS file_date", "failure"
    )
    status_expr = "if(reason IS NOT NULL, 'refused', if(failure IS NULL, 'downloaded', 'failed')) AS status"
    joined = prechecked.join(failures, list(DAY_KEY), "left")
    return joined.selectExpr(
        "file_name", *DAY_KEY, status_expr, "nvl(reason, failure) AS reason"
    )


def _upsert_archive_closes(
    store: Store, archives: DataFrame, checksums: DataFrame
) -> None:
    """Log the status of each archive in a micro-batch and upsert the daily closes from the valid ones.

    A single task hashes, decompresses and aggregates an archive into one row with its bar and validation result.
    """
    count, days = archives.selectExpr("count(*)", "collect_set(file_date)").first()
    if not count:
        return
    with cached(
        _with_rejection_reason(archives, store.history.read_days(days))
    ) as prechecked:
        lookup = with_published_checksum(
            prechecked.filter("reason IS NULL").select("file_name"), checksums
        )
        accepted = archives.join(broadcast_if_small(lookup, count), "file_name").select(
            *DAY_KEY, "published", "content"
        )
        with cached(archive_closes(verify_and_decode(accepted))) as closes:
            landing_log(store).append(_build_landing_outcomes(prechecked, closes))
            store.daily.upsert(closes.filter("failure IS NULL"), DAILY_KEY)


def start_archive_closes(
    store: Store,
    archives: DataFrame,
    load_checksums: Callable[[], DataFrame],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts each official close as soon as its archive arrives, before the scheduled update.

    Only the daily table is updated; the scheduled update loads the minute bars. ``load_checksums`` is called
    for every micro-batch to pick up newly arrived checksum files.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            _upsert_archive_closes(store, batch_df, load_checksums())

    return start_foreach_batch(
        archives, process_batch, store.state_folder("archive_closes"), interval
    )
