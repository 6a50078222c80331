"""Run the full store as one job: live tier, provisional closes and daily updates, driven by feed event time."""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql.streaming import StreamingQuery

from candlemill.functions.times import days_before, next_day, time_literal, utc_date
from candlemill.plans.daily import upsert_daily
from candlemill.plans.ingest import backfill_recent_history
from candlemill.schemas import LONG, TIMESTAMP, schema
from candlemill.sources.dataset import Dataset
from candlemill.sources.files import DateWatermark
from candlemill.sources.store import Store
from candlemill.sources.tables import AppendLog
from candlemill.streaming.closes import DailySnapshots
from candlemill.streaming.live import start_live_store

# Archives land over many hours, so the update is scheduled at each of these UTC times.
UPDATE_TIMES = (time(5), time(11), time(17), time(23, 30))

_UPDATE_TOTALS_SCHEMA = schema(
    due_at=TIMESTAMP, downloaded=LONG, skipped=LONG, failed=LONG
)


def update_log(store: Store) -> AppendLog:
    """Return the log of downloaded, skipped and failed symbol-day counts for each scheduled update."""
    return AppendLog(
        store.spark,
        f"{store.root}/update_log",
        _UPDATE_TOTALS_SCHEMA,
        f"trunc({utc_date('due_at')}, 'YEAR')",
    )


class _UpdateScheduler:
    """Runs updates when they are due, tracking the next run date of each scheduled time in a watermark."""

    def __init__(
        self,
        store: Store,
        landed: Dataset,
        location: str,
        update_times: tuple[time, ...],
    ):
        self._store = store
        self._landed = landed
        self._log = update_log(store)
        self._next_dates = {
            run_time: DateWatermark(store.spark, f"{location}/{run_time:%H%M%S}")
            for run_time in update_times
        }
        self._merged_on: date | None = None

    def run_until(self, now: datetime) -> None:
        """Run all updates due at or before ``now``, in order. The first call ever initializes the schedule."""
        for run_time, watermark in self._next_dates.items():
            if watermark.get() is None:
                watermark.advance(
                    now.date() if now.time() <= run_time else next_day(now.date())
                )
        while (
            due_at := min(
                datetime.combine(day.get(), run_time, UTC)
                for run_time, day in self._next_dates.items()
            )
        ) <= now:
            self._run(due_at)
            self._next_dates[due_at.time()].advance(next_day(due_at.date()))

    def _run(self, due_at: datetime) -> None:
        archives = self._landed["day_archives"].filter(
            f"landed_at <= {time_literal(due_at)}"
        )
        today = due_at.date()
        report = backfill_recent_history(
            self._store, archives, self._landed["archive_checksums"], today
        )
        # Skip the upsert if the window is unchanged and there are no new bars: it would write the same rows.
        if report.downloaded or self._merged_on != today:
            upsert_daily(self._store, days_before(today, 1))
            self._merged_on = today
        totals_sql = f"VALUES ({time_literal(due_at)}, {report.downloaded}L, {report.skipped}L, {report.failed}L)"
        self._log.append(
            self._store.spark.sql(totals_sql).toDF(*_UPDATE_TOTALS_SCHEMA.names),
            is_laid_out=True,
        )


def start_with_scheduled_updates(
    store: Store,
    landed: Dataset,
    update_times: tuple[time, ...] = UPDATE_TIMES,
    interval: str | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Maintain the live tier for the stored symbols, take daily snapshots and run scheduled updates.

    Returns two queries to pass to ``await_all``. The first maintains the live tier and never blocks on an update. The
    second applies updates and snapshots in time order, even across a feed outage, and each update sees only the
    archives that had landed by its scheduled time. A replay therefore produces the same tables as a live run. Other
    jobs may load history and write the daily table concurrently.
    """
    location = store.state_folder("schedule")
    scheduler = _UpdateScheduler(store, landed, f"{location}/updates", update_times)
    live_query = start_live_store(
        store,
        landed.stream("feed_messages"),
        landed.stream("rest_pages"),
        interval=interval,
    )
    return live_query, DailySnapshots(store, location).start(
        landed.stream("feed_messages"), scheduler.run_until, interval
    )
