"""Daily table maintenance: full rebuilds, official upserts, provisional rows and midnight rollover."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Row

from candlemill.execution import cached
from candlemill.functions import exprs
from candlemill.functions.times import (
    EPOCH,
    in_dates,
    as_utc,
    days_before,
    days_between,
    next_day,
)
from candlemill.operators.bars import filter_valid_years
from candlemill.operators.coverage import CATCH_UP_DAYS, catch_up_start
from candlemill.operators.quality import MAX_STALENESS, MIN_COVERAGE, table_summary
from candlemill.operators.rollups import live_daily_ohlcv, official_closes
from candlemill.plans.ingest import IngestReport, backfill_recent_history
from candlemill.sources.store import DailyTable, Store, month_partition
from candlemill.sources.tables import TableVersion

log = logging.getLogger(__name__)

DAILY_KEY = ("date", "symbol")
# How long before midnight the provisional close snapshot is taken.
SNAPSHOT_LEAD = timedelta(minutes=2)

SKIP_NO_TABLE = "the daily table is missing"
SKIP_NO_BARS = "there are no live bars of the day"
SKIP_STALE_FEED = "the feed is stale"
SKIP_ALREADY_OFFICIAL = "the day is already official"


@dataclass(frozen=True)
class ProvisionalOutcome:
    """Result of publishing a day's provisional rows: the skip reason, if any, and the number of symbols with bars."""

    day: date
    skip_reason: str | None
    symbols: int = 0
    is_degraded: bool = False

    @property
    def written(self) -> bool:
        """Whether the day's rows were overwritten."""
        return self.skip_reason is None


def snapshot_time(day: date) -> datetime:
    """Return the snapshot timestamp for a day's provisional close."""
    return as_utc(next_day(day)) - SNAPSHOT_LEAD


def build_daily_closes(history: DataFrame, daily_table: DailyTable) -> Row | None:
    """Overwrite the daily table with official rows from the full history and return a summary.

    If there are no valid bars, write nothing and return None.
    """
    if filter_valid_years(history).isEmpty():
        log.warning("history has no bars; the daily table is left as it is")
        daily_table.refresh_path()
        return None
    daily_table.replace(official_closes(history))
    summary = (
        table_summary(daily_table.read())
        .selectExpr("num_rows", "symbols", "days")
        .first()
    )
    log.info("daily table built: %d rows, %d symbols, %d days", *summary)
    return summary


def upsert_daily(
    store: Store, yesterday: date, window_days: int = CATCH_UP_DAYS
) -> bool:
    """Upsert official rows from history for the catch-up window and return whether the table changed.

    Days that are already official are recomputed to pick up late-arriving symbols.
    Existing rows with no bars in history are preserved. A missing table triggers a full build.
    """
    if not store.daily.exists():
        return build_daily_closes(store.history.read(), store.daily) is not None
    today = next_day(yesterday)
    recent_bars = store.history.read_days(
        days_between(catch_up_start(today, window_days), today)
    )
    changed = store.daily.upsert(official_closes(recent_bars), DAILY_KEY)
    store.daily.refresh_path()
    log.info(
        "daily table %s through %s",
        "updated" if changed else "has no new bars",
        yesterday,
    )
    return changed


def publish_provisional(
    daily_table: DailyTable,
    live_daily_bars: DataFrame,
    snapshot_times: Mapping[date, datetime],
    live_symbols: DataFrame,
    max_staleness: timedelta = MAX_STALENESS,
) -> list[ProvisionalOutcome]:
    """Overwrite each eligible day in ``snapshot_times`` with provisional rows from ``live_daily_bars``.

    A day is skipped if it has no bars, its latest bar is older than ``max_staleness`` at the snapshot time,
    or it already has an official row. Coverage below half of ``live_symbols`` only logs a warning.
    """
    if not daily_table.exists():
        return [
            _log_outcome(ProvisionalOutcome(day, SKIP_NO_TABLE))
            for day in snapshot_times
        ]

    def validate_and_write(base_version: TableVersion) -> list[ProvisionalOutcome]:
        existing_rows = daily_table.read(
            {month_partition(day) for day in snapshot_times}, base_version
        )
        daily_stats = (
            live_daily_bars.select("date", "last_bar")
            .unionByName(
                existing_rows.select("date", "provisional"), allowMissingColumns=True
            )
            .filter(in_dates("date", snapshot_times))
            .groupBy("date")
            .agg(
                *exprs(
                    "count(last_bar) AS symbols",
                    "unix_micros(max(last_bar)) AS newest_micros",
                    "count_if(NOT provisional) AS official_rows",
                )
            )
            .withColumn(
                "live_symbols",
                live_symbols.selectExpr("count(DISTINCT symbol)").scalar(),
            )
        )
        stats_by_date = {row.date: row for row in daily_stats.collect()}
        outcomes = [
            _determine_outcome(day, stats_by_date.get(day), as_utc(now) - max_staleness)
            for day, now in snapshot_times.items()
        ]
        if accepted_days := [outcome.day for outcome in outcomes if outcome.written]:
            replace_predicate = in_dates("date", accepted_days)
            provisional_rows = live_daily_bars.filter(replace_predicate).selectExpr(
                "*", "true AS provisional"
            )
            daily_table.replace_where(
                provisional_rows,
                replace_predicate,
                {month_partition(day) for day in accepted_days},
                base_version,
            )
        return outcomes

    # A concurrent writer may have made a day official, so validation is rerun on every transaction retry.
    with cached(live_daily_bars):
        return [
            _log_outcome(outcome)
            for outcome in daily_table.transact(validate_and_write)
        ]


def _determine_outcome(
    day: date, stats: Row | None, freshness_cutoff: datetime
) -> ProvisionalOutcome:
    if stats is None or not stats.symbols:
        return ProvisionalOutcome(day, SKIP_NO_BARS)
    if EPOCH + timedelta(microseconds=stats.newest_micros) < freshness_cutoff:
        skip_reason = SKIP_STALE_FEED
    else:
        skip_reason = SKIP_ALREADY_OFFICIAL if stats.official_rows else None
    return ProvisionalOutcome(
        day,
        skip_reason,
        stats.symbols,
        stats.symbols < MIN_COVERAGE * stats.live_symbols,
    )


def _log_outcome(outcome: ProvisionalOutcome) -> ProvisionalOutcome:
    if not outcome.written:
        log.warning("no provisional close for %s: %s", outcome.day, outcome.skip_reason)
    elif outcome.is_degraded:
        log.warning(
            "provisional close for %s has only %d symbols; the feed is degraded",
            outcome.day,
            outcome.symbols,
        )
    else:
        log.info(
            "provisional close for %s written for %d symbols",
            outcome.day,
            outcome.symbols,
        )
    return outcome


def upsert_provisional(
    store: Store, day: date, now: datetime, max_staleness: timedelta = MAX_STALENESS
) -> ProvisionalOutcome:
    """Publish a day's provisional bars from the live tier, hours before its archives arrive."""
    # Treat a released day as empty: any leftover in-progress bars would be mistaken for the full day.
    live_daily_bars = live_daily_ohlcv(
        store.live.read(day).filter(str(not store.live.is_released(day))), day
    )
    return publish_provisional(
        store.daily, live_daily_bars, {day: now}, store.live.read(), max_staleness
    )[0]


def daily_update(
    store: Store,
    archives: DataFrame,
    checksums: DataFrame | None,
    today: date,
    window_days: int = CATCH_UP_DAYS,
) -> IngestReport:
    """Run the scheduled update: backfill late-arriving archives, then upsert official rows for the same days."""
    report = backfill_recent_history(store, archives, checksums, today, window_days)
    upsert_daily(store, days_before(today, 1), window_days)
    return report


def midnight_rollover(
    store: Store,
    archives: DataFrame,
    checksums: DataFrame | None,
    day: date,
    window_days: int = CATCH_UP_DAYS,
) -> tuple[ProvisionalOutcome, IngestReport]:
    """Close ``day``: publish its provisional rows, clear the intraday tier, then ingest available archives.

    The official upsert is skipped until at least one archive has arrived, so the job can be retried until then.
    Retries do not lose data: the closed day's live bars remain readable by date, and archives seen by
    earlier attempts are recorded in the archive log.
    """
    today = next_day(day)
    provisional_outcome = upsert_provisional(store, day, snapshot_time(day))
    store.live.roll_over(today)
    report = backfill_recent_history(store, archives, checksums, today, window_days)
    if (
        report.downloaded
        or report.failed
        or not store.archive_log.entries([today]).isEmpty()
    ):
        upsert_daily(store, day, window_days)
    return provisional_outcome, report
