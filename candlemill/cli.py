"""Command-line interface for schedulers, with one subcommand per job and report."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame

from candlemill.functions.times import as_utc, days_before
from candlemill.operators import coverage, momentum, quality, universe
from candlemill.operators.bars import parse_symbol_list
from candlemill.plans import (
    bootstrap,
    daily,
    ingest,
    legacy,
    migrate,
    publish,
    research,
)
from candlemill.session import build_session
from candlemill.sources.archives import read_archive_tree
from candlemill.sources.catalog import select_instruments
from candlemill.sources.dataset import Dataset
from candlemill.sources.legacy import (
    bad_timestamp_audit,
    list_store_tree,
    read_store_tree,
    timestamp_type_audit,
)
from candlemill.sources.sql import run_sql
from candlemill.sources.store import Store
from candlemill.streaming import closes, deployment, gaps, live, stalls
from candlemill.streaming.archives import read_pending_archives, start_archive_ingest
from candlemill.streaming.runner import await_all

_OPTIONS = {
    "landed": {"required": True, "help": "folder with the landed tables"},
    "folder": {
        "required": True,
        "help": "a fetcher's folder of loose archives and checksum files",
    },
    "archives": {
        "help": "a fetcher's folder to use instead of the landed archive and checksum tables"
    },
    "verify": {
        "action": argparse.BooleanOptionalAction,
        "default": True,
        "help": "check archives against checksums",
    },
    "source": {"required": True, "help": "folder of the old file-per-day store"},
    "target": {"required": True, "help": "location to write to"},
    "statement": {"required": True, "help": "a Spark SQL query"},
    "start": {
        "type": date.fromisoformat,
        "default": coverage.FIRST_ARCHIVE_DAY,
        "help": "first day to cover",
    },
    "symbols": {
        "type": parse_symbol_list,
        "help": "comma-separated symbols to use instead of all",
    },
    "symbol": {"help": "the only symbol to look at"},
    "window": {
        "type": int,
        "default": coverage.CATCH_UP_DAYS,
        "help": "days to recheck, ending yesterday",
    },
    "lookback": {"type": int, "default": 20, "help": "days of history to use"},
    "size": {
        "type": int,
        "default": universe.DEFAULT_RULES.size,
        "help": "most members",
    },
    "persistence": {
        "type": int,
        "default": universe.DEFAULT_RULES.persistence_days,
        "help": "latest dates on each of which a member must be among the most liquid",
    },
    "min_volatility": {
        "type": float,
        "default": universe.DEFAULT_RULES.min_volatility,
        "help": "least annualised volatility of a member",
    },
    "staleness": {
        "type": lambda minutes: timedelta(minutes=float(minutes)),
        "default": quality.MAX_STALENESS,
        "help": "minutes after which the newest bar is too old",
    },
    "include_live": {
        "action": argparse.BooleanOptionalAction,
        "default": True,
        "help": "continue with live bars",
    },
    "keep_days": {
        "type": int,
        "default": live.KEEP_DAYS,
        "help": "closed days whose live bars and logs are kept",
    },
    "widths": {
        "type": int,
        "nargs": "+",
        "default": [30],
        "help": "bar widths in minutes",
    },
    "interval": {
        "help": "keep running with this trigger, such as '10 seconds'; by default stop when caught up"
    },
}


@dataclass(frozen=True)
class RunContext:
    """Context passed to every command: the store and an optional override for the current time."""

    store: Store
    as_of: datetime | None = None

    @cached_property
    def now(self) -> datetime:
        """The current UTC time, cached for the duration of the command."""
        return self.clock()

    def clock(self) -> datetime:
        """Return ``as_of`` or the current UTC time, uncached for use in streaming queries."""
        return as_utc(self.as_of or datetime.now(UTC))

    @property
    def today(self) -> date:
        """The UTC date of ``now``."""
        return self.now.date()

    @property
    def yesterday(self) -> date:
        """The previous UTC date, which is the latest date that history can contain."""
        return days_before(self.today, 1)


Command = Callable[..., DataFrame | None]
_COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def decorator(handler: Command) -> Command:
        _COMMANDS[name] = handler, options
        return handler

    return decorator


def _read_archive_tables(
    landed: Dataset, archives: str | None, verify: bool
) -> tuple[DataFrame, DataFrame | None]:
    if archives is None:
        archives_df = landed["day_archives"]
        checksums_df = landed["archive_checksums"]
    else:
        archives_df, checksums_df = read_archive_tree(landed.spark, archives)
    return archives_df, checksums_df if verify else None


@_register_command("bootstrap", "landed", "start", "interval")
def _bootstrap(
    run: RunContext, landed: Dataset, start: date, interval: str | None
) -> None:
    """Backfill all archives for the tradable symbols, then stream from the feed."""
    bootstrap.bootstrap_store(
        run.store, landed, run.today, start, interval
    ).awaitTermination()


@_register_command("ingest", "landed", "archives", "verify", "start", "symbols")
def _ingest(
    run: RunContext,
    landed: Dataset,
    archives: str | None,
    verify: bool,
    start: date,
    symbols: list[str] | None,
) -> DataFrame:
    """Ingest all missing days for the tradable symbols and list the archives that failed."""
    inputs = landed["catalog_pages"], *_read_archive_tables(landed, archives, verify)
    return ingest.ingest_history(
        run.store, *inputs, run.today, start, symbols
    ).failures()


@_register_command("ingest-folder", "folder", "verify")
def _ingest_folder(run: RunContext, folder: str, verify: bool) -> DataFrame:
    """Ingest all archive files in a directory and list the outcome of each."""
    return ingest.ingest_archive_folder(run.store, folder, run.today, verify).orderBy(
        "symbol", "file_date"
    )


@_register_command("stream-ingest", "folder", "verify", "interval")
def _stream_ingest(
    run: RunContext, folder: str, verify: bool, interval: str | None
) -> DataFrame:
    """Incrementally ingest new archive files from a directory and list those pending retry."""
    start_archive_ingest(
        run.store, folder, lambda: run.clock().date(), verify, interval
    ).awaitTermination()
    return read_pending_archives(run.store).orderBy("symbol", "file_date")


@_register_command("update", "landed", "archives", "verify", "window")
def _update(
    run: RunContext, landed: Dataset, archives: str | None, verify: bool, window: int
) -> DataFrame:
    """Ingest late-arriving archives, make their daily rows official and list the archives that failed."""
    return daily.daily_update(
        run.store, *_read_archive_tables(landed, archives, verify), run.today, window
    ).failures()


@_register_command("rollover", "landed", "archives", "verify", "window")
def _rollover(
    run: RunContext, landed: Dataset, archives: str | None, verify: bool, window: int
) -> None:
    """Publish yesterday's provisional rows, clear the intraday tier and ingest yesterday's archives."""
    daily.midnight_rollover(
        run.store,
        *_read_archive_tables(landed, archives, verify),
        run.yesterday,
        window,
    )


@_register_command("build-daily")
def _build_daily(run: RunContext) -> None:
    """Rebuild the daily table from the full history."""
    daily.build_daily_closes(run.store.history.read(), run.store.daily)


@_register_command("upsert-daily", "window")
def _upsert_daily(run: RunContext, window: int) -> None:
    """Upsert the most recent days of history into the daily table."""
    daily.upsert_daily(run.store, run.yesterday, window)


@_register_command("upsert-provisional", "staleness")
def _upsert_provisional(run: RunContext, staleness: timedelta) -> None:
    """Upsert today's provisional rows from the live tier."""
    daily.upsert_provisional(run.store, run.today, run.now, staleness)


@_register_command("stream", "landed", "symbols", "keep_days", "interval")
def _stream(
    run: RunContext,
    landed: Dataset,
    symbols: list[str] | None,
    keep_days: int,
    interval: str | None,
) -> None:
    """Stream live bars for the stored symbols (or the tradable ones if history is empty) and backfill gaps."""
    use_catalog = not symbols and run.store.history.inventory().isEmpty()
    subscribed = select_instruments(landed["catalog_pages"]) if use_catalog else symbols
    sources = landed.stream("feed_messages"), landed.stream("rest_pages")
    queries = [
        live.start_live_store(
            run.store,
            *sources,
            symbols=subscribed,
            keep_days=keep_days,
            interval=interval,
        )
    ]
    if "late_pages" in landed:
        queries.append(
            gaps.start_refills(run.store, landed.stream("late_pages"), interval)
        )
    await_all(*queries)


@_register_command("run", "landed", "interval")
def _run(run: RunContext, landed: Dataset, interval: str | None) -> None:
    """Maintain the live tier, scheduling snapshots and daily updates by the feed's timestamps."""
    await_all(
        *deployment.start_with_scheduled_updates(run.store, landed, interval=interval)
    )


@_register_command("stalls", "landed", "staleness", "interval")
def _monitor_stalls(
    run: RunContext, landed: Dataset, staleness: timedelta, interval: str | None
) -> DataFrame:
    """Monitor the feed for stalled symbols and list the open alerts."""
    alerts = stalls.StallAlerts(
        run.store.spark, run.store.state_folder("stalls"), staleness
    )
    alerts.start(landed.stream("feed_messages"), interval).awaitTermination()
    return alerts.open().orderBy("symbol")


@_register_command("stream-provisional", "landed", "interval")
def _stream_provisional(run: RunContext, landed: Dataset, interval: str | None) -> None:
    """Publish each day's provisional rows directly from the feed."""
    closes.start_provisional_closes(
        run.store, landed.stream("feed_messages"), interval=interval
    ).awaitTermination()


@_register_command("stream-archives", "landed", "interval")
def _stream_archives(run: RunContext, landed: Dataset, interval: str | None) -> None:
    """Promote daily rows to official as their archives arrive."""
    archives = landed.stream("day_archives")
    closes.start_archive_closes(
        run.store, archives, lambda: landed["archive_checksums"], interval
    ).awaitTermination()


@_register_command("refill", "landed")
def _refill(run: RunContext, landed: Dataset) -> None:
    """Backfill yesterday's and today's gaps from late-arriving REST pages."""
    gaps.refill_gaps(run.store, landed["rest_pages"], [run.yesterday, run.today])


@_register_command("resample", "target", "widths")
def _resample(run: RunContext, target: str, widths: list[int]) -> None:
    """Rebuild a table of bars resampled to the given widths."""
    research.build_resampled(run.store.history.read(), target, widths)


@_register_command("publish", "landed", "target")
def _publish(run: RunContext, landed: Dataset, target: str) -> None:
    """Rebuild the daily table, the 30-minute table and the symbol map at fixed paths for downstream consumers."""
    publish.publish_outputs(
        run.store.history.read(), landed["coin_lists"], landed["catalog_pages"], target
    )


@_register_command("publish-daily", "target")
def _publish_daily(run: RunContext, target: str) -> None:
    """Publish the current daily table, including provisional rows."""
    publish.publish_daily(run.store.daily.read(), target)


@_register_command("export", "target", "symbols", "lookback")
def _export(
    run: RunContext, target: str, symbols: list[str] | None, lookback: int
) -> None:
    """Write recent and live bars as JSON records."""
    research.export_json(run.store, target, run.today, symbols, lookback)


@_register_command("symbol-map", "landed", "target")
def _write_symbol_map(run: RunContext, landed: Dataset, target: str) -> DataFrame:
    """Write the symbol mapping between two venues and list the unmapped coins."""
    return research.build_symbol_map(
        landed["coin_lists"], landed["catalog_pages"], target
    ).unmapped


@_register_command("repair", "source", "target")
def _repair(run: RunContext, source: str, target: str) -> DataFrame:
    """Write a copy of a legacy store with repaired timestamps and list the unreadable files."""
    return migrate.repair_timestamps(run.store.spark, source, target).outcomes.filter(
        "status = 'error'"
    )


@_register_command("import", "source")
def _import(run: RunContext, source: str) -> None:
    """Import a legacy store into history."""
    migrate.import_history(
        run.store, read_store_tree(run.store.spark, source), run.today
    )


@_register_command("legacy-series", "source", "symbols", "lookback", "include_live")
def _query_legacy_series(
    run: RunContext,
    source: str,
    symbols: list[str] | None,
    lookback: int,
    include_live: bool,
) -> DataFrame:
    """List recent bars from a legacy store, reading only the files for the requested symbols and days."""
    series_df = legacy.load_legacy_series(
        run.store.spark, source, symbols, run.today, lookback, include_live
    )
    return series_df.orderBy("symbol", "open_time")


@_register_command("legacy-types", "source")
def _check_legacy_types(run: RunContext, source: str) -> DataFrame:
    """List legacy history files with an inconsistent timestamp type, reading only their footers."""
    return (
        timestamp_type_audit(list_store_tree(run.store.spark, source))
        .filter("deviates")
        .orderBy("file_path")
    )


@_register_command("legacy-times", "source")
def _check_legacy_times(run: RunContext, source: str) -> DataFrame:
    """List the symbols and days in a legacy store with timestamps outside the years 1900 to 9999."""
    return bad_timestamp_audit(list_store_tree(run.store.spark, source)).orderBy(
        "symbol", "epoch_day"
    )


@_register_command("export-legacy", "target")
def _export_legacy(run: RunContext, target: str) -> DataFrame:
    """Sync a directory in the legacy file-per-day layout and list the symbols that cannot be exported."""
    return legacy.export_legacy_store(run.store, target, run.today).left_out


@_register_command("take-stock", "landed", "target")
def _update_history_inventory(run: RunContext, landed: Dataset, target: str) -> None:
    """Write or update a dataset's minute_bars inventory, which enables data skipping when used as history_inventory."""
    landed.minute_bars().publish_inventory(target)


@_register_command("status")
def _report_status(run: RunContext) -> DataFrame:
    """Report the size of the history and the symbols missing yesterday's data."""
    return coverage.store_status(run.store.history.inventory(), run.today)


@_register_command("inventory")
def _inventory(run: RunContext) -> DataFrame:
    """List the stored symbol-days with their row count, time range and missing minutes, newest first."""
    return run.store.history.inventory().orderBy(
        ["file_date", "symbol"], ascending=[False, True]
    )


@_register_command("unused")
def _list_unused_paths(run: RunContext) -> None:
    """Print paths of superseded versions, compacted appends and evicted days, safe to delete while no job runs."""
    for path in run.store.unused_paths():
        print(path)


@_register_command("diagnose")
def _diagnose(run: RunContext) -> DataFrame:
    """Report which symbols are stalled, lagging or stuck in provisional status."""
    tables = (
        run.store.history.inventory(),
        run.store.live.read(),
        run.store.daily.read(),
    )
    return quality.diagnose_store(*tables, run.now).orderBy("symbol")


@_register_command("missing", "start", "symbol")
def _list_missing_days(run: RunContext, start: date, symbol: str | None) -> DataFrame:
    """List the days missing from history."""
    return coverage.missing_dates(
        run.store.history.inventory(), run.today, start, symbol
    )


@_register_command("plan", "landed", "start", "window")
def _plan_downloads(
    run: RunContext, landed: Dataset, start: date, window: int
) -> DataFrame:
    """List the archive and checksum files that still need to be downloaded."""
    instruments_df = select_instruments(landed["catalog_pages"])
    return coverage.backfill_plan(
        run.store.history.inventory(), instruments_df, run.today, start, window
    )


@_register_command("universe", "size", "lookback", "persistence", "min_volatility")
def _list_universe(
    run: RunContext, size: int, lookback: int, persistence: int, min_volatility: float
) -> DataFrame:
    """List the most liquid tradable symbols as of yesterday."""
    rules = universe.UniverseRules(size, lookback, persistence, min_volatility)
    return universe.build_universe(run.store.history, run.yesterday, rules).orderBy(
        "place"
    )


@_register_command("signal")
def _list_signal_books(run: RunContext) -> DataFrame:
    """List the long and short books of the momentum signal as of yesterday."""
    signal = momentum.momentum_signal(run.store.history, run.yesterday)
    return momentum.portfolio_exposure(signal).orderBy("side", "place")


@_register_command("sql", "statement")
def _run_sql(run: RunContext, statement: str) -> DataFrame:
    """Run a query over minute_bars, live_bars and daily_closes."""
    return run_sql(run.store, statement)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="candlemill", description="Jobs and reports on a store of market bars."
    )
    parser.add_argument("--store", required=True, help="root folder of the store")
    parser.add_argument(
        "--seed", help="dataset whose tables the store starts from; it is only read"
    )
    parser.add_argument(
        "--daily-path",
        help="fixed path at which every job from now on keeps the daily table current",
    )
    parser.add_argument(
        "--now",
        type=datetime.fromisoformat,
        help="the UTC time to run as; by default the clock's",
    )
    parser.add_argument(
        "--save",
        help="write a report whole to this new Parquet folder instead of showing its start",
    )
    parser.add_argument(
        "--files-per-batch",
        type=int,
        help="most landed files that a stream takes at a time",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(f"--{option.replace('_', '-')}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    spark = build_session(f"candlemill {args.command}")
    seed = Dataset(spark, args.seed) if args.seed else None
    store = Store(spark, args.store, seed, args.daily_path)
    handler, option_names = _COMMANDS[args.command]
    options = {name: getattr(args, name) for name in option_names}
    if "landed" in options:
        options["landed"] = Dataset(spark, options["landed"], args.files_per_batch)

    report_df = handler(RunContext(store, args.now), **options)
    if report_df is not None and args.save:
        report_df.write.parquet(args.save, compression="zstd")
    elif report_df is not None:
        report_df.show(100, truncate=False)
