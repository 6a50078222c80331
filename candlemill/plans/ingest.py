"""Load landed archives into the history table: the initial load and the daily backfill."""

from __future__ import annotations

import logging
import math
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from candlemill.execution import broadcast_if_small, empty_frame, materialize
from candlemill.functions import exprs
from candlemill.functions.numbers import nan_to_null
from candlemill.functions.times import date_literal
from candlemill.operators.bars import scan_bars
from candlemill.operators.coverage import (
    CATCH_UP_DAYS,
    FIRST_ARCHIVE_DAY,
    missing_days_expr,
    catch_up_start,
    holdings,
)
from candlemill.schemas import DAY_KEY, STRING, schema
from candlemill.sources.archives import (
    CHECKSUM_MISMATCH,
    get_content_columns,
    is_file_backed,
    read_archive_tree,
    verify_and_decode,
    with_published_checksum,
)
from candlemill.sources.catalog import select_instruments
from candlemill.sources.history import StagedLoad
from candlemill.sources.loose import repartition_by_key
from candlemill.sources.store import ARCHIVE_OUTCOMES, Store

log = logging.getLogger(__name__)

# A history file with this many full symbol-days is tens of megabytes in size.
ARCHIVES_PER_FILE = 512

_OUTCOMES_SCHEMA = StructType([*ARCHIVE_OUTCOMES[1:], *schema(source_checksum=STRING)])
_STATUS_COUNT_EXPRS = ("count_if(status = 'downloaded')", "count_if(status = 'failed')")


class _LoadResult(NamedTuple):
    """Per-archive outcomes and counts, plus the updated inventory if concurrent loads committed after planning."""

    outcomes: DataFrame
    downloaded: int
    failed: int
    overtaken_by: DataFrame | None = None


@dataclass(frozen=True)
class IngestReport:
    """Ingestion results for the symbol-days missing from history from ``start`` through yesterday.

    A day is downloaded if its archive was valid, failed if it was invalid, and skipped if no archive has landed.
    The next run retries failed and skipped days. If concurrent runs commit first, results are reported as if this
    run had started after them.

    Attributes:
        held: The requested symbols and their history coverage before the run.
        outcomes: The outcome of each processed archive.
    """

    start: date
    today: date
    held: DataFrame
    outcomes: DataFrame
    downloaded: int
    skipped: int
    failed: int

    def failures(self) -> DataFrame:
        """Return each failed symbol-day with its failure reason."""
        return self.outcomes.filter("status = 'failed'").selectExpr(
            "symbol", "file_date", "file_name", "reason"
        )

    def by_day(self) -> DataFrame:
        """Return the outcome of each requested symbol-day that was missing before the run."""
        missing_days = self.held.selectExpr(
            "symbol",
            f"{missing_days_expr(date_literal(self.start), self.today)} AS file_date",
        )
        return missing_days.join(
            self.outcomes, ["symbol", "file_date"], "left"
        ).selectExpr(
            "symbol",
            "file_date",
            "coalesce(status, 'skipped') AS status",
            "coalesce(bars, 0) AS bars_added",
            "source_checksum",
        )

    def by_symbol(self, history: DataFrame) -> DataFrame:
        """Return each requested symbol's day counts by status and its added and total row counts in ``history``."""
        status_counts = self.outcomes.groupBy("symbol").agg(
            *exprs(
                "count_if(status = 'downloaded') AS downloaded",
                "count_if(status = 'failed') AS failed",
            )
        )
        bar_counts = history.groupBy("symbol").agg(*exprs("count(*) AS bars_stored"))
        return (
            self.held.join(status_counts, "symbol", "left")
            .join(bar_counts, "symbol", "left")
            .fillna(0)
            .selectExpr(
                "symbol",
                "downloaded",
                "wanted - downloaded - failed AS skipped",
                "failed",
                "bars_stored - bars AS bars_added",
                "bars_stored",
            )
        )


def _select_archives_to_load(archives: DataFrame, coverage: DataFrame) -> DataFrame:
    """Select one archive file name for each missing day of each requested symbol."""
    return (
        archives.groupBy("symbol", "file_date")
        .agg(*exprs("min(file_name) AS file_name"))
        .join(coverage, "symbol")
        .filter("NOT array_contains(present, file_date)")
        .select("file_name", *DAY_KEY)
    )


def _partition_archives(
    archives: DataFrame, manifest: DataFrame, archive_count: int, files_per_date: int
) -> DataFrame:
    """Partition the still-compressed archives listed in ``manifest`` by their target history file.

    The target file is derived from the archive's date and symbol and is also the join key, so the join and the
    partitioning share one shuffle. File-backed archives are opened after the shuffle.
    """
    join_keys = ["file_date", "file_no"]
    file_no_expr = f"pmod(hash(symbol), {files_per_date}) AS file_no"
    digests_expr = (
        "map_from_entries(collect_list(struct(file_name, published))) AS digests"
    )
    digests_by_file = (
        manifest.selectExpr("*", file_no_expr)
        .groupBy(*join_keys)
        .agg(*exprs(digests_expr))
    )
    selected = (
        archives.selectExpr("*", file_no_expr)
        .join(broadcast_if_small(digests_by_file, archive_count), join_keys)
        .filter("map_contains_key(digests, file_name)")
        .selectExpr(
            "symbol",
            *join_keys,
            "digests[file_name] AS published",
            *get_content_columns(archives),
        )
    )
    if is_file_backed(archives):
        partitioned = repartition_by_key(
            selected, *join_keys, at_least=archive_count // ARCHIVES_PER_FILE
        )
    else:
        partitioned = selected.repartition(*join_keys)
    return partitioned.select(*DAY_KEY, "published", *get_content_columns(archives))


def _get_archive_outcomes(manifest: DataFrame, staged_load: StagedLoad) -> DataFrame:
    """Return the outcome of each archive in ``manifest``.

    ``failed_late`` flags archives that failed after a partial write. An archive with neither bars nor a failure is
    valid but empty.
    """
    combined = manifest.select("file_name", *DAY_KEY, "published")
    for df in (
        staged_load.failures,
        staged_load.inventory.select(*DAY_KEY, "num_rows"),
    ):
        combined = combined.unionByName(df, allowMissingColumns=True)
    agg_exprs = (
        f"max({name}) AS {name}"
        for name in ("file_name", "published", "failure", "num_rows")
    )
    symbol_days = combined.groupBy(*DAY_KEY).agg(*exprs(*agg_exprs))
    return symbol_days.selectExpr(
        "file_name",
        *DAY_KEY,
        "if(failure IS NULL, 'downloaded', 'failed') AS status",
        "failure AS reason",
        "if(failure IS NULL, nvl(num_rows, 0), 0) AS bars",
        "if(failure IS NULL, published, NULL) AS source_checksum",
        "failure IS NOT NULL AND num_rows IS NOT NULL AS failed_late",
    )


def _load_selected_archives(
    store: Store,
    archives: DataFrame,
    manifest: DataFrame,
    checksums: DataFrame | None,
    today: date,
    read_version: int,
) -> _LoadResult:
    """Load the valid archives listed in ``manifest`` into history.

    Each archive is read, hashed and decompressed in one pass, and no bars are shuffled. Days committed by
    concurrent loads after ``read_version`` are excluded from the returned outcomes.
    """
    manifest = materialize(with_published_checksum(manifest, checksums))
    archive_count, max_per_date = (
        manifest.groupBy("file_date")
        .count()
        .selectExpr("sum(count)", "max(count)")
        .first()
    )
    if not archive_count:
        return _LoadResult(empty_frame(store.spark, _OUTCOMES_SCHEMA), 0, 0)

    partitioned = _partition_archives(
        archives, manifest, archive_count, math.ceil(max_per_date / ARCHIVES_PER_FILE)
    )
    staged_load = store.history.stage(verify_and_decode(partitioned), today)
    staged_outcomes = materialize(_get_archive_outcomes(manifest, staged_load))
    *status_counts, has_partial_writes = staged_outcomes.selectExpr(
        *_STATUS_COUNT_EXPRS, "any(failed_late)"
    ).first()
    if has_partial_writes:
        staged_load = store.history.without(
            staged_load, staged_outcomes.filter("failed_late")
        )
    outcomes = staged_outcomes.drop("failed_late")
    # Log outcomes before committing so downstream stages still see them if the run is interrupted.
    store.archive_log.append(
        outcomes.selectExpr("*", f"{date_literal(today)} AS run_date")
    )
    if (
        concurrent_inventory := store.history.commit(staged_load, read_version)
    ) is not None:
        outcomes = materialize(
            outcomes.join(concurrent_inventory, list(DAY_KEY), "left_anti")
        )
        status_counts = outcomes.selectExpr(*_STATUS_COUNT_EXPRS).first()
    return _LoadResult(outcomes, *status_counts, concurrent_inventory)


def load_archives(
    store: Store,
    archives: DataFrame,
    checksums: DataFrame | None,
    start: date,
    today: date,
    symbols: DataFrame | None = None,
) -> IngestReport:
    """Load the missing days from ``start`` through yesterday for ``symbols`` (default: all stored symbols).

    The load is planned from archive names and the history inventory, so no stored bars are read. Checksum
    verification is skipped if ``checksums`` is None. Loads can run concurrently, within or across processes.
    """

    def compute_coverage(inventory: DataFrame) -> DataFrame:
        return materialize(
            holdings(inventory, start, today, symbols)
            .filter("true" if symbols is None else "is_listed")
            .selectExpr(
                "*", f"{max((today - start).days, 0)}L - size(present) AS wanted"
            )
        )

    read_version = store.history.loads()
    coverage = compute_coverage(store.history.inventory())
    archives_in_range = scan_bars(archives, None, start, today)
    manifest = _select_archives_to_load(archives_in_range, coverage)
    outcomes, downloaded, failed, concurrent_inventory = _load_selected_archives(
        store, archives_in_range, manifest, checksums, today, read_version
    )
    coverage = (
        coverage
        if concurrent_inventory is None
        else compute_coverage(concurrent_inventory)
    )

    skipped = (
        coverage.selectExpr("coalesce(sum(wanted), 0)").first()[0] - downloaded - failed
    )
    log.info(
        "archives from %s: %d downloaded, %d skipped, %d failed",
        start,
        downloaded,
        skipped,
        failed,
    )
    return IngestReport(start, today, coverage, outcomes, downloaded, skipped, failed)


def ingest_history(
    store: Store,
    catalog: DataFrame,
    archives: DataFrame,
    checksums: DataFrame | None,
    today: date,
    start: date = FIRST_ARCHIVE_DAY,
    override: Collection[str] | None = None,
) -> IngestReport:
    """Run the initial load of all missing days for the symbols in the latest catalog, or those in ``override``."""
    return load_archives(
        store, archives, checksums, start, today, select_instruments(catalog, override)
    )


def backfill_recent_history(
    store: Store,
    archives: DataFrame,
    checksums: DataFrame | None,
    today: date,
    window_days: int = CATCH_UP_DAYS,
) -> IngestReport:
    """Backfill the stored symbols' missing days in the last ``window_days``. Does nothing if history is empty."""
    return load_archives(
        store, archives, checksums, catch_up_start(today, window_days), today
    )


def ingest_all(
    store: Store, archives: DataFrame, checksums: DataFrame | None, today: date
) -> DataFrame:
    """Load archives of any symbol and age, and return the ``status`` of each. Expects one archive per symbol-day.

    The status is 'refused' for today and later, 'stored' if the day was already in history, 'mismatch' or
    'unreadable' for a failed archive that the next run retries, and 'loaded' otherwise.
    """
    read_version = store.history.loads()
    stored_days = store.history.inventory().selectExpr(*DAY_KEY, "'stored' AS status")
    candidates = materialize(
        archives.join(stored_days, list(DAY_KEY), "left").selectExpr(
            "file_name",
            *DAY_KEY,
            f"if(file_date < {date_literal(today)}, status, 'refused') AS status",
        )
    )
    result = _load_selected_archives(
        store,
        archives,
        candidates.filter("status IS NULL").drop("status"),
        checksums,
        today,
        read_version,
    )
    log.info("archives: %d loaded, %d failed", result.downloaded, result.failed)
    outcome_expr = f"if(reason IS NULL, 'loaded', if(reason = '{CHECKSUM_MISMATCH}', 'mismatch', 'unreadable')) AS verdict"
    with_outcomes = candidates.join(
        result.outcomes.selectExpr("file_name", outcome_expr), "file_name", "left"
    )
    return with_outcomes.selectExpr(
        *DAY_KEY, "coalesce(status, verdict, 'stored') AS status"
    )


def ingest_archive_folder(
    store: Store, folder: str, today: date, verify: bool = True
) -> DataFrame:
    """Run ``ingest_all`` on a folder of downloaded archive files. ``verify`` enables checksum verification."""
    archives, checksums = read_archive_tree(store.spark, folder)
    return ingest_all(store, archives, checksums if verify else None, today)


def compute_daily_totals(bars: DataFrame) -> DataFrame:
    """Aggregate history bars into ``bars_stored``, ``dollar_volume`` and ``source_checksum`` per symbol-day."""
    agg_exprs = exprs(
        "count(*) AS bars_stored",
        f"sum({nan_to_null('quote_volume')}) AS dollar_volume",
    )
    daily_totals = bars.groupBy(*DAY_KEY, "source_checksum").agg(*agg_exprs)
    return daily_totals.select(
        *DAY_KEY, "bars_stored", "dollar_volume", "source_checksum"
    )


def with_stored_totals(symbol_days: DataFrame, store: Store) -> DataFrame:
    """Add ``bars_stored`` and ``dollar_volume`` from history to each symbol-day, reading only the matching dates."""
    bars = store.history.read_days(
        symbol_days.selectExpr("collect_set(file_date)").first()[0]
    )
    return symbol_days.join(
        compute_daily_totals(bars).drop("source_checksum"), list(DAY_KEY), "left"
    ).fillna({"bars_stored": 0})
