"""Ingestion queries for catalogs, archives, feed messages, REST pages and the legacy store."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.execution import repartition_if_small
from candlemill.functions import exprs
from candlemill.functions.times import in_valid_years
from candlemill.operators import bars, coverage
from candlemill.plans import ingest, migrate
from candlemill.plans import legacy as old_layout
from candlemill.queries.snapshot import (
    TODAY,
    create_empty_store,
    minute_bars,
    create_seeded_store,
)
from candlemill.queries.sql_parts import LISTED_SYMBOLS, TICKS, page_bars_sql
from candlemill.schemas import BAR_TIMESTAMP_COLUMNS, MINUTE_BARS
from candlemill.session import new_work_dir
from candlemill.sources import archives, catalog, feed, legacy
from candlemill.sources.dataset import Dataset
from candlemill.sources.store import Store


def select_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tradable perpetual futures in the latest catalog."""
    return catalog.select_instruments(Dataset(spark, data_dir)["catalog_pages"])


SELECT_INSTRUMENTS_SQL = f"SELECT * FROM {LISTED_SYMBOLS}"


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archive and checksum files still needed for the initial load and the daily backfill."""
    dataset = Dataset(spark, data_dir)
    return coverage.backfill_plan(
        dataset["minute_bars"],
        catalog.select_instruments(dataset["catalog_pages"]),
        TODAY,
    )


BACKFILL_PLAN_SQL = f"""
SELECT *, symbol || '/1m/' || symbol || '-1m-' || file_date || '.zip' AS archive_path,
    archive_path || '.CHECKSUM' AS checksum_path
FROM (
    SELECT mode, symbol, CAST(unnest(range(first_day, DATE '2025-01-10', INTERVAL 1 DAY)) AS DATE) AS file_date
    FROM (SELECT 'initial' AS mode, symbol, DATE '2019-09-08' AS first_day FROM {LISTED_SYMBOLS}
        UNION SELECT 'daily', symbol, DATE '2024-12-27' FROM minute_bars))
ANTI JOIN minute_bars USING (symbol, file_date)
"""


def verify_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each landed archive against its published SHA-256 checksum."""
    dataset = Dataset(spark, data_dir)
    return archives.verify_checksums(
        dataset["day_archives"], dataset["archive_checksums"]
    )


VERIFY_CHECKSUMS_SQL = r"""
SELECT archive.file_name, lower(nullif(regexp_extract(body, '\S+'), '')) AS expected, sha256(content) AS actual,
    CASE WHEN coalesce(body, '') = '' THEN 'unverified' WHEN expected = actual THEN 'ok' ELSE 'mismatch' END AS status
FROM day_archives archive LEFT JOIN archive_checksums sidecar ON sidecar.file_name = archive.file_name || '.CHECKSUM'
"""


def decode_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all readable archives into typed bars. See ``unreadable_archives`` for the failures."""
    day_archives = repartition_if_small(
        Dataset(spark, data_dir)["day_archives"], "file_name"
    )
    return archives.decode_archives(
        day_archives.select("symbol", "file_date", "content")
    ).drop("line_no")


def unreadable_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed archives that cannot be decoded, with the failure reason."""
    return archives.find_unreadable_archives(Dataset(spark, data_dir)["day_archives"])


def decode_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all valid feed messages into typed ticks. See ``rejected_messages`` for the invalid ones."""
    return feed.decode_ticks(Dataset(spark, data_dir)["feed_messages"])


DECODE_TICKS_SQL = f"SELECT * FROM {TICKS}"


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed messages that do not contain a valid tick."""
    return feed.filter_rejected_messages(
        feed.parse_messages(Dataset(spark, data_dir)["feed_messages"])
    )


REJECTED_MESSAGES_SQL = f"SELECT * FROM feed_messages ANTI JOIN {TICKS} USING (seq)"


def decode_rest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the closed bars from all valid REST backfill pages."""
    return feed.decode_rest_pages(
        repartition_if_small(Dataset(spark, data_dir)["rest_pages"], "request_id")
    )


DECODE_REST_PAGES_SQL = f"SELECT * FROM {page_bars_sql('rest_pages')}"


def write_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dataset's bars from before today to a new history table and read it back."""
    history = create_empty_store(spark).history
    history.append(bars.scan_lookback(minute_bars(spark, data_dir), TODAY), TODAY)
    return history.read().selectExpr(*MINUTE_BARS.names)


WRITE_HISTORY_SQL = "SELECT * FROM minute_bars WHERE file_date < DATE '2025-01-10'"


def ingest_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load and return each listed symbol's day counts by status and its added and total bar counts."""
    dataset = Dataset(spark, data_dir)
    store = create_seeded_store(dataset)
    report = ingest.ingest_history(
        store,
        dataset["catalog_pages"],
        dataset["day_archives"],
        dataset["archive_checksums"],
        TODAY,
    )
    return report.by_symbol(store.history.read())


def backfill_recent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily backfill for the stored symbols and return the outcome of each missing symbol-day."""
    dataset = Dataset(spark, data_dir)
    store = create_seeded_store(dataset)
    return ingest.backfill_recent_history(
        store, dataset["day_archives"], dataset["archive_checksums"], TODAY
    ).by_day()


def overlapping_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load and two daily backfills concurrently, and return the history totals per symbol-day."""
    dataset = Dataset(spark, data_dir)
    store = create_seeded_store(dataset)
    load_args = (dataset["day_archives"], dataset["archive_checksums"], TODAY)
    loads = [
        partial(
            ingest.ingest_history,
            Store(spark, store.root),
            dataset["catalog_pages"],
            *load_args,
        ),
        *(
            partial(
                ingest.backfill_recent_history, Store(spark, store.root), *load_args
            )
            for _ in range(2)
        ),
    ]
    with ThreadPoolExecutor(len(loads)) as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(load)) for load in loads
        ]:
            future.result()
    return ingest.compute_daily_totals(store.history.read())


def history_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily backfill and return the updated inventory of symbol-days in history."""
    dataset = Dataset(spark, data_dir)
    store = create_seeded_store(dataset)
    ingest.backfill_recent_history(
        store, dataset["day_archives"], dataset["archive_checksums"], TODAY
    )
    return store.history.inventory()


def job_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily backfill and the timestamp repair, and return file and bar counts by job and status."""
    backfill_outcomes = backfill_recent_history(spark, data_dir).selectExpr(
        "'backfill' AS job", "status", "bars_added AS bars"
    )
    repair_outcomes = repair_timestamps(spark, data_dir).selectExpr(
        "'repair' AS job", "status", "num_rows AS bars"
    )
    agg_exprs = exprs("count(*) AS files", "coalesce(sum(bars), 0) AS bars")
    return (
        backfill_outcomes.unionByName(repair_outcomes)
        .groupBy("job", "status")
        .agg(*agg_exprs)
    )


def scan_path_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the legacy store's bars into a single DataFrame with a fixed schema."""
    return legacy.scan_path_layout(Dataset(spark, data_dir)["store_files"])


def normalize_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normalized timestamps for all legacy store bars, whether stored as epoch milliseconds or microseconds.

    Timestamps that are missing, or out of range in both units, are null.
    """
    normalized = bars.normalize_epochs(
        legacy.stored_epochs(Dataset(spark, data_dir)["store_files"])
    )
    return normalized.withColumns(
        {
            name: F.expr(f"if({in_valid_years(name)}, {name}, NULL)")
            for name in BAR_TIMESTAMP_COLUMNS
        }
    )


def repair_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a repaired copy of the legacy store and return the outcome for each history file."""
    files = Dataset(spark, data_dir)["store_files"]
    return migrate.repair_timestamps(
        spark, files, new_work_dir(spark, "repaired")
    ).outcomes.drop("reason")


def import_legacy_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the legacy store's history, load it into a new history table and read it back."""
    store = create_empty_store(spark)
    migrate.import_history(store, Dataset(spark, data_dir)["store_files"], TODAY)
    return store.history.read().selectExpr(*MINUTE_BARS.names)


def export_legacy_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export history and the live tier in the legacy store layout, then read back and summarize each file."""
    location = new_work_dir(spark, "exported")
    old_layout.export_legacy_store(
        create_seeded_store(Dataset(spark, data_dir)), location, TODAY
    )
    return legacy.describe_files(legacy.list_store_tree(spark, location))
