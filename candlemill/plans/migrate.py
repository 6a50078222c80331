"""Migrate a legacy file-per-day store: repair its timestamps and import its history."""

from __future__ import annotations

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from candlemill.execution import materialize
from candlemill.operators.bars import scan_lookback
from candlemill.schemas import DAY_KEY
from candlemill.sources.legacy import (
    PACKED_STORE,
    REPAIRED_FILES,
    located,
    read_store_tree,
    repair_files,
    scan_path_layout,
)
from candlemill.sources.outputs import publish_parquet
from candlemill.sources.store import Store

log = logging.getLogger(__name__)


class RepairReport(NamedTuple):
    """The repaired store's ``files``, the ``outcomes`` of its history files, and file counts by status."""

    files: DataFrame
    outcomes: DataFrame
    fixed: int
    ok: int
    errors: int


def repair_timestamps(
    spark: SparkSession, source: str | DataFrame, target: str
) -> RepairReport:
    """Write a repaired copy of a legacy store, given as a folder path or a DataFrame of its files.

    The source is never modified, so an interrupted run cannot corrupt it. The copy is packed into a table of paths
    and contents to avoid creating millions of small files. Any job that accepts a legacy store folder also
    accepts ``target``.
    """
    files = source if isinstance(source, DataFrame) else read_store_tree(spark, source)
    publish_parquet(repair_files(files), f"{target}/{PACKED_STORE}")

    repaired = spark.read.schema(REPAIRED_FILES).parquet(f"{target}/{PACKED_STORE}")
    outcomes = repaired.filter("status IS NOT NULL").drop("content")
    status_counts = outcomes.selectExpr(
        *(f"count_if(status = '{status}')" for status in ("fixed", "ok", "error"))
    ).first()
    log.info(
        "timestamp repair: %d files fixed, %d already right, %d unreadable",
        *status_counts,
    )
    return RepairReport(
        repaired.select("file_path", "content"), outcomes, *status_counts
    )


def import_history(store: Store, files: DataFrame, today: date) -> None:
    """Append a legacy store's days before today to history, with timestamps repaired.

    Days already in history are left unchanged. For file-backed input their files are never opened, so the job can
    run incrementally against a legacy store that is still being written to.
    """
    if "root" in files.columns:
        candidate_files = scan_lookback(located(files), today)
        files = candidate_files.join(
            store.history.inventory(), list(DAY_KEY), "left_anti"
        ).select(*files.columns)
    bars = scan_path_layout(repair_files(files)).filter("tier = 'history'")
    store.history.append(materialize(scan_lookback(bars, today)), today)
