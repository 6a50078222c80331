"""Ingest archives from a download folder into history as they arrive."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from candlemill.execution import cached, materialize
from candlemill.functions import exprs
from candlemill.functions.times import date_literal
from candlemill.plans.ingest import ingest_all
from candlemill.schemas import DATE, DAY_KEY, STRING, schema
from candlemill.sources.archives import (
    discover_archives,
    read_archives_for_days,
    with_fingerprint,
)
from candlemill.sources.store import Store
from candlemill.sources.tables import VersionedTable
from candlemill.streaming.runner import start_foreach_batch

_JOB_NAME = "archive_ingest"
_PENDING_SCHEMA = schema(symbol=STRING, file_date=DATE, status=STRING, stamp=STRING)


def _pending_table(store: Store) -> VersionedTable:
    return VersionedTable(
        store.spark, f"{store.state_folder(_JOB_NAME)}/pending", _PENDING_SCHEMA
    )


def read_pending_archives(store: Store) -> DataFrame:
    """Return the archives awaiting retry, with a ``status`` of 'mismatch', 'unreadable' or 'refused'."""
    return _pending_table(store).read().drop("stamp")


def _get_ingest_candidates(
    arrivals: DataFrame, pending: DataFrame, folder: str, today: date
) -> DataFrame:
    """Return new and pending symbol-days with their current fingerprint (``stamp``) and a ``may_succeed`` flag.

    Fingerprints are computed before the ingest attempt, so a file modified during it is detected as changed.
    """
    agg_exprs = exprs(
        "max(status) AS status",
        "max(stamp) AS tried",
        "any(status IS NULL) AS has_landed",
    )
    days = with_fingerprint(
        arrivals.unionByName(pending, allowMissingColumns=True)
        .groupBy(*DAY_KEY)
        .agg(*agg_exprs),
        folder,
    )
    day_ended = f"status = 'refused' AND file_date < {date_literal(today)}"
    return materialize(
        days.selectExpr(
            *_PENDING_SCHEMA.names,
            f"has_landed OR stamp != tried OR {day_ended} AS may_succeed",
        )
    )


def start_archive_ingest(
    store: Store,
    folder: str,
    get_today: Callable[[], date],
    verify: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that ingests each archive in ``folder`` once. Other loads may run concurrently on the same store.

    The stream discovers each path only once, but a downloader may replace a corrupt archive in place, and an incomplete
    day eventually ends. Failed and refused archives are therefore retried on every startup, and then at the first
    trigger after their files change or their day ends. An unchanged corrupt archive is not reopened in the same run.
    An archive that is empty when listed is picked up when its checksum file arrives, or else once it is non-empty.
    """
    pending_table, is_first_batch = _pending_table(store), True

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal is_first_batch
        due_condition, is_first_batch = (
            "true" if is_first_batch else "may_succeed"
        ), False
        pending, today = pending_table.read(), get_today()
        with cached(batch_df) as arrivals:
            if not arrivals.count() and pending.isEmpty():
                return
            candidates = _get_ingest_candidates(arrivals, pending, folder, today)
        if (due := candidates.filter(due_condition)).isEmpty():
            return
        archives, checksums = read_archives_for_days(due.select(*DAY_KEY), folder)
        outcomes = ingest_all(store, archives, checksums if verify else None, today)
        failed = outcomes.filter("status NOT IN ('loaded', 'stored')").join(
            due.drop("status"), list(DAY_KEY)
        )
        pending_table.replace(
            failed.unionByName(candidates.filter(f"NOT {due_condition}")).hint(
                "rebalance"
            )
        )

    return start_foreach_batch(
        discover_archives(store.spark, folder),
        process_batch,
        f"{store.state_folder(_JOB_NAME)}/seen",
        interval,
    )
