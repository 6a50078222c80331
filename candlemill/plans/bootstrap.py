"""Bootstrap an empty store."""

from __future__ import annotations

from datetime import date

from pyspark.sql.streaming import StreamingQuery

from candlemill.operators.coverage import FIRST_ARCHIVE_DAY
from candlemill.plans.ingest import ingest_history
from candlemill.sources.dataset import Dataset
from candlemill.sources.store import Store
from candlemill.streaming.live import start_live_store


def bootstrap_store(
    store: Store,
    landing_dataset: Dataset,
    today: date,
    start_date: date = FIRST_ARCHIVE_DAY,
    interval: str | None = None,
) -> StreamingQuery:
    """Backfill all archives for the tradable symbols, then start streaming the live feed for those symbols.

    Both stages are resumable, so this can also be used to restart after an interruption.
    """
    report = ingest_history(
        store,
        landing_dataset["catalog_pages"],
        landing_dataset["day_archives"],
        landing_dataset["archive_checksums"],
        today,
        start_date,
    )
    return start_live_store(
        store,
        landing_dataset.stream("feed_messages"),
        landing_dataset.stream("rest_pages"),
        symbols=report.held.select("symbol"),
        interval=interval,
    )
