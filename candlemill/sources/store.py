"""The bar store: history, live tier and daily table under one root."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators.bars import conform_daily
from candlemill.schemas import DAILY_CLOSES, DATE, LONG, STRING, schema
from candlemill.session import configure
from candlemill.sources.dataset import Dataset
from candlemill.sources.files import Folder
from candlemill.sources.history import History
from candlemill.sources.live import LiveTier
from candlemill.sources.outputs import (
    publish_parquet,
    read_published_label,
    list_orphaned_versions,
)
from candlemill.sources.tables import AppendLog, Outcome, TableVersion, VersionedTable

ARCHIVE_OUTCOMES = schema(
    run_date=DATE,
    file_name=STRING,
    symbol=STRING,
    file_date=DATE,
    status=STRING,
    reason=STRING,
    bars=LONG,
)

_SEED_FILE = "seed.txt"
_PATH_FILE = "published_at.txt"


def month_partition(day: date) -> date:
    """Return the daily table's partition value for a date."""
    return day.replace(day=1)


class DailyTable(VersionedTable):
    """A table of daily closes, partitioned by month and ordered by date and symbol.

    If no ``seed`` is given, any plain Parquet files directly under ``location`` are used as the seed.
    """

    def __init__(
        self, spark: SparkSession, location: str, seed: DataFrame | None = None
    ):
        folder = Folder(spark, location)
        if seed is None and (
            parquet_files := [
                name for name in folder.names() if name.endswith(".parquet")
            ]
        ):
            seed = folder.read_parquet(DAILY_CLOSES, parquet_files)
        seed = None if seed is None else conform_daily(seed)
        super().__init__(
            spark,
            location,
            DAILY_CLOSES,
            "trunc(date, 'MONTH')",
            ["date", "symbol"],
            seed,
        )

    def publish_at(self, path: str) -> None:
        """Register a fixed path where every subsequent write also publishes the table as plain Parquet."""
        requested_uri = Folder(self._root.spark, path).uri
        if (
            registered_uri := self._root.claim(_PATH_FILE, requested_uri)
        ) != requested_uri:
            raise ValueError(
                f"The daily table is published at {registered_uri}, not at {requested_uri}."
            )

    def refresh_path(self) -> None:
        """Publish the latest version to the registered path, if any. No-op if it is already up to date.

        The output is labelled with its table version, so stale output from an interrupted or slower job is detected.
        """
        if not self._root.exists(_PATH_FILE) or not self.exists():
            return
        path = self._root.read_text(_PATH_FILE)
        while True:
            version = self.version()
            label = self._root / version.file_name
            if read_published_label(self._root.spark, path) == label:
                return
            publish_parquet(
                self.read(version=version).orderBy(*self._order), path, label
            )

    def unused_paths(self) -> list[str]:
        """List superseded versions and the orphaned folders that killed jobs left next to the published path."""
        paths = (
            [self._root.read_text(_PATH_FILE)] if self._root.exists(_PATH_FILE) else []
        )
        return super().unused_paths() + [
            orphan
            for path in paths
            for orphan in list_orphaned_versions(self._root.spark, path)
        ]

    def transact(self, operation: Callable[[TableVersion], Outcome]) -> Outcome:
        """Run a transaction, then refresh the published output."""
        result = super().transact(operation)
        self.refresh_path()
        return result


class Store:
    """The tables that the jobs maintain under ``root``.

    With a ``seed``, the store starts from that dataset's ``minute_bars``, ``live_bars`` and ``daily_closes``.
    They are read in place and never modified or copied; all writes go under ``root``. Existing tables of any size
    are therefore usable immediately, and jobs can be tested safely on production data. The seed's history may
    grow, but must not gain a symbol-day that the store has already loaded.

    With a ``daily_path``, the daily table is published there for external tools after every change. Both settings
    are persisted, so they only need to be passed once.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seed: Dataset | None = None,
        daily_path: str | None = None,
    ):
        self.spark = configure(spark)
        self.root = str(root).rstrip("/")
        self._seed = self._remembered(seed)
        if daily_path is not None:
            self.daily.publish_at(str(daily_path))

    def _remembered(self, seed: Dataset | None) -> Dataset | None:
        folder = Folder(self.spark, self.root)
        if seed is None:
            return (
                Dataset(self.spark, folder.read_text(_SEED_FILE))
                if folder.exists(_SEED_FILE)
                else None
            )
        requested_uri = Folder(self.spark, seed.folder).uri
        if (registered_uri := folder.claim(_SEED_FILE, requested_uri)) != requested_uri:
            raise ValueError(
                f"The store at {self.root} builds on {registered_uri}, not on {requested_uri}."
            )
        return seed

    def _is_seeded(self, name: str) -> bool:
        return self._seed is not None and name in self._seed

    def _seeded(self, name: str) -> DataFrame | None:
        return self._seed[name] if self._is_seeded(name) else None

    @cached_property
    def history(self) -> History:
        """Archived bars up to yesterday."""
        return History(
            self.spark,
            self.root,
            self._seed.minute_bars() if self._is_seeded("minute_bars") else None,
        )

    @cached_property
    def live(self) -> LiveTier:
        """Bars from the feed."""
        return LiveTier(self.spark, f"{self.root}/live", self._seeded("live_bars"))

    @cached_property
    def daily(self) -> DailyTable:
        """One official or provisional row per date and symbol."""
        return DailyTable(
            self.spark, f"{self.root}/daily", self._seeded("daily_closes")
        )

    @cached_property
    def archive_log(self) -> AppendLog:
        """The status of every processed archive, with the reason for each failure."""
        return AppendLog(
            self.spark, f"{self.root}/archive_log", ARCHIVE_OUTCOMES, "run_date"
        )

    def state_folder(self, job_name: str) -> str:
        """Return the folder for a streaming job's checkpoint and state."""
        return f"{self.root}/streams/{job_name}"

    def live_state_folder(self, job_name: str) -> str:
        """Claim and return the live tier's state folder. The tier holds one job's rows, so other jobs are rejected."""
        owner = Folder(self.spark, self.state_folder("live")).claim("job.txt", job_name)
        if owner != job_name:
            raise ValueError(
                f"The live tier of {self.root} is kept by {owner}; {job_name} needs a store of its own."
            )
        return self.state_folder("live")

    def tables(self) -> dict[str, DataFrame]:
        """Return the three main tables, keyed by name."""
        return {
            "minute_bars": self.history.read(),
            "live_bars": self.live.read(),
            "daily_closes": self.daily.read(),
        }

    def unused_paths(self) -> list[str]:
        """List unreferenced paths from earlier runs. They are safe to delete while no job is running."""
        tables = self.history, self.daily, self.live, self.archive_log
        return [path for table in tables for path in table.unused_paths()]
