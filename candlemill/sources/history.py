"""A store's history of archived bars, with support for concurrent loads."""

from __future__ import annotations

from collections.abc import Callable, Collection
from contextlib import suppress
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from candlemill.execution import prepare_lookup
from candlemill.functions.times import in_dates, date_literal
from candlemill.operators.bars import conform_schema, scan_bars
from candlemill.operators.coverage import stored_days
from candlemill.operators.inventory import build_day_inventory, find_overlapping_days
from candlemill.schemas import BAR_KEY, DAY_KEY, HISTORY, INVENTORY
from candlemill.sources.files import Folder
from candlemill.sources.inventories import ExternalBarTable

# Layout of a load's staging directory.
_STAGING_SUBDIRS = _BARS, _FAILURES, _INVENTORY = (
    "rows/is_failure=false",
    "rows/is_failure=true",
    "inventory",
)


class StagedLoad(NamedTuple):
    """A written but uncommitted load: its bars, their ``inventory``, and the ``failure`` reason for each failed day."""

    name: str
    bars: DataFrame
    inventory: DataFrame
    failures: DataFrame


class History:
    """Archived one-minute bars, partitioned by ``file_date``, and their inventory. Stored days are immutable.

    Loads use optimistic concurrency control. Each is written to a staging directory and committed by renaming that to
    the next sequence number, which only one load can claim. On conflict, a load drops the days committed in the meantime
    and retries with the next number, so no lock is needed and a killed job blocks no others. If a job commits but does
    not move its files into place, the next reader or writer finishes the move, so loads of any size are atomic.
    """

    def __init__(
        self, spark: SparkSession, root: str, seed: ExternalBarTable | None = None
    ):
        self._root, self._seed = Folder(spark, root), seed
        self._bars = Folder(spark, f"{root}/history")
        self._inventory = Folder(spark, f"{root}/inventory")
        self._seed_shelf = Folder(spark, f"{root}/seed_inventory")

    def read(self) -> DataFrame:
        """Read all stored bars. Filters on ``file_date`` benefit from partition pruning."""
        return self._with_seed(
            self._between_loads(lambda: self._bars.read_parquet(HISTORY))
        )

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the bars for the given days without listing other partitions, which keeps frequent jobs cheap."""
        stored_bars = self._between_loads(
            lambda: self._bars.read_parquet(
                HISTORY, [f"file_date={day}" for day in days]
            )
        )
        if not days:
            return stored_bars
        return scan_bars(self._with_seed(stored_bars), start=min(days)).filter(
            in_dates("file_date", days)
        )

    def covering(self, first_day: int | None, last_day: int | None) -> DataFrame:
        """Read the stored days needed to cover all bars opening on day numbers ``first_day`` through ``last_day``."""
        return self.read_days(
            find_overlapping_days(self.inventory(), first_day, last_day)
        )

    def inventory(self) -> DataFrame:
        """Return one row per stored symbol-day. The seed is rescanned on change; pre-existing files are scanned once."""
        if not self.loads() and self._bars.exists() and not self._inventory.exists():
            staging_name = self._root.new_name("loads/staged-")
            existing_bars = self._between_loads(
                lambda: self._bars.read_parquet(HISTORY)
            )
            build_day_inventory(existing_bars).write.parquet(
                self._root / staging_name, compression="zstd"
            )
            with suppress(FileExistsError):
                self._root.move_exclusively(staging_name, "inventory")
            self._root.remove_own(staging_name)
        inventory = self._between_loads(lambda: self._inventory.read_parquet(INVENTORY))
        return (
            inventory
            if self._seed is None
            else inventory.unionByName(self._seed.keep_inventory(self._seed_shelf))
        )

    def loads(self) -> int:
        """Return the number of committed loads, after making sure all their files have been moved into place."""
        latest_load = max(filter(str.isdigit, self._root.names("loads")), default=None)
        if latest_load is not None and not self._root.exists(
            f"loads/{latest_load}/finished"
        ):
            self._root.move_contents(f"loads/{latest_load}/{_BARS}", "history")
            self._root.move_contents(f"loads/{latest_load}/{_INVENTORY}", "inventory")
            self._root.claim(f"loads/{latest_load}/finished", "")
        return int(latest_load or 0)

    def append(self, bars: DataFrame, today: date) -> None:
        """Append the symbol-days in ``bars`` that are not stored yet. Today and later belong to the live tier."""
        bars = conform_schema(bars, HISTORY)
        min_date, max_date = bars.selectExpr("min(file_date)", "max(file_date)").first()
        if max_date is None:
            return
        if max_date >= today:
            raise ValueError(
                f"History takes only days before {today}, but got {max_date}."
            )
        read_version = self.loads()
        existing_days = prepare_lookup(
            stored_days(scan_bars(self.inventory(), start=min_date))
        )
        new_bars = bars.selectExpr("*", "spark_partition_id() AS salt").join(
            existing_days, list(DAY_KEY), "left_anti"
        )
        self.commit(
            self.stage(
                new_bars.repartitionByRange("file_date", *BAR_KEY, "salt"), today
            ),
            read_version,
        )

    def stage(self, df: DataFrame, today: date) -> StagedLoad:
        """Write bars to a staging directory, with one file per date and partition of ``df``.

        A row with a non-null ``failure`` records why its symbol-day has no bars. Bars and failures are written in one pass.
        """
        error_expr = f"raise_error('History takes only days before {today}.')"
        validated_date_expr = f"if(file_date < {date_literal(today)}, file_date, {error_expr}) AS file_date"
        return self._write(df.selectExpr("* EXCEPT (file_date)", validated_date_expr))

    def without(self, load: StagedLoad, days: DataFrame) -> StagedLoad:
        """Exclude the given symbol-days from a staged load, rewriting it only if it contains any of them."""
        excluded_days = prepare_lookup(
            load.inventory.select(*DAY_KEY).join(days, list(DAY_KEY), "left_semi")
        )
        if excluded_days.isEmpty():
            return load
        filtered_load = self._write(
            load.bars.join(excluded_days, list(DAY_KEY), "left_anti")
        )
        self._root.remove_own(load.name)
        return filtered_load

    def commit(
        self, load: StagedLoad, read_version: int | None = None
    ) -> DataFrame | None:
        """Commit a staged load, skipping symbol-days that are already in history.

        ``read_version`` is the result of ``loads`` from before the check for new days. If other loads may have committed
        since then, return the inventory as of those commits; otherwise return None.
        """
        latest_inventory = None
        while True:
            if (version := self.loads()) != read_version:
                latest_inventory = self.inventory()
                load = self.without(load, latest_inventory)
            with suppress(FileExistsError):
                self._root.move_exclusively(load.name, f"loads/{version + 1:012}")
                self.loads()
                return latest_inventory

    def unused_paths(self) -> list[str]:
        """List orphaned staging directories and superseded seed inventories. Only valid while no load is running."""
        staging_paths = [
            self._root / f"loads/{name}"
            for name in self._root.names("loads")
            if name.startswith("staged-")
        ]
        return staging_paths + [
            self._seed_shelf / name for name in self._seed_shelf.names()[:-1]
        ]

    def _write(self, df: DataFrame) -> StagedLoad:
        spark = self._root.spark
        name = self._root.new_name("loads/staged-")
        bars_dir, failures_dir, inventory_dir = (
            Folder(spark, self._root / f"{name}/{subdir}")
            for subdir in _STAGING_SUBDIRS
        )
        target = bars_dir.uri
        partition_columns = ["file_date"]
        if "failure" in df.columns:
            # Failure rows have no checksum, so store the reason in that column to avoid an extra column in the bar files.
            checksum_expr = "nvl(failure, source_checksum) AS source_checksum"
            df = df.selectExpr(
                "* EXCEPT (source_checksum)",
                checksum_expr,
                "failure IS NOT NULL AS is_failure",
            )
            target = self._root / f"{name}/rows"
            partition_columns = ["is_failure", *partition_columns]
        sorted_df = df.select(
            *HISTORY.names, *partition_columns[:-1]
        ).sortWithinPartitions(*partition_columns, *BAR_KEY)
        sorted_df.write.parquet(
            target, partitionBy=partition_columns, compression="zstd"
        )

        bars = bars_dir.read_parquet(HISTORY)
        build_day_inventory(bars).write.parquet(inventory_dir.uri, compression="zstd")
        failures = failures_dir.read_parquet(HISTORY).selectExpr(
            *DAY_KEY, "source_checksum AS failure"
        )
        return StagedLoad(name, bars, inventory_dir.read_parquet(INVENTORY), failures)

    def _between_loads(self, build_scan: Callable[[], DataFrame]) -> DataFrame:
        """Return a consistent snapshot by retrying ``build_scan`` until no load commits during its file listing."""
        version = self.loads()
        while True:
            df = build_scan()
            previous_version = version
            version = self.loads()
            if version == previous_version:
                return df

    def _with_seed(self, bars: DataFrame) -> DataFrame:
        return (
            bars
            if self._seed is None
            else bars.unionByName(self._seed.read(), allowMissingColumns=True)
        )
