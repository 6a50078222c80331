"""Inventories for externally managed bar tables, which may change at any time.

An inventory stores a fingerprint of each day's file names, sizes and modification times, and is ignored for days that
no longer match. A stale inventory slows queries but never drops bars, even if a day was rewritten at the same size.
"""

from __future__ import annotations

import json
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions import exprs
from candlemill.operators.bars import Bars
from candlemill.operators.inventory import IndexedBars, build_day_inventory
from candlemill.schemas import INVENTORY, MINUTE_BARS
from candlemill.sources.files import Folder
from candlemill.sources.outputs import LABEL_FILE, publish_parquet, read_published_label

_DATE_PARTITION_PATTERN = r"\A/file_date=(\d{4}-\d\d-\d\d)/"
_UNDATED = "undated"


class ExternalBarTable:
    """A read-only table of minute bars, stored as a file or as a directory optionally partitioned by ``file_date``."""

    def __init__(self, spark: SparkSession, location: str):
        self._folder = Folder(spark, location)

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return (
            self._folder.spark.read.schema(MINUTE_BARS)
            .parquet(self._folder.uri)
            .selectExpr(*MINUTE_BARS.names)
        )

    def indexed_by(self, inventory_path: str) -> Bars:
        """Return the bars for time-based lookups, using the inventory to skip days for which it is up to date."""
        bars = self.read()
        changed_days = self._changed_days(inventory_path, self._footprint())
        return (
            bars
            if changed_days is None
            else IndexedBars(bars, self._rows_of(inventory_path), changed_days)
        )

    def publish_inventory(self, location: str) -> None:
        """Write the inventory to a fixed path, or incrementally refresh an existing one by reading only changed days."""
        fingerprints = self._footprint()
        if self._changed_days(location, fingerprints) != []:
            publish_parquet(
                self._updated(location, fingerprints),
                location,
                json.dumps(fingerprints),
            )

    def keep_inventory(self, cache_dir: Folder) -> DataFrame:
        """Return the current inventory, cached in a versioned directory that concurrent jobs can share.

        Versions are immutable. Any change to the table creates a new version, whether the table grew or shrank.
        """
        while True:
            latest_version = max(cache_dir.names(), default="0")
            fingerprints = self._footprint()
            if self._changed_days(cache_dir / latest_version, fingerprints) == []:
                return self._rows_of(cache_dir / latest_version)
            next_version = f"{int(latest_version) + 1:020}"
            staging_name = cache_dir.new_name(".draft-")
            try:
                self._updated(cache_dir / latest_version, fingerprints).write.parquet(
                    cache_dir / staging_name, compression="zstd"
                )
                cache_dir.create_text(
                    f"{staging_name}/{LABEL_FILE}", json.dumps(fingerprints)
                )
                with suppress(FileExistsError):
                    cache_dir.move_exclusively(staging_name, next_version)
                    return self._rows_of(cache_dir / next_version)
            finally:
                cache_dir.remove_own(staging_name)

    def _rows_of(self, inventory_path: str) -> DataFrame:
        return Folder(self._folder.spark, inventory_path).read_parquet(INVENTORY)

    def _footprint(self) -> dict[str, int]:
        """Compute a fingerprint per date partition, plus one for unpartitioned files, without opening any file."""
        spark, uri = self._folder.spark, self._folder.uri
        if not self._folder.names():
            return {_UNDATED: self._folder.stamp()}
        # Spark plans tasks by file size even though only metadata is read, hence the coalesce below.
        files = spark.read.load(uri, "binaryFile", recursiveFileLookup=True)
        files = files.selectExpr(
            f"substr(path, {len(uri) + 1}) AS name", "length", "modificationTime"
        )
        day_expr = f"nvl(nullif(regexp_extract(name, r'{_DATE_PARTITION_PATTERN}'), ''), '{_UNDATED}')"
        file_digests = files.selectExpr(f"{day_expr} AS day", "xxhash64(*) AS digest")
        day_digests = (
            file_digests.coalesce(spark.sparkContext.defaultParallelism)
            .groupBy("day")
            .agg(*exprs("bit_xor(digest)"))
        )
        return dict(day_digests.collect())

    def _changed_days(
        self, inventory_path: str, fingerprints: dict[str, int]
    ) -> list[date] | None:
        """Return the days for which the inventory is stale, or None if any day could be affected."""
        if not (label := read_published_label(self._folder.spark, inventory_path)):
            return None
        changed_days = {
            name for name, _ in fingerprints.items() ^ json.loads(label).items()
        }
        return (
            None
            if _UNDATED in changed_days
            else list(map(date.fromisoformat, changed_days))
        )

    def _updated(self, inventory_path: str, fingerprints: dict[str, int]) -> DataFrame:
        changed_days = self._changed_days(inventory_path, fingerprints)
        if changed_days is None:
            return build_day_inventory(self.read())
        is_changed = F.col("file_date").isin(changed_days)
        return (
            self._rows_of(inventory_path)
            .filter(~is_changed)
            .unionByName(build_day_inventory(self.read().filter(is_changed)))
        )
