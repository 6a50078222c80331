"""Versioned and append-only Parquet tables that stay readable after a job failure and are safe to retry."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Collection, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlemill.execution import cached, empty_frame
from candlemill.sources.files import Folder

Outcome = TypeVar("Outcome")


def _scan(root: Folder, names: list[str], schema: StructType) -> DataFrame:
    paths = [root / name for name in names]
    return (
        root.spark.read.schema(schema).parquet(*paths)
        if paths
        else empty_frame(root.spark, schema)
    )


@dataclass(frozen=True)
class TableVersion:
    """The manifest of a table version, mapping each partition to its data folder."""

    number: int = 0
    folders: dict[str, str] = field(default_factory=dict)
    builds_on_seed: bool = True

    @property
    def file_name(self) -> str:
        """The manifest's relative path, zero-padded so that names sort in commit order."""
        return f"versions/{self.number:012}.json"


class WriteConflict(Exception):
    """Raised when another job has committed to the table since the transaction's base version."""


class VersionedTable:
    """A copy-on-write table that supports replace and upsert without overwriting files.

    A transaction writes only the affected partitions to a new folder, then commits a small JSON manifest to
    ``versions/`` listing every partition's folder. Until then readers see the complete previous version, and
    an interrupted job has no effect. If two jobs write concurrently, the slower one retries on top of the
    other's commit. A long-running job deletes its own versions some time after they are superseded.

    Args:
        partition_expr: SQL expression for a row's partition value. Defaults to a single partition.
        sort_columns: Columns by which each partition's files are sorted.
        seed: Existing read-only data, used for partitions that have not been written yet.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        partition_expr: str = "'all'",
        sort_columns: Sequence[str] = (),
        seed: DataFrame | None = None,
    ):
        self.schema = schema
        self._root = Folder(spark, location)
        self._partition = partition_expr
        self._order = sort_columns
        self._seed = seed
        self._own_entries: set[str] = set()

    def version(self) -> TableVersion:
        """Return the latest version, or version 0 if nothing has been committed."""
        names = self._root.names("versions")
        return (
            TableVersion(**json.loads(self._root.read_text(f"versions/{names[-1]}")))
            if names
            else TableVersion()
        )

    def exists(self) -> bool:
        """Return whether the table has a seed or a committed version."""
        return self._seed is not None or self.version().number > 0

    def unused_paths(self) -> list[str]:
        """List data folders and manifests not used by the latest version. Only valid while no job is writing."""
        version = self.version()
        entries = {
            f"{subdir}/{name}"
            for subdir in ("data", "versions")
            for name in self._root.names(subdir)
        }
        return [
            self._root / name
            for name in sorted(entries - {version.file_name, *version.folders.values()})
        ]

    def read(
        self,
        partitions: Collection[object] | None = None,
        version: TableVersion | None = None,
    ) -> DataFrame:
        """Read all or selected partitions. The DataFrame is pinned to ``version``, by default the current one."""
        return self._read(version or self.version(), partitions)

    def transact(self, operation: Callable[[TableVersion], Outcome]) -> Outcome:
        """Run ``operation`` against the latest version, retrying on write conflicts."""
        while True:
            with suppress(WriteConflict):
                return operation(self.version())

    def replace(self, df: DataFrame) -> None:
        """Replace the entire table with ``df``, sorted across all files in each partition."""
        labelled = self._labelled(df)
        folders = self._write(
            labelled.orderBy("part", *self._order) if self._order else labelled
        )
        self.transact(
            lambda base: self._publish(TableVersion(base.number + 1, folders, False))
        )

    def upsert(self, df: DataFrame, key_columns: Sequence[str]) -> bool:
        """Upsert ``df`` on ``key_columns``, which must determine the partition.

        Returns whether any rows were written. Empty input leaves the table unchanged.
        """

        def drop_matched(existing: DataFrame) -> DataFrame:
            return existing.join(updates, list(key_columns), "left_anti")

        with cached(df.selectExpr(*self.schema.names)) as updates:
            affected_partitions = updates.selectExpr(
                f"collect_set(string({self._partition}))"
            ).first()[0]
            if affected_partitions:
                self.transact(
                    lambda base: self._rewrite(
                        base, affected_partitions, updates, drop_matched
                    )
                )
        return bool(affected_partitions)

    def replace_where(
        self,
        df: DataFrame,
        condition: str,
        partitions: Collection[object],
        base: TableVersion,
    ) -> None:
        """Replace rows matching ``condition`` with ``df`` within ``partitions``, which must cover all of ``df``.

        ``base`` is the version the change was computed from. Raises ``WriteConflict`` if it is no longer the latest.
        """
        self._rewrite(
            base,
            partitions,
            df,
            lambda existing: existing.filter(f"({condition}) IS NOT TRUE"),
        )

    def _rewrite(
        self,
        base: TableVersion,
        partitions: Collection[object],
        df: DataFrame,
        filter_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        merged = filter_fn(self._read(base, partitions)).unionByName(
            df.selectExpr(*self.schema.names)
        )
        partitioned = (
            self._labelled(merged)
            .hint("rebalance", "part")
            .sortWithinPartitions("part", *self._order)
        )
        folders = {**base.folders, **self._write(partitioned)}
        self._publish(TableVersion(base.number + 1, folders, base.builds_on_seed))

    def _read(
        self, version: TableVersion, partitions: Collection[object] | None
    ) -> DataFrame:
        selected = None if partitions is None else sorted(map(str, partitions))
        paths = [
            f"{folder}/part={name}"
            for name, folder in version.folders.items()
            if selected is None or name in selected
        ]
        df = _scan(self._root, paths, self.schema)
        if self._seed is None or not version.builds_on_seed:
            return df
        partition_col = F.expr(self._partition)
        seed_rows = self._seed.filter(~partition_col.isin(list(version.folders)))
        return df.unionByName(
            seed_rows
            if selected is None
            else seed_rows.filter(partition_col.isin(selected))
        )

    def _labelled(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*self.schema.names, f"{self._partition} AS part")

    def _write(self, df: DataFrame) -> dict[str, str]:
        folder = self._root.new_name("data/")
        df.write.parquet(self._root / folder, partitionBy="part", compression="zstd")
        self._own_entries.add(folder)
        return {name.removeprefix("part="): folder for name in self._root.names(folder)}

    def _publish(self, version: TableVersion) -> None:
        try:
            # A missing manifest does not rule out a conflict: it may have been cleaned up during this transaction.
            if self.version().number >= version.number:
                raise FileExistsError(version.file_name)
            self._root.create_text(
                version.file_name, json.dumps(asdict(version), indent=1)
            )
        except FileExistsError as error:
            raise WriteConflict(self._root.uri) from error
        in_use = {version.file_name, *version.folders.values()}
        self._root.retire(self._own_entries - in_use)
        self._own_entries = (self._own_entries | {version.file_name}) & in_use


class AppendLog:
    """An append-only table partitioned by UTC date, so that each day can be read independently.

    A retried job may append the same rows again, so readers deduplicate. Any number of jobs can append concurrently.
    Each append claims the day's next sequence number, and every 10th, 100th and so on compacts that many appends.
    This limits a day to a few dozen folders to read, however many batches and runs have written to it.

    Args:
        day: SQL expression for a row's partition date.
    """

    MERGE_EVERY = 10

    def __init__(
        self, spark: SparkSession, location: str, schema: StructType, day: str
    ):
        self.schema = schema
        self._folder = Folder(spark, location)
        self._day = day

    def exists(self) -> bool:
        """Return whether anything has been appended."""
        return self._folder.exists()

    def days(self) -> list[str]:
        """List the partition dates that contain rows."""
        return [name.removeprefix("day=") for name in self._folder.names()]

    def append(self, df: DataFrame, is_laid_out: bool = False) -> None:
        """Append ``df``. Unless ``is_laid_out``, rebalance by day to coalesce small partitions and split large ones."""
        with_day = df.selectExpr(*self.schema.names, f"{self._day} AS day")
        staging_dir = self._folder.new_name(".staged-")
        partitioned = with_day if is_laid_out else with_day.hint("rebalance", "day")
        partitioned.write.parquet(
            self._folder / staging_dir, partitionBy="day", compression="zstd"
        )
        for day in self._folder.names(staging_dir):
            self._merge(day, self._add(f"{staging_dir}/{day}", day))
        self._folder.remove_own(staging_dir)

    def entries(self, days: Collection[date | str] | None = None) -> DataFrame:
        """Read all or selected days including duplicates, for callers that deduplicate by key themselves."""
        selected = (
            self.days()
            if days is None
            else sorted(set(map(str, days)).intersection(self.days()))
        )
        return _scan(
            self._folder,
            [path for day in selected for path in self._runs(f"day={day}").values()],
            self.schema,
        )

    def read(self, days: Collection[date | str] | None = None) -> DataFrame:
        """Read the distinct rows of all or selected days."""
        return self.entries(days).distinct()

    def unused_paths(self) -> list[str]:
        """List folders that are no longer read: segments superseded by compaction and days that are not retained."""
        retained = {f"day={day}" for day in self.days()}
        superseded = (
            {f"{day}/{name}" for name in self._folder.names(day)}
            - {*self._runs(day).values()}
            for day in retained
        )
        return [
            self._folder / name
            for name in sorted(
                set(self._folder.names()).difference(retained).union(*superseded)
            )
        ]

    def _runs(self, day: str) -> dict[int, str]:
        """Return a day's segment folders keyed by last sequence number, excluding those superseded by compaction."""
        segments, covered_after = {}, math.inf
        for name in reversed(self._folder.names(day)):
            end, length = map(int, name.split("-"))
            if end <= covered_after:
                segments[end], covered_after = f"{day}/{name}", end - length
        return segments

    def _add(self, staging_dir: str, day: str) -> int:
        while True:
            end = max(self._runs(day), default=0) + 1
            with suppress(FileExistsError):
                self._folder.move_exclusively(staging_dir, f"{day}/{end:012}-{1:012}")
                return end

    def _merge(self, day: str, end: int) -> None:
        length = max(
            size
            for size in (self.MERGE_EVERY**level for level in range(12))
            if end % size == 0
        )
        segments = (
            [path for seq, path in self._runs(day).items() if end - length < seq <= end]
            if length > 1
            else []
        )
        if segments:
            staging_dir = self._folder.new_name(".staged-")
            df = _scan(self._folder, segments, self.schema).hint("rebalance")
            df.write.parquet(self._folder / staging_dir, compression="zstd")
            self._folder.move_exclusively(staging_dir, f"{day}/{end:012}-{length:012}")
        self._folder.retire(segments)
