"""Publish outputs at fixed paths for external tools."""

from __future__ import annotations

import uuid
from contextlib import suppress
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession

from candlemill.sources.files import Folder

# Marks a folder as a version published by this library and stores the publisher's label.
LABEL_FILE = "_PUBLISHED"

_SPARE_PREFIX = "spare-"


def _split_location(spark: SparkSession, location: str) -> tuple[Folder, str]:
    parent, _, name = Folder(spark, location).uri.rpartition("/")
    return Folder(spark, parent), name


class _OutputTarget:
    """Manages the output path ``folder/name`` and the hidden sibling folder where its versions are written."""

    def __init__(self, folder: Folder, name: str):
        self._folder, self._name = folder, name
        self._editions = f".{name}.editions"
        self._outgoing = f".{name}.outgoing"

    def publish(self, df: DataFrame, label: str) -> None:
        """Write a new version, then switch the output path to it."""
        folder = self._folder
        self._settle_outgoing()
        if not all(
            entry.endswith(".parquet") or "=" in entry
            for entry in folder.names(self._name)
        ):
            raise FileExistsError(
                f"{folder / self._name} holds something other than a Parquet table."
            )
        staging_dir = folder.new_name(f"{self._editions}/staged-")
        try:
            df.write.parquet(folder / f"{staging_dir}/rows", compression="zstd")
            version_dir = self._free_folder()
            self._fill(version_dir, staging_dir, df)
        finally:
            folder.remove_own(staging_dir)
        folder.write_over(folder.draft(label), f"{version_dir}/{LABEL_FILE}")
        self._switch_to(version_dir)

    def unused_paths(self) -> list[str]:
        """List staging and version folders that are neither currently published nor kept for reuse."""
        entries = (
            f"{self._editions}/{name}"
            for name in self._folder.names(self._editions)
            if _SPARE_PREFIX not in name
        )
        return [
            self._folder / name
            for name in entries
            if name != self._folder.link_target(self._name)
        ]

    def _free_folder(self) -> str:
        """Claim a version folder exclusively for this job, reusing a superseded one if available."""
        version_dir = f"{self._editions}/{uuid.uuid4().hex}"
        for name in self._folder.names(self._editions):
            if name.startswith(_SPARE_PREFIX):
                with suppress(FileNotFoundError):
                    self._folder.move(f"{self._editions}/{name}", version_dir)
                    break
        return version_dir

    def _fill(self, version_dir: str, staging_dir: str, df: DataFrame) -> None:
        """Overwrite the files in ``version_dir`` with the staged files, using names unique to this version."""
        folder = self._folder
        version_id = version_dir.rpartition("/")[2]
        staged_parts = folder.names(f"{staging_dir}/rows")
        old_parts = folder.names(version_dir)
        if len(old_parts) > len(staged_parts):
            df.limit(0).write.parquet(
                folder / f"{staging_dir}/none", compression="zstd"
            )
        empty_parts = [
            f"{staging_dir}/none/{part}" for part in folder.names(f"{staging_dir}/none")
        ]
        for index, (part, old_part) in enumerate(zip_longest(staged_parts, old_parts)):
            target = f"{version_dir}/part-{index:06}-{version_id}.parquet"
            if old_part is not None:
                folder.move(f"{version_dir}/{old_part}", target)
            folder.write_over(
                (
                    f"{staging_dir}/rows/{part}"
                    if part
                    else folder.draft(copied=empty_parts)
                ),
                target,
            )

    def _switch_to(self, version_dir: str) -> None:
        folder = self._folder
        previous_dir = self._folder.link_target(self._name)
        has_non_link_entry = previous_dir is None and folder.exists(self._name)
        if has_non_link_entry and folder.link_instead(
            version_dir, self._name, self._aside_name()
        ):
            return
        try:
            if has_non_link_entry:
                folder.move(self._name, self._outgoing)
            (folder.link if folder.is_mounted else folder.move)(version_dir, self._name)
        finally:
            self._settle_outgoing()
        if (
            previous_dir is not None
            and previous_dir.rpartition("/")[0] == self._editions
        ):
            # A concurrent publisher may have seen the same previous version and already moved it.
            with suppress(FileNotFoundError):
                folder.move(previous_dir, self._spare_name())

    def _settle_outgoing(self) -> None:
        """Restore the previous output if nothing replaced it; otherwise keep it for reuse or as a backup."""
        folder = self._folder
        if not folder.exists(self._outgoing):
            return
        if not folder.exists(self._name):
            folder.move(self._outgoing, self._name)
        elif (
            folder.exists(f"{self._outgoing}/{LABEL_FILE}")
            and folder.link_target(self._outgoing) is None
        ):
            folder.move(self._outgoing, self._spare_name())
        else:
            folder.move(self._outgoing, self._aside_name())

    def _aside_name(self) -> str:
        return f".{self._name}.before-{uuid.uuid4().hex}"

    def _spare_name(self) -> str:
        return f"{self._editions}/{_SPARE_PREFIX}{uuid.uuid4().hex}"


def publish_parquet(df: DataFrame, location: str, label: str = "") -> None:
    """Replace ``location`` with a folder of plain zstd Parquet files containing ``df``, preserving row order.

    Tasks write in parallel to a hidden folder. On a mounted file system the path is a symlink that is then switched
    atomically to that folder, so it always exists, even if a job is killed. A table written by another tool is also
    replaced atomically if the mount supports exchanging two paths. Otherwise the switch takes two renames, and the
    next run recovers from a failure between them. File names are unique to each version, so a concurrent reader gets
    either one complete version or an error.

    Each new version overwrites the files of the one before the current version, so old versions do not accumulate.
    An externally written Parquet table, partitioned or not, is kept intact as a backup; other content is rejected.
    """
    _OutputTarget(*_split_location(df.sparkSession, location)).publish(df, label)


def list_orphaned_versions(spark: SparkSession, location: str) -> list[str]:
    """List folders that killed jobs left next to a published table. Only valid while no job is publishing it."""
    return _OutputTarget(*_split_location(spark, location)).unused_paths()


def read_published_label(spark: SparkSession, location: str) -> str | None:
    """Return the label of the version at ``location``, or None if this library has not published there."""
    folder = Folder(spark, location)
    return folder.read_text(LABEL_FILE) if folder.exists(LABEL_FILE) else None


def publish_text(lines: DataFrame, location: str) -> None:
    """Atomically write presorted ``lines`` to one file at ``location`` without loading the full text into memory."""
    folder, name = _split_location(lines.sparkSession, location)
    staging_dir = folder.new_name(f".{name}.staged-")
    try:
        lines.write.text(folder / staging_dir)
        folder.write_over(
            folder.draft(
                copied=[f"{staging_dir}/{part}" for part in folder.names(staging_dir)]
            ),
            name,
        )
    finally:
        folder.remove_own(staging_dir)
