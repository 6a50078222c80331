"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

import ctypes
import os
import time
import uuid
from collections.abc import Iterable
from contextlib import suppress
from datetime import date
from urllib.parse import quote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from candlemill.execution import empty_frame

# Grace period before a superseded entry is deleted, so that in-flight queries can finish reading it.
RETENTION_SECONDS = 30 * 60

_RENAME_EXCHANGE = 2


def _exchange(first: str, second: str) -> bool:
    """Atomically swap two absolute paths with Linux's ``renameat2``. Return False if it is unavailable or fails."""
    rename = getattr(ctypes.CDLL(None), "renameat2", None)
    return (
        rename is not None
        and rename(-1, os.fsencode(first), -1, os.fsencode(second), _RENAME_EXCHANGE)
        == 0
    )


def build_file_stream_reader(
    spark: SparkSession, schema: StructType
) -> DataStreamReader:
    """Build a stream reader that picks up every new file, regardless of its modification time.

    By default, Spark ignores files more than a week older than the newest one. Copy tools preserve the source's
    modification time, so a copied backfill would otherwise be silently skipped.
    """
    return spark.readStream.schema(schema).option("maxFileAge", "36500d")


class Folder:
    """A directory on shared storage that may not exist yet. An instance only deletes entries that it created."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._path(location)
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri = self._files.makeQualified(root).toString()
        self.is_mounted = self.uri.startswith("file:")
        self._created: set[str] = set()
        self._retired_at: dict[str, float] = {}

    def __truediv__(self, name: str) -> str:
        return f"{self.uri}/{name}" if name else self.uri

    def _mounted(self, name: str) -> str:
        return (self / name).removeprefix("file:")

    @property
    def arrow_uri(self) -> str:
        """The URI in PyArrow's format, for tasks that open files directly."""
        scheme, _, path = self.uri.partition(":")
        return f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"

    def exists(self, name: str = "") -> bool:
        """Return whether the directory, or the named entry in it, exists."""
        return self._files.exists(self._path(self / name))

    def names(self, subdir: str = "") -> list[str]:
        """List the names of non-hidden entries in sorted order."""
        return sorted(
            name for name in self._listed(subdir) if not name.startswith((".", "_"))
        )

    def _listed(self, subdir: str) -> list[str]:
        try:
            if self.is_mounted:
                return os.listdir(self._mounted(subdir))
            statuses = (
                self._files.listStatus(self._path(self / subdir))
                if self.exists(subdir)
                else []
            )
        except (FileNotFoundError, NotADirectoryError):
            return []
        except Py4JJavaError:
            if self.exists(subdir):
                raise
            return []
        return [status.getPath().getName() for status in statuses]

    def stamp(self, name: str = "") -> int:
        """Return an integer fingerprint of a file's modification time and size."""
        status = self._files.getFileStatus(self._path(self / name))
        return status.getModificationTime() << 64 | status.getLen()

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._files.open(self._path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def draft(self, text: str = "", copied: Iterable[str] = ()) -> str:
        """Write ``text`` and then the contents of the ``copied`` files to a hidden temp file, and return its name."""
        name = self.new_name(".draft-")
        # Avoid a checksum sidecar file, which could not be renamed atomically together with the temp file.
        fs = self._files.getRawFileSystem() if self.is_mounted else self._files
        stream = fs.create(self._path(self / name))
        try:
            stream.write(bytearray(text.encode()))
            for source in (
                self._files.open(self._path(self / source_name))
                for source_name in copied
            ):
                getattr(self.spark._jvm, "org.apache.hadoop.io.IOUtils").copyBytes(
                    source, stream, 2**16
                )
                source.close()
        finally:
            stream.close()
        return name

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. If several jobs race, all but one get ``FileExistsError``.

        This relies on an atomic operation that fails if the target exists: a hard link on a mount, a rename elsewhere.
        """
        temp_name = self.draft(text)
        target = self._path(self / name)
        self._files.mkdirs(target.getParent())
        try:
            if self.is_mounted:
                os.link(self._mounted(temp_name), self._mounted(name))
            elif self.exists(name) or not self._files.rename(
                self._path(self / temp_name), target
            ):
                raise FileExistsError(self / name)
        finally:
            self.remove_own(temp_name)
        self._created.add(name)

    def claim(self, name: str, text: str) -> str:
        """Return the contents of a small text file, first creating it with ``text`` if it does not exist."""
        if not self.exists(name):
            with suppress(FileExistsError):
                self.create_text(name, text)
        return self.read_text(name)

    def new_name(self, prefix: str) -> str:
        """Generate a unique entry name, owned by this instance, for the caller to write to."""
        name = f"{prefix}{uuid.uuid4().hex}"
        self._created.add(name)
        return name

    def move(self, source: str, target: str) -> None:
        """Rename an entry to an unused name. This is a no-op if a concurrent job has already moved it."""
        target_path = self._path(self / target)
        self._files.mkdirs(target_path.getParent())
        try:
            if not self._files.rename(self._path(self / source), target_path):
                raise OSError(f"{self / source} cannot be renamed to {self / target}.")
        except (OSError, Py4JJavaError) as error:
            if self.exists(source):
                raise
            if not self.exists(target):
                raise FileNotFoundError(self / source) from error

    def move_exclusively(self, source: str, target: str) -> None:
        """Rename a non-empty directory. If several jobs race for ``target``, all but one get ``FileExistsError``."""
        self._files.mkdirs(self._path(self / target).getParent())
        try:
            if self.is_mounted:
                os.rename(self._mounted(source), self._mounted(target))
            else:
                self._rename(source, target, "NONE")
        except (OSError, Py4JJavaError) as error:
            if self.exists(target):
                raise FileExistsError(self / target) from error
            raise
        if not self._created.isdisjoint([source, source.rpartition("/")[0]]):
            self._created.add(target)

    def move_contents(self, source: str, target: str) -> None:
        """Recursively move the contents of ``source`` into ``target``. Idempotent, so it is safe to retry."""
        for name in self.names(source):
            move_entry = (
                self.move_contents if self.exists(f"{target}/{name}") else self.move
            )
            move_entry(f"{source}/{name}", f"{target}/{name}")

    def write_over(self, source: str, target: str) -> None:
        """Atomically replace the output file ``target`` with the file ``source``."""
        self._files.mkdirs(self._path(self / target).getParent())
        if self.is_mounted:
            os.replace(self._mounted(source), self._mounted(target))
        else:
            self._rename(source, target, "OVERWRITE")

    def _rename(self, source: str, target: str, mode: str) -> None:
        jvm = self.spark._jvm
        paths = (self._path(self / source), self._path(self / target))
        rename_enum = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = getattr(rename_enum, mode)
        getattr(jvm, "org.apache.hadoop.fs.FileUtil").rename(
            self._files, *paths, options
        )

    def link(self, target: str, name: str) -> None:
        """Atomically create or update the symlink ``name`` to point to ``target``. Requires a mounted file system."""
        temp_link = self._mounted(f".link-{uuid.uuid4().hex}")
        os.symlink(target, temp_link)
        os.replace(temp_link, self._mounted(name))

    def link_instead(self, target: str, name: str, backup_name: str) -> bool:
        """Atomically replace a file or directory with a symlink, moving it to ``backup_name``. Return False if unable."""
        if not self.is_mounted:
            return False
        os.symlink(target, self._mounted(backup_name))
        if not (
            is_swapped := _exchange(self._mounted(backup_name), self._mounted(name))
        ):
            os.unlink(self._mounted(backup_name))
        return is_swapped

    def link_target(self, name: str) -> str | None:
        """Return the target of a symlink, or None if the entry is not a symlink."""
        return (
            os.readlink(self._mounted(name))
            if self.is_mounted and os.path.islink(self._mounted(name))
            else None
        )

    def remove_own(self, name: str) -> None:
        """Delete an entry created by this instance. Any other name raises ``KeyError``."""
        self._created.remove(name)
        self._files.delete(self._path(self / name), True)

    def retire(self, names: Iterable[str]) -> None:
        """Mark entries as superseded, and delete those created by this instance whose retention period has expired."""
        now = time.monotonic()
        self._retired_at = (
            dict.fromkeys(self._created.intersection(names), now) | self._retired_at
        )
        for name in [
            name
            for name, retired_at in self._retired_at.items()
            if now - retired_at >= RETENTION_SECONDS
        ]:
            self.remove_own(name)
            del self._retired_at[name]

    def read_parquet(
        self, schema: StructType, subdirs: list[str] | None = None
    ) -> DataFrame:
        """Read Parquet from the directory or the given subdirectories. Missing paths are treated as empty."""
        paths = [
            self / name
            for name in ([""] if subdirs is None else subdirs)
            if self.exists(name)
        ]
        if not paths:
            return empty_frame(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.uri)
            .parquet(*paths)
            .selectExpr(*schema.names)
        )


class DateWatermark:
    """A date watermark on shared storage that never moves backward, even with concurrent writers."""

    def __init__(self, spark: SparkSession, location: str):
        self._folder = Folder(spark, location)

    def get(self) -> date | None:
        """Return the latest recorded date, or None if there is none."""
        return max(map(date.fromisoformat, self._folder.names()), default=None)

    def advance(self, day: date) -> bool:
        """Record a date, and return True if it had not been recorded before."""
        is_new = not self._folder.exists(day.isoformat())
        self._folder.claim(day.isoformat(), "")
        return is_new

    def unused_paths(self) -> list[str]:
        """List the marker files for all dates before the latest."""
        return [self._folder / name for name in self._folder.names()[:-1]]
