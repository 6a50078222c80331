"""Distributed listing and reading for directories with very large numbers of small files.

Spark's readers collect all paths on the driver, skip empty files, and open every file they list. Here, each file is a
row with a ``root`` URI and a relative ``file_path``. Directory listings and file reads are column expressions, so the
optimizer pushes filters below them, and paths that a query filters out are never listed or opened.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Callable
from functools import partial
from typing import IO, Iterator

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType

from candlemill.schemas import BINARY, LONG, STRING, TIMESTAMP, schema
from candlemill.sources.files import Folder

# Files up to this size are fetched in a single request and buffered in memory for repeated reads.
HELD_BYTES = 2**23

_LISTING_TYPE = ArrayType(schema(name=STRING, size=LONG, modified_at=TIMESTAMP))
_FILES_PER_BATCH = 64
_FILE_SYSTEM_CACHE: dict[str, tuple[FileSystem, str]] = {}


def resolve_path(root: str, file_path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system for ``root`` and the full path of ``file_path`` on it."""
    if root not in _FILE_SYSTEM_CACHE:
        _FILE_SYSTEM_CACHE[root] = FileSystem.from_uri(root)
    files, base_path = _FILE_SYSTEM_CACHE[root]
    return files, f"{base_path}/{file_path}".rstrip("/")


def apply_file_udf(
    func: Callable[[list[dict]], pa.Array],
    kind: DataType,
    *columns: Column | str,
    at_once: int = _FILES_PER_BATCH,
) -> Column:
    """Apply ``func`` to ``columns`` as an Arrow UDF, ``at_once`` rows at a time because its results may be large."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), at_once):
                yield func(batch.slice(start, at_once).to_pylist())

    return F.arrow_udf(process_batches, kind)(F.struct(*columns))


def _apply_path_udf(
    func: Callable[[FileSystem, str], object], kind: DataType, path: str
) -> Column:
    """Apply ``func`` to one path per batch, because listings and file contents can be arbitrarily large."""
    arrow_type = to_arrow_type(kind)

    def process_rows(rows: list[dict]) -> pa.Array:
        return pa.array([func(*resolve_path(**row)) for row in rows], arrow_type)

    return apply_file_udf(
        process_rows, kind, "root", F.expr(path).alias("file_path"), at_once=1
    )


def _list_entries(files: FileSystem, folder: str, kind: FileType) -> list[FileInfo]:
    if files.get_file_info(folder).type != FileType.Directory:
        return []
    return [
        entry
        for entry in files.get_file_info(FileSelector(folder))
        if entry.type == kind
    ]


def repartition_by_key(names: DataFrame, *key: str, at_least: int = 1) -> DataFrame:
    """Repartition path names by key. The rows are so small that Spark would otherwise process all files in one task."""
    return names.repartition(
        max(names.sparkSession.sparkContext.defaultParallelism, at_least), *key
    )


def create_root_df(spark: SparkSession, location: str) -> DataFrame:
    """Create a single-row DataFrame with the ``root`` URI of a location, which need not exist."""
    return spark.range(0, 1, numPartitions=1).select(
        F.lit(Folder(spark, location).arrow_uri).alias("root")
    )


def list_subdirs(folder: str) -> Column:
    """Return a generator column of the subdirectory names under the path given by the SQL expression ``folder``."""

    def list_names(files: FileSystem, path: str) -> list[str]:
        return [
            entry.base_name for entry in _list_entries(files, path, FileType.Directory)
        ]

    return F.explode(_apply_path_udf(list_names, ArrayType(STRING), folder))


def list_files(folder: str) -> Column:
    """Return a generator column of ``name``, ``size`` and ``modified_at`` per file in ``folder``, a SQL expression."""

    def list_metadata(files: FileSystem, path: str) -> list[tuple]:
        return [
            (entry.base_name, entry.size, entry.mtime)
            for entry in _list_entries(files, path, FileType.File)
        ]

    return F.inline(_apply_path_udf(list_metadata, _LISTING_TYPE, folder))


def _list_path_suffixes(files: FileSystem, path: str, recursive: bool) -> list[str]:
    """List entries relative to ``path``, with a trailing slash on directories. A file yields one empty suffix."""
    if files.get_file_info(path).is_file:
        return [""]
    entries = files.get_file_info(
        FileSelector(path, allow_not_found=True, recursive=recursive)
    )
    return [
        entry.path[len(path) + 1 :] + ("" if entry.is_file else "/")
        for entry in entries
    ]


def list_files_recursive(spark: SparkSession, location: str) -> DataFrame:
    """List the ``root`` and ``file_path`` of every non-hidden file, parallelized over second-level directories."""

    def expand_paths(paths: DataFrame, recursive: bool = False) -> DataFrame:
        suffix = F.explode(
            _apply_path_udf(
                partial(_list_path_suffixes, recursive=recursive),
                ArrayType(STRING),
                "file_path",
            )
        )
        return paths.withColumn("rest", suffix).selectExpr(
            "root", "file_path || rest AS file_path"
        )

    second_level_paths = expand_paths(
        expand_paths(
            create_root_df(spark, location).selectExpr("root", "'' AS file_path")
        )
    )
    paths = expand_paths(
        repartition_by_key(second_level_paths, "file_path"), recursive=True
    )
    return paths.where(r"file_path NOT RLIKE r'(\A|/)([._]|\z)'")


def modified_at(path: str = "file_path") -> Column:
    """Return a column with the file's modification time, or null if the file does not exist."""

    def get_mtime(files: FileSystem, path: str) -> object:
        entry = files.get_file_info(path)
        return entry.mtime if entry.is_file else None

    return _apply_path_udf(get_mtime, TIMESTAMP, path)


def file_fingerprint(path: str = "file_path") -> Column:
    """Return a column with a fingerprint of the file's size and modification time, or an empty string if it is missing."""

    def get_fingerprint(files: FileSystem, path: str) -> str:
        entry = files.get_file_info(path)
        return f"{entry.size}@{entry.mtime_ns}" if entry.is_file else ""

    return _apply_path_udf(get_fingerprint, STRING, path)


def open_seekable(files: FileSystem, path: str) -> IO[bytes]:
    """Open a file of any size for random access with bounded memory. A missing file is treated as empty."""
    try:
        source = files.open_input_file(path)
    except FileNotFoundError:
        return io.BytesIO()
    if source.size() > HELD_BYTES:
        return source
    with source:
        return io.BytesIO(source.read())


def sha256(source: IO[bytes]) -> str:
    """Return the lowercase hex SHA-256 digest of a newly opened file."""
    return hashlib.file_digest(source, "sha256").hexdigest()


def file_sha256(path: str = "file_path") -> Column:
    """Return a column with the file's SHA-256 digest. The file's contents never leave the Python worker."""

    def compute_digest(files: FileSystem, path: str) -> str:
        with open_seekable(files, path) as source:
            return sha256(source)

    return _apply_path_udf(compute_digest, STRING, path)


def content(files: FileSystem, path: str) -> bytes | None:
    """Read a file's bytes, or return None if it does not exist. Other errors fail the task so that Spark retries it."""
    try:
        with files.open_input_file(path) as stream:
            return stream.read()
    except FileNotFoundError:
        return None


def file_content(path: str = "file_path") -> Column:
    """Return a binary column with the file's contents, or null if the file does not exist."""
    return _apply_path_udf(content, BINARY, path)
