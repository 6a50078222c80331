"""Daily archives: one zipped CSV file per symbol and day, with a checksum sidecar file.

Decompression runs in Python and field parsing runs in the JVM. Archives are either inline, in a ``content`` column, or
file-backed. Tasks stream file-backed archives to hash and unzip them, so neither the archive nor its ZIP member has to
fit in memory.
"""

from __future__ import annotations

import codecs
import errno
import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from candlemill.execution import materialize, repartition_if_small
from candlemill.functions import optimization_barrier
from candlemill.functions.text import (
    first_token,
    parse_count,
    parse_epoch,
    parse_number,
)
from candlemill.operators.bars import normalize_epochs
from candlemill.schemas import (
    BAR_COLUMNS,
    BAR_FIELDS,
    DOUBLE,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    schema,
)
from candlemill.sources import loose
from candlemill.sources.files import Folder
from candlemill.sources.members import ZipSource, read_first_member

SIDECAR_SUFFIX = ".CHECKSUM"
CHECKSUM_MISMATCH = "checksum mismatch"

# Approximate chunk size, in characters, for decompressing a ZIP member and emitting its lines.
CHUNK_CHARS = 2**20

_MAX_BUFFERED_CHUNKS = 16
_ARCHIVE_PATH_PATTERN = (
    r"(?:\A|/)([^/]+)/1m/\1-1m-(\d{4}-\d\d-\d\d)\.zip(\.CHECKSUM)?\z"
)
_INTEGER_PATTERN = re.compile(r"\s*[+-]?[0-9]+\s*")
_CELL_PARSERS = {TIMESTAMP: parse_epoch, DOUBLE: parse_number, LONG: parse_count}
_CHUNK_SCHEMA = schema(failure=STRING, lines_before=INT, lines=ArrayType(STRING))


def bar_column_exprs(array_expr: str) -> list[str]:
    """Build SQL expressions that parse bar columns by position from a string array, leaving times as epochs."""
    return [
        f"{_CELL_PARSERS[data_type](f'get({array_expr}, {position})')} AS {name}"
        for position, (name, data_type) in enumerate(BAR_FIELDS.items())
    ]


def _parse_archive_paths(files: DataFrame) -> DataFrame:
    """Extract ``symbol`` and ``file_date`` from ``file_path``, keeping only archives and checksum files."""
    symbol_expr, date_expr = (
        f"regexp_extract(file_path, r'{_ARCHIVE_PATH_PATTERN}', {group})"
        for group in (1, 2)
    )
    parsed = files.selectExpr(
        "*", f"{symbol_expr} AS symbol", f"try_cast({date_expr} AS DATE) AS file_date"
    )
    return parsed.where("file_date IS NOT NULL")


def is_file_backed(files: DataFrame) -> bool:
    """Return whether the archive or checksum rows reference files that tasks can read on demand."""
    return "root" in files.columns


def get_content_columns(archives: DataFrame) -> list[str]:
    """Return the columns required to open an archive."""
    return ["root", "file_path"] if is_file_backed(archives) else ["content"]


def _with_body(sidecars: DataFrame) -> DataFrame:
    return sidecars.withColumn("body", loose.file_content().cast("string"))


def _to_archive_tables(archives: DataFrame) -> tuple[DataFrame, DataFrame]:
    metadata = archives.selectExpr(
        "substring_index(file_path, '/', -1) AS file_name",
        "symbol",
        "file_date",
        "landed_at",
        "root",
        "file_path",
    )
    listing = materialize(loose.repartition_by_key(metadata, "file_path"))
    sidecar_exprs = (
        f"{name} || '{SIDECAR_SUFFIX}' AS {name}" for name in ("file_name", "file_path")
    )
    return listing.withColumn("content", loose.file_content()), _with_body(
        listing.selectExpr("root", *sidecar_exprs)
    )


def _list_fetched_files(roots: DataFrame) -> DataFrame:
    """List ``file_path``, ``size`` and ``landed_at`` for each file in the symbol directories under ``root``."""
    symbol_dirs = roots.select("root", loose.list_subdirs("''").alias("folder"))
    files = loose.repartition_by_key(symbol_dirs, "folder").select(
        "root", "folder", loose.list_files("folder || '/1m'")
    )
    return files.selectExpr(
        "root",
        "folder || '/1m/' || name AS file_path",
        "size",
        "modified_at AS landed_at",
    )


def read_archive_tree(
    spark: SparkSession, location: str
) -> tuple[DataFrame, DataFrame]:
    """Read a download directory as archive and checksum tables. Executors list each symbol directory once.

    Archives are stored at ``<symbol>/1m/<symbol>-1m-<date>.zip`` next to their checksum files. A missing checksum file
    has a null ``body``. Other files are ignored, and a missing directory is treated as empty.
    """
    paths = _list_fetched_files(loose.create_root_df(spark, location))
    return _to_archive_tables(
        _parse_archive_paths(paths.where("endswith(file_path, '.zip')"))
    )


def _with_archive_paths(days: DataFrame, location: str) -> DataFrame:
    root = F.lit(Folder(days.sparkSession, location).arrow_uri)
    paths = days.selectExpr(
        "*",
        "concat(symbol, '/1m/', symbol, '-1m-', string(file_date), '.zip') AS file_path",
    )
    return loose.repartition_by_key(paths, "file_path").withColumn("root", root)


def with_fingerprint(days: DataFrame, location: str) -> DataFrame:
    """Add a ``stamp`` fingerprint for detecting changes to an archive or its checksum file without opening either."""
    fingerprint = F.concat_ws(
        "/",
        loose.file_fingerprint(),
        loose.file_fingerprint(f"file_path || '{SIDECAR_SUFFIX}'"),
    )
    return _with_archive_paths(days, location).select(
        *days.columns, fingerprint.alias("stamp")
    )


def read_archives_for_days(
    days: DataFrame, location: str
) -> tuple[DataFrame, DataFrame]:
    """Read archive and checksum tables for distinct symbol-days without listing files. Skip missing archives."""
    paths = _with_archive_paths(days, location)
    # Using explode queries the file system only once per file and drops rows for missing files.
    return _to_archive_tables(
        paths.withColumn(
            "landed_at", F.explode(F.array_compact(F.array(loose.modified_at())))
        )
    )


def discover_archives(spark: SparkSession, location: str) -> DataFrame:
    """Stream the ``symbol`` and ``file_date`` of each new archive or checksum file in a download directory.

    Every trigger runs a micro-batch that lists the directory on the executors. Paths are deduplicated in checkpointed
    state, so unlike with Spark's file source, they are never collected on the driver. Files are not opened, and are
    emitted as soon as they are non-empty. Each batch must be consumed in full, exactly once.
    """
    trigger_stream = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    files = _list_fetched_files(
        trigger_stream.select(F.lit(Folder(spark, location).arrow_uri).alias("root"))
    )
    return (
        _parse_archive_paths(files.where("size > 0").select("file_path"))
        .dropDuplicates(["file_path"])
        .drop("file_path")
    )


def with_published_checksum(
    archives: DataFrame, checksums: DataFrame | None
) -> DataFrame:
    """Add a ``published`` column with the digest from each archive's checksum file.

    The value is null if the file is missing or empty, and an empty string if it contains only whitespace.
    """
    if checksums is None:
        return archives.selectExpr("*", "string(NULL) AS published")
    sidecars = checksums.where(f"endswith(file_name, '{SIDECAR_SUFFIX}')").withColumn(
        "file_name",
        F.expr(f"left(file_name, length(file_name) - {len(SIDECAR_SUFFIX)})"),
    )
    if is_file_backed(sidecars):
        matched_sidecars = sidecars.drop("body").join(
            archives, "file_name", "left_semi"
        )
        sidecars = _with_body(loose.repartition_by_key(matched_sidecars, "file_path"))
    digests = sidecars.selectExpr(
        "file_name",
        f"if(body != '', nvl({first_token('body')}, ''), NULL) AS published",
    )
    return archives.join(digests, "file_name", "left")


def _checksum_status_expr(digest: str) -> str:
    return f"if(published IS NULL, 'unverified', if(lower(published) = {digest}, 'ok', 'mismatch'))"


def verify_checksums(archives: DataFrame, checksums: DataFrame) -> DataFrame:
    """Return each archive's published and actual SHA-256 and its status: 'ok', 'mismatch' or 'unverified'.

    Content is hashed in the task that reads it, so only file names and digests are joined.
    """
    actual = loose.file_sha256() if is_file_backed(archives) else F.sha2("content", 256)
    digests = archives.select("file_name", actual.alias("actual"))
    return with_published_checksum(digests, checksums).selectExpr(
        "file_name",
        "nullif(lower(published), '') AS expected",
        "actual",
        f"{_checksum_status_expr('actual')} AS status",
    )


def _truncate_line(line: str, limit: int) -> str:
    """Shorten a partial line: drop extra cells, collapse whitespace and replace cells too long to be numeric."""
    cells = line.split(",", len(BAR_COLUMNS))
    collapsed_cells = (
        re.sub(r"(\s)\s+", r"\1", cell) for cell in cells[: len(BAR_COLUMNS)]
    )
    return ",".join(
        cell if len(cell) <= limit else "?" for cell in collapsed_cells
    ) + "," * (len(cells) > len(BAR_COLUMNS))


def _inflated(content: ZipSource, chunk_chars: int) -> Iterator[list[str]]:
    """Yield the non-blank lines of the first ZIP member in chunks. Corruption may only be detected at the end."""
    partial_line = ""
    for chunk in codecs.iterdecode(
        read_first_member(content, chunk_chars), "utf-8-sig", "replace"
    ):
        *lines, partial_line = (partial_line + chunk).replace("\r\n", "\n").split("\n")
        partial_line = (
            _truncate_line(partial_line, chunk_chars)
            if len(partial_line) > chunk_chars
            else partial_line
        )
        if lines := list(filter(str.strip, lines)):
            yield lines
    if partial_line.strip():
        yield [partial_line]


def _read_data_lines(content: ZipSource, chunk_chars: int) -> Iterator[list[str]]:
    """Return chunks of CSV lines, skipping any header. Raise eagerly if the file is empty or has too few columns."""
    chunks = _inflated(content, chunk_chars)
    if (first_chunk := next(chunks, None)) is None:
        raise ValueError("the CSV file is empty")
    cells = first_chunk[0].split(",")
    if len(cells) < len(BAR_COLUMNS):
        raise ValueError(f"the CSV file has only {len(cells)} columns")
    return filter(
        None,
        chain(
            [first_chunk if _INTEGER_PATTERN.fullmatch(cells[0]) else first_chunk[1:]],
            chunks,
        ),
    )


def _is_system_error(error: Exception) -> bool:
    """Return whether this is a system or storage error. EINVAL is excluded because corrupt ZIP offsets cause it."""
    return isinstance(error, MemoryError) or getattr(error, "errno", None) not in (
        None,
        errno.EINVAL,
    )


def _read_chunks(
    content: ZipSource | None,
    failure: str | None,
    chunk_chars: int,
    may_fail_late: bool = False,
) -> Iterator[tuple]:
    """Yield ``_CHUNK_SCHEMA`` rows for an archive: either chunks of lines or a single failure row.

    A member up to about 100 times the typical daily size is buffered until it has been validated. A larger one is
    validated in a separate decompression pass. ``may_fail_late`` skips that pass, so a failure row may follow data rows.
    """
    if failure is None:
        try:
            chunks, line_offset = _read_data_lines(content or b"", chunk_chars), 0
            buffered_chunks = list(islice(chunks, _MAX_BUFFERED_CHUNKS))
            if not may_fail_late and sum(1 for _ in chunks):
                chunks = islice(
                    _read_data_lines(content, chunk_chars), _MAX_BUFFERED_CHUNKS, None
                )
            for lines in chain(buffered_chunks, chunks):
                yield None, line_offset, lines
                line_offset += len(lines)
        except Exception as error:
            if _is_system_error(error):
                raise
            # Corrupt archives raise many unrelated exception types, and one bad archive must not fail the task.
            failure = f"{type(error).__name__}: {error}"
    if failure is not None:
        yield failure, None, None


def _read_failure_chunks(
    content: ZipSource | None, failure: str | None, chunk_chars: int
) -> Iterator[tuple]:
    return (
        chunk
        for chunk in _read_chunks(content, failure, chunk_chars, may_fail_late=True)
        if chunk[0] is not None
    )


def _iter_inline_contents(
    batch: pa.RecordBatch,
) -> Iterator[tuple[ZipSource | None, bool | None]]:
    return (
        (content.as_py(), is_mismatch.as_py())
        for content, is_mismatch in zip(batch["content"], batch["_differs"])
    )


def _iter_open_files(batch: pa.RecordBatch) -> Iterator[tuple[ZipSource, bool]]:
    for root, file_path, expected in zip(
        *batch.select(["root", "file_path", "_expected"]).to_pydict().values()
    ):
        with loose.open_seekable(*loose.resolve_path(root, file_path)) as source:
            yield source, expected is not None and expected != loose.sha256(source)


def _unzip_archives(
    archives: DataFrame,
    chunk_reader: Callable[..., Iterator[tuple]],
    expected_digest: str = "string(NULL)",
) -> DataFrame:
    """Expand ``content`` into ``_CHUNK_SCHEMA`` rows. Archives that differ from ``expected_digest`` are not unzipped."""
    passthrough_schema = archives.drop("content").schema
    chunk_schema = to_arrow_schema(_CHUNK_SCHEMA)
    chunk_chars = CHUNK_CHARS
    if is_file_backed(archives):
        inputs, iter_contents = (
            archives.drop("content").selectExpr("*", f"{expected_digest} AS _expected"),
            _iter_open_files,
        )
    else:
        mismatch_expr = f"{expected_digest} != nvl(sha2(content, 256), '?') AS _differs"
        inputs, iter_contents = (
            archives.selectExpr("*", mismatch_expr),
            _iter_inline_contents,
        )

    def build_output_batch(
        batch: pa.RecordBatch, chunks: list[tuple]
    ) -> pa.RecordBatch:
        row_indices, *columns = zip(*chunks)
        passthrough = batch.select(passthrough_schema.names).take(list(row_indices))
        return pa.record_batch(
            [*passthrough.columns, *map(pa.array, columns, chunk_schema.types)],
            passthrough_schema.names + chunk_schema.names,
        )

    def unzip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, buffered_chars = [], 0
            for row_index, (content, is_mismatch) in enumerate(iter_contents(batch)):
                for chunk in chunk_reader(
                    content, CHECKSUM_MISMATCH if is_mismatch else None, chunk_chars
                ):
                    buffer.append((row_index, *chunk))
                    if (
                        buffered_chars := buffered_chars
                        + sum(map(len, chunk[-1] or ()))
                    ) >= chunk_chars:
                        yield build_output_batch(batch, buffer)
                        buffer, buffered_chars = [], 0
            if buffer:
                yield build_output_batch(batch, buffer)

    return inputs.mapInArrow(unzip, StructType([*passthrough_schema, *_CHUNK_SCHEMA]))


def find_unreadable_archives(archives: DataFrame) -> DataFrame:
    """Return the archives that contain no readable CSV file, with the failure reason. Checksums are ignored."""
    id_columns = ["file_name", "symbol", "file_date"]
    archives = archives.select(*id_columns, *get_content_columns(archives))
    failures = _unzip_archives(
        (
            archives
            if is_file_backed(archives)
            else repartition_if_small(archives, "file_name")
        ),
        _read_failure_chunks,
    )
    return failures.selectExpr(*id_columns, "failure AS reason")


def _parse_chunks(chunks: DataFrame) -> DataFrame:
    """Parse each line into a typed bar. Each failure produces one row with null bar columns."""
    passthrough_columns = chunks.drop("lines_before", "lines").columns
    bars = (
        chunks.selectExpr(
            *passthrough_columns,
            "lines_before",
            "posexplode_outer(lines) AS (position, line)",
        )
        .selectExpr(
            *passthrough_columns,
            "lines_before + position + 1 AS line_no",
            "split(line, ',') AS cells",
        )
        .selectExpr(
            *passthrough_columns,
            "line_no",
            optimization_barrier(*bar_column_exprs("cells")),
        )
    )
    return normalize_epochs(bars)


def decode_archives(archives: DataFrame) -> DataFrame:
    """Decode each CSV line into a typed bar with its ``line_no`` and all archive columns except ``content``.

    Unreadable archives produce no rows and malformed cells become null. Headers and time units are inferred from the
    data. An archive's bars stay in that archive's partition. Memory use is bounded for members of any size, but a
    single cell longer than ``CHUNK_CHARS`` may be treated as non-numeric without being parsed.
    """
    return _parse_chunks(
        _unzip_archives(archives, _read_chunks).where("failure IS NULL").drop("failure")
    )


def verify_and_decode(archives: DataFrame) -> DataFrame:
    """Verify archives against their ``published`` digest and decode them in a single pass.

    A valid archive produces its bars, with that digest as ``source_checksum``. An invalid one produces one ``failure``
    row, and a checksum mismatch skips decompression. Members are decompressed only once, so a very large one may emit
    bars before corruption is detected. Those bars must be discarded if the archive has a failure row.
    """
    chunks = _unzip_archives(
        archives, partial(_read_chunks, may_fail_late=True), "lower(published)"
    )
    return _parse_chunks(chunks).withColumnRenamed("published", "source_checksum")
