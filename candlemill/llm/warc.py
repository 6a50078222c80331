"""Write web pages as WARC 1.1 archives with an index, and read records back through that index.

Each record is a separate gzip member, and the index stores its file, offset, length, URL and payload digest.
Reads are driven by the index: the selected rows are sorted, nearby byte ranges are coalesced, and only those
ranges are fetched. Tasks access the archives through Arrow's file systems (shared mounts, HDFS, S3 or GCS).
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from candlemill.execution import prepare_lookup, materialize
from candlemill.llm.frames import utf8_bytes, deduplicate_by_id
from candlemill.llm.texts import iter_batch_slices
from candlemill.sources.files import Folder

MAX_ARCHIVE_BYTES = 2**30
# Reading through a gap this small is cheaper than issuing a second request.
MAX_GAP_BYTES = 64 * 2**10
MAX_READ_BYTES = 4 * 2**20
_BYTES_PER_READER = 32 * 2**20
_BATCH_BYTES = 16 * 2**20

_METADATA_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
    "payload_digest": pa.string(),
}
INDEX_SCHEMA = pa.schema(
    {
        **_METADATA_FIELDS,
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema({**_METADATA_FIELDS, "payload": pa.binary()})

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"


def _compute_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _format_record_id(page_id: int) -> str:
    return f"urn:page:{page_id}"


def _parse_page_id(record_id: str | None) -> int | None:
    return None if record_id is None else int(record_id.strip("<>").rpartition(":")[2])


def _format_record(page: dict, date: str) -> tuple[dict, bytes]:
    """Return a page's index metadata and its gzip-compressed WARC record."""
    payload = page["payload"]
    is_revisit = page["refers_to"] is not None
    metadata = {
        "page_id": page["page_id"],
        "url": (
            quote(page["url"], safe=string.punctuation)
            if page["url"]
            else _format_record_id(page["page_id"])
        ),
        "record_type": "revisit" if is_revisit else "response",
        "refers_to": page["refers_to"],
        "payload_digest": _compute_digest(payload),
    }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_header.encode() + _BLANK_LINE + (b"" if is_revisit else payload)
    fields = {
        "WARC-Type": metadata["record_type"],
        "WARC-Record-ID": f"<{_format_record_id(page['page_id'])}>",
        "WARC-Date": date,
        "WARC-Target-URI": metadata["url"],
        "WARC-Payload-Digest": f"sha1:{metadata['payload_digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{_format_record_id(page['refers_to'])}>",
        }
    warc_header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return metadata, gzip.compress(
        warc_header.encode() + _BLANK_LINE + block + _BLANK_LINE, 6, mtime=0
    )


def _parse_record(gzip_member: bytes) -> dict:
    warc_header, _, body = gzip.decompress(gzip_member).partition(_BLANK_LINE)
    fields = dict(
        line.split(": ", 1) for line in warc_header.decode().split("\r\n")[1:]
    )
    is_response = fields["WARC-Type"] == "response"
    payload = (
        body[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2]
        if is_response
        else None
    )
    return {
        "page_id": _parse_page_id(fields["WARC-Record-ID"]),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": _parse_page_id(fields.get("WARC-Refers-To")),
        "payload_digest": (
            _compute_digest(payload)
            if is_response
            else fields["WARC-Payload-Digest"].removeprefix("sha1:")
        ),
        "payload": payload,
    }


def _archives_uri(spark: SparkSession, folder: str) -> str:
    return Folder(spark, f"{folder}/archives").arrow_uri


def _write_partition(
    batches: Iterator[pa.RecordBatch], uri: str, date: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Write a partition's pages to archives and yield their index rows.

    Each archive is written to a hidden temporary file, then renamed to its content hash, so task retries are safe.
    """
    fs, folder = FileSystem.from_uri(uri)
    pages = (
        page
        for batch in batches
        for chunk in iter_batch_slices(batch["payload"])
        for page in batch[chunk].to_pylist()
    )
    page = next(pages, None)
    while page is not None:
        fs.create_dir(folder)
        temp_path, content_hash, entries, offset = (
            f"{folder}/.{uuid.uuid4().hex}",
            hashlib.sha1(),
            [],
            0,
        )
        with fs.open_output_stream(temp_path, buffer_size=2**20) as stream:
            while page is not None and offset < limit:
                metadata, gzip_member = _format_record(page, date)
                stream.write(gzip_member)
                content_hash.update(gzip_member)
                entries.append(
                    {**metadata, "offset": offset, "length": len(gzip_member)}
                )
                page, offset = next(pages, None), offset + len(gzip_member)
        filename = f"{content_hash.hexdigest()}.warc.gz"
        fs.move(temp_path, f"{folder}/{filename}")
        for start in range(0, len(entries), 10_000):
            yield pa.RecordBatch.from_pylist(
                [{**row, "file": filename} for row in entries[start : start + 10_000]],
                INDEX_SCHEMA,
            )


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    limit: int = MAX_ARCHIVE_BYTES,
) -> DataFrame:
    """Write a record for each page (``page_id``, ``url``, ``html``) into a new folder, and return the index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest ID is written
    as a response and the others as revisits of it. An archive rolls over once it reaches ``limit`` bytes; records
    are never split.

    Null HTML becomes an empty payload, and a missing URL defaults to the record ID. Whitespace, control and
    non-ASCII characters in URLs are percent-encoded. Records need unique IDs, so rows with a null ID are dropped,
    and for duplicate IDs the row whose HTML sorts last is kept. Other columns are ignored. Empty input produces an
    empty index. Only archives referenced by the index are part of the output.
    """
    pages = deduplicate_by_id(
        pages.select(F.col("page_id").cast("long"), "url", "html"), "page_id", "html"
    )
    pages = pages.select(
        "page_id", utf8_bytes("url").alias("url"), utf8_bytes("html").alias("payload")
    )
    digests = materialize(
        pages.where(F.length("payload") >= min_revisit_bytes).selectExpr(
            "page_id", "unhex(sha2(payload, 256)) AS digest"
        )
    )
    digest_groups = digests.groupBy("digest").agg(
        F.max("page_id").alias("refers_to"), F.count("*").alias("pages")
    )
    revisits = digests.join(
        prepare_lookup(digest_groups.where("pages > 1")), "digest"
    ).where("page_id != refers_to")
    pages_with_refs = pages.join(
        prepare_lookup(revisits.select("page_id", "refers_to")), "page_id", "left"
    )

    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write = partial(
        _write_partition,
        uri=_archives_uri(pages.sparkSession, folder),
        date=warc_date,
        limit=limit,
    )
    pages_with_refs.mapInArrow(write, from_arrow_schema(INDEX_SCHEMA)).write.parquet(
        f"{folder}/index", compression="zstd"
    )
    return read_index(pages.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of the archives in a folder. Filter the result to select records."""
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(f"{folder}/index")


def coalesce_ranges(
    entries: Iterable[dict], gap: int = MAX_GAP_BYTES, limit: int = MAX_READ_BYTES
) -> Iterator[list[dict]]:
    """Group index rows, sorted by file and offset, into range reads of at most ``limit`` bytes.

    A record larger than ``limit`` is read on its own.
    """
    group: list[dict] = []
    for entry in entries:
        if group and (
            entry["file"] != group[0]["file"]
            or entry["offset"] - group[-1]["offset"] - group[-1]["length"] > gap
            or entry["offset"] + entry["length"] - group[0]["offset"] > limit
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _read_partition(
    batches: Iterator[pa.RecordBatch], uri: str, gap: int
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)
    records, buffered_bytes = [], 0
    for group in coalesce_ranges(
        (entry for batch in batches for entry in batch.to_pylist()), gap
    ):
        start = group[0]["offset"]
        with fs.open_input_file(f"{folder}/{group[0]['file']}") as archive:
            buffer = archive.read_at(
                group[-1]["offset"] + group[-1]["length"] - start, start
            )
        for entry in group:
            record = _parse_record(
                buffer[
                    entry["offset"] - start : entry["offset"] - start + entry["length"]
                ]
            )
            if record["payload_digest"] != entry["payload_digest"]:
                raise ValueError(
                    f"The record at byte {entry['offset']} of {entry['file']} does not match its digest."
                )
            records.append(record)
            buffered_bytes += entry["length"] + len(record["payload"] or b"")
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
                records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)


def read_records(
    index_rows: DataFrame, folder: str, gap: int = MAX_GAP_BYTES
) -> DataFrame:
    """Read and parse the WARC record for each of the given index rows. A revisit's ``payload`` is null.

    A payload digest mismatch fails the job. Records are balanced across tasks regardless of archive size.
    """
    spark = index_rows.sparkSession
    entries = index_rows.select("file", "offset", "length", "payload_digest")
    total_bytes = entries.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        math.ceil(total_bytes / _BYTES_PER_READER),
        spark.sparkContext.defaultParallelism,
    )
    sorted_entries = entries.repartitionByRange(
        num_partitions, "file", "offset"
    ).sortWithinPartitions("file", "offset")
    read = partial(_read_partition, uri=_archives_uri(spark, folder), gap=gap)
    return sorted_entries.mapInArrow(read, from_arrow_schema(RECORD_SCHEMA))


def read_pages(index_rows: DataFrame, folder: str) -> DataFrame:
    """Read ``page_id``, ``url`` and ``html`` for the given index rows, resolving revisits to the original payload."""
    requested = index_rows.selectExpr(
        "page_id", "url", "coalesce(refers_to, page_id) AS holder"
    )
    response_ids = requested.selectExpr("holder AS page_id").distinct()
    responses = read_records(
        read_index(index_rows.sparkSession, folder).join(
            response_ids, "page_id", "left_semi"
        ),
        folder,
    )
    return requested.join(
        responses.selectExpr("page_id AS holder", "string(payload) AS html"), "holder"
    ).drop("holder")
