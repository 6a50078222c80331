"""Read a ZIP member in bounded-size chunks, regardless of its compression method.

``zipfile`` limits the decompressed size of a read only for stored and deflated members. With bzip2 or LZMA it
decompresses all the input it has read, and a few kilobytes can expand to gigabytes.
"""

from __future__ import annotations

import bz2
import copy
import io
import lzma
import zlib
from collections.abc import Iterator
from functools import partial
from typing import IO
from zipfile import ZIP_BZIP2, ZIP_LZMA, ZIP_STORED, BadZipFile, ZipFile, ZipInfo

# A ZIP archive as bytes or an open binary file.
ZipSource = bytes | IO[bytes]

_UNKNOWN_SIZE = b"\xff" * 8


def _build_lzma_decompressor(raw_stream: IO[bytes]) -> lzma.LZMADecompressor:
    """Parse the member's header (version, length, properties) and pass its properties on as an .lzma file header."""
    properties = raw_stream.read(int.from_bytes(raw_stream.read(4)[2:], "little"))
    decompressor = lzma.LZMADecompressor(lzma.FORMAT_ALONE)
    decompressor.decompress(properties + _UNKNOWN_SIZE)
    return decompressor


def _decompress_member(
    archive: ZipFile, entry: ZipInfo, chunk_size: int
) -> Iterator[bytes]:
    raw_entry = copy.copy(entry)
    raw_entry.compress_type, raw_entry.file_size, raw_entry.CRC = (
        ZIP_STORED,
        entry.compress_size,
        None,
    )
    remaining, checksum = entry.file_size, 0
    with archive.open(raw_entry) as raw_stream:
        decompressor = (
            bz2.BZ2Decompressor()
            if entry.compress_type == ZIP_BZIP2
            else _build_lzma_decompressor(raw_stream)
        )
        while remaining and not decompressor.eof:
            compressed = (
                raw_stream.read(chunk_size) if decompressor.needs_input else None
            )
            chunk = decompressor.decompress(
                compressed or b"", min(chunk_size, remaining)
            )
            if compressed == chunk == b"":
                break
            remaining, checksum = remaining - len(chunk), zlib.crc32(chunk, checksum)
            yield chunk
    if checksum != entry.CRC:
        raise BadZipFile(f"Bad CRC-32 for file {entry.filename!r}")


def read_first_member(content: ZipSource, chunk_size: int) -> Iterator[bytes]:
    """Yield the first member in chunks of at most ``chunk_size`` bytes. Corruption may only be detected at the end."""
    with ZipFile(
        io.BytesIO(content) if isinstance(content, bytes) else content
    ) as archive:
        entry = archive.infolist()[0]
        if entry.compress_type in (ZIP_BZIP2, ZIP_LZMA):
            yield from _decompress_member(archive, entry, chunk_size)
        else:
            with archive.open(entry) as member:
                yield from iter(partial(member.read, chunk_size), b"")
