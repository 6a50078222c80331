"""Tests for single-pass, bounded-memory archive decoding and for concurrent, aborted and streaming loads."""

from __future__ import annotations

import errno
import hashlib
import io
import os
import time
import tracemalloc
import zipfile
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from candlemill.operators.inventory import build_day_inventory
from candlemill.plans import ingest
from candlemill.schemas import ARCHIVE_CHECKSUMS, DAY_ARCHIVES, HISTORY, MINUTE_BARS
from candlemill.sources import archives
from candlemill.sources.files import Folder
from candlemill.sources.members import read_first_member
from candlemill.sources.store import Store
from candlemill.streaming import closes
from candlemill.streaming.archives import read_pending_archives, start_archive_ingest
from candlemill.streaming.runner import start_foreach_batch
from tests import brute_force
from tests.building import (
    DAY,
    MINUTE,
    TODAY,
    YESTERDAY,
    make_archive,
    at,
    make_bar,
    to_csv_text,
    make_df,
    make_checksum_file,
    make_zip,
)
from tests.comparing import assert_same_rows, column
from tests.test_storage import write_tree


def log_decompressions(monkeypatch, log_path: Path) -> None:
    """Patch the decoder so that tasks append an "x" to ``log_path`` for each ZIP member they decompress."""
    original_decompress = archives._inflated
    log_path.touch()

    def log_and_decompress(content, chunk_chars):
        with log_path.open("a") as log_file:
            log_file.write("x")
        return original_decompress(content, chunk_chars)

    monkeypatch.setattr(archives, "_inflated", log_and_decompress)


def make_compressed_zip(method: int, text: str) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method, compresslevel=1) as zip_file:
        zip_file.writestr("day.csv", text)
    return buffer.getvalue()


def make_large_archives() -> list[dict]:
    """A sound and a damaged archive of 300 bars. The damage is made up for the test, and shows only at the end."""
    content = make_zip(
        to_csv_text(
            [
                make_bar("A", at(YESTERDAY) + MINUTE * step, float(step))
                for step in range(300)
            ]
        )
    )
    return [
        make_archive("A", YESTERDAY, content),
        make_archive("B", YESTERDAY, content.replace(b",299.0,", b",298.0,")),
    ]


def to_file_tree(archive: dict) -> dict[str, bytes]:
    return {f"{archive['symbol']}/1m/{archive['file_name']}": archive["content"]}


def get_stored_bar_counts(store) -> dict:
    return {
        (symbol, day): bar_count
        for symbol, day, bar_count, *_ in ingest.compute_daily_totals(
            store.history.read()
        ).collect()
    }


def test_load_decompresses_required_archives_once_and_skips_checksum_mismatches(
    store_of, dataset_of, tmp_path, monkeypatch
):
    archive_rows = [make_archive("A", TODAY - DAY * age) for age in range(5)] + [
        make_archive("UNSTORED", YESTERDAY)
    ]
    data = dataset_of(
        day_archives=archive_rows,
        archive_checksums=[
            make_checksum_file(archive_rows[1]),
            make_checksum_file(archive_rows[2], "0"),
        ],
    )
    store = store_of(minute_bars=[make_bar("A", at(TODAY - DAY * 4))])
    log_decompressions(monkeypatch, tmp_path / "log")
    report = ingest.backfill_recent_history(
        store, data["day_archives"], data["archive_checksums"], TODAY
    )
    assert (report.downloaded, report.failed, (tmp_path / "log").read_text()) == (
        2,
        1,
        "xx",
    )


@pytest.mark.parametrize("chunk_chars", [23, 400])
def test_decoding_is_independent_of_chunk_size_and_drops_corrupt_members(
    spark, datasets, monkeypatch, chunk_chars
):
    text = to_csv_text(
        [
            make_bar("LONG", at(YESTERDAY) + MINUTE * step, float(step))
            for step in range(300)
        ]
    )
    # Simulate corruption that only the ZIP's CRC can detect by changing a digit in the last line.
    corrupt_content = make_zip(text).replace(b",299.0,", b",298.0,")
    archive_rows = brute_force.read(datasets["awkward"], "day_archives") + [
        make_archive("DAMAGED", YESTERDAY, corrupt_content)
    ]
    archive_rows.append(
        make_archive(
            "LONG",
            YESTERDAY,
            make_zip("﻿é," * 12 + "\r\n" + text.replace("\n", "\r\n \n").strip()),
        )
    )
    monkeypatch.setattr(archives, "CHUNK_CHARS", chunk_chars)
    bars_df = archives.decode_archives(make_df(spark, archive_rows, DAY_ARCHIVES))
    expected = [
        row
        for archive in archive_rows
        for row in brute_force.parse_archive_bars(archive) or []
    ]
    assert_same_rows(bars_df.select(MINUTE_BARS.names), expected)
    assert bars_df.filter("symbol = 'LONG' AND line_no = close + 1").count() == 300
    assert "DAMAGED" not in {row["symbol"] for row in expected}


@pytest.mark.parametrize("line_end", ["\n", ""], ids=["many lines", "one endless line"])
def test_large_member_is_decoded_in_bounded_memory(line_end):
    buffer = io.BytesIO()
    line = ",".join("1" * 12) + "0" * 1_000 + line_end
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zip_file:
        zip_file.writestr("day.csv", line * 100_000)
    tracemalloc.start()
    line_count = sum(
        len(chunk)
        for _, _, chunk in archives._read_chunks(buffer.getvalue(), None, 2**16)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert line_count == (100_000 if line_end else 1) and peak_bytes < 5 * 2**20


@pytest.mark.parametrize(
    "method", [zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA], ids=["bzip2", "lzma"]
)
def test_bzip2_and_lzma_members_are_decoded_in_bounded_memory(method):
    content = make_compressed_zip(
        method, (",".join("1" * 12) + "0" * 1_000 + "\n") * 60_000
    )
    tracemalloc.start()
    line_count = sum(
        len(chunk) for _, _, chunk in archives._read_chunks(content, None, 2**16)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # The limit allows for LZMA's 8 MB dictionary.
    assert line_count == 60_000 and peak_bytes < 13 * 2**20


@pytest.mark.parametrize(
    "method",
    [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA],
)
@pytest.mark.parametrize("piece_bytes", [7, 4_096])
def test_single_byte_corruption_yields_intact_member_or_failure(method, piece_bytes):
    text = to_csv_text(
        [make_bar("A", at(YESTERDAY) + MINUTE * step, float(step)) for step in range(5)]
    )
    content = make_compressed_zip(method, text)
    byte_chunks = list(read_first_member(content, piece_bytes))
    assert (
        b"".join(byte_chunks).decode() == text
        and max(map(len, byte_chunks)) <= piece_bytes
    )
    outcomes = set()
    for offset in range(len(content)):
        # Flip one bit to simulate corruption.
        corrupt_content = (
            content[:offset] + bytes([content[offset] ^ 4]) + content[offset + 1 :]
        )
        chunks = list(archives._read_chunks(corrupt_content, None, piece_bytes + 200))
        outcomes.add(
            None
            if chunks[0][0]
            else tuple(line for *_, lines in chunks for line in lines)
        )
    assert outcomes == {None, tuple(text.splitlines())}


@pytest.mark.parametrize("symbols", ["AB", "B"], ids=["beside a sound one", "alone"])
def test_large_member_is_decompressed_once_and_discarded_on_trailing_corruption(
    spark, store, tmp_path, monkeypatch, symbols
):
    archives_df = make_df(
        spark,
        [archive for archive in make_large_archives() if archive["symbol"] in symbols],
        DAY_ARCHIVES,
    )
    monkeypatch.setattr(archives, "CHUNK_CHARS", 400)
    log_decompressions(monkeypatch, tmp_path / "log")
    statuses = column(
        ingest.ingest_all(store, archives_df, None, TODAY).orderBy("symbol"), "status"
    )
    assert statuses == ["loaded", "unreadable"][-len(symbols) :]
    assert get_stored_bar_counts(store) == {
        (symbol, YESTERDAY): 300 for symbol in symbols[:-1]
    }
    assert column(store.archive_log.read().filter("symbol = 'B'"), "bars") == [0]
    assert_same_rows(
        store.history.inventory(), build_day_inventory(store.history.read())
    )
    assert (tmp_path / "log").read_text() == "x" * len(symbols)


def test_archive_closes_stream_decompresses_once_and_uses_only_valid_archives(
    store_of, dataset_of, tmp_path, monkeypatch
):
    archive_rows = [
        *make_large_archives(),
        make_archive("C", YESTERDAY),
        make_archive("D", TODAY, landed_at=at(TODAY, "12:00")),
    ]
    data = dataset_of(
        day_archives=archive_rows,
        archive_checksums=[make_checksum_file(archive_rows[2], "0")],
    )
    store = store_of()
    monkeypatch.setattr(archives, "CHUNK_CHARS", 400)
    log_decompressions(monkeypatch, tmp_path / "log")
    query = closes.start_archive_closes(
        store, data.stream("day_archives"), lambda: data["archive_checksums"]
    )
    query.awaitTermination()
    statuses = column(closes.landing_log(store).read().orderBy("symbol"), "status")
    assert (
        statuses == ["downloaded", "failed", "failed", "refused"]
        and (tmp_path / "log").read_text() == "xx"
    )
    assert store.daily.read().select("symbol", "close", "provisional").collect() == [
        ("A", 299.0, False)
    ]


def test_load_drops_concurrently_committed_days_and_reports_them_as_skipped(
    spark, store_of, dataset_of, monkeypatch
):
    store = store_of(
        minute_bars=[make_bar(symbol, at(TODAY - DAY * 30)) for symbol in "AB"]
    )
    archives_df = dataset_of(
        day_archives=[make_archive(symbol, YESTERDAY) for symbol in "AB"]
    )["day_archives"]
    original_commit = store.history.commit
    concurrent_store = Store(spark, store.root)

    def commit_after_concurrent_load(*args):
        assert (
            ingest.backfill_recent_history(
                concurrent_store, archives_df.filter("symbol = 'A'"), None, TODAY, 2
            ).downloaded
            == 1
        )
        return original_commit(*args)

    monkeypatch.setattr(store.history, "commit", commit_after_concurrent_load)
    report = ingest.backfill_recent_history(store, archives_df, None, TODAY, 2)
    assert (report.downloaded, report.skipped, report.failed) == (1, 2, 0)
    assert column(
        report.by_symbol(store.history.read()).orderBy("symbol"), "bars_added"
    ) == [0, 2]
    assert [get_stored_bar_counts(store)[symbol, YESTERDAY] for symbol in "AB"] == [
        2,
        2,
    ]
    assert_same_rows(
        store.history.inventory(), build_day_inventory(store.history.read())
    )


def test_load_rechecks_stored_days_after_commit_conflict(spark, store, monkeypatch):
    bars_df = make_df(
        spark, [make_bar(symbol, at(YESTERDAY)) for symbol in "AB"], HISTORY
    )
    concurrent_history = Store(spark, store.root).history
    original_move = Folder.move_exclusively

    def move_after_concurrent_append(*args):
        monkeypatch.setattr(Folder, "move_exclusively", original_move)
        concurrent_history.append(bars_df.filter("symbol = 'A'"), TODAY)
        original_move(*args)

    monkeypatch.setattr(Folder, "move_exclusively", move_after_concurrent_append)
    store.history.append(bars_df, TODAY)
    assert (
        get_stored_bar_counts(store) == {("A", YESTERDAY): 1, ("B", YESTERDAY): 1}
        and store.history.loads() == 2
    )


def test_uncommitted_load_is_invisible_and_does_not_block_writers(spark, store):
    bars_df = make_df(spark, [make_bar("A", at(YESTERDAY))], HISTORY)
    store.history.stage(bars_df, TODAY)
    reopened_store = Store(spark, store.root)
    assert get_stored_bar_counts(reopened_store) == {}
    reopened_store.history.append(bars_df, TODAY)
    assert (
        get_stored_bar_counts(reopened_store) == {("A", YESTERDAY): 1}
        and len(reopened_store.unused_paths()) == 1
    )


def test_backfill_from_directory_does_not_open_files_for_stored_days(
    store_of, tmp_path
):
    store = store_of(minute_bars=[make_bar("A", at(YESTERDAY - DAY))])
    source_dir = write_tree(
        tmp_path,
        to_file_tree(make_archive("A", YESTERDAY))
        | to_file_tree(make_archive("A", YESTERDAY - DAY)),
    )
    # Put a directory at the checksum path so that any attempt to read it fails.
    (tmp_path / "A" / "1m" / f"A-1m-{YESTERDAY - DAY}.zip.CHECKSUM").mkdir()
    report = ingest.backfill_recent_history(
        store, *archives.read_archive_tree(store.spark, source_dir), TODAY
    )
    assert report.downloaded == 1


def test_stream_loads_each_archive_once_and_retries_failures(
    spark, store, tmp_path, monkeypatch
):
    days = [TODAY - DAY * age for age in range(5)]
    source_dir = tmp_path / "fetched"
    log_decompressions(monkeypatch, tmp_path / "log")

    def ingest_and_get_pending(today, files: dict[str, bytes]) -> dict:
        start_archive_ingest(
            Store(spark, store.root), write_tree(source_dir, files), lambda: today
        ).awaitTermination()
        return {
            day: status for _, day, status in read_pending_archives(store).collect()
        }

    assert ingest_and_get_pending(TODAY, {}) == {}
    files = (
        to_file_tree(make_archive("A", days[0]))
        | to_file_tree(make_archive("A", days[1]))
        | to_file_tree(make_archive("A", days[2], b"cut"))
    )
    files[f"A/1m/A-1m-{days[3]}.zip.CHECKSUM"] = b"0"
    assert ingest_and_get_pending(TODAY, files) == {
        days[0]: "refused",
        days[2]: "unreadable",
    }
    assert ingest_and_get_pending(TODAY, to_file_tree(make_archive("A", days[2]))) == {
        days[0]: "refused"
    }
    assert ingest_and_get_pending(
        TODAY + DAY, to_file_tree(make_archive("A", days[3]))
    ) == {days[3]: "mismatch"}
    assert (
        get_stored_bar_counts(store) == {("A", day): 2 for day in days[:3]}
        and (tmp_path / "log").read_text() == "xxxx"
    )


def test_stream_loads_backfilled_files_with_old_mtimes(spark, store, tmp_path):
    for age in (1, 400):
        files = to_file_tree(make_archive("A", TODAY - DAY * age))
        source_dir = write_tree(tmp_path / "fetched", files)
        os.utime(Path(source_dir, *files), (at(TODAY - DAY * age).timestamp(),) * 2)
        start_archive_ingest(
            Store(spark, store.root), source_dir, lambda: TODAY
        ).awaitTermination()
    assert get_stored_bar_counts(store) == {
        ("A", YESTERDAY): 2,
        ("A", TODAY - DAY * 400): 2,
    }


def test_discovery_reports_each_file_once_and_task_count_does_not_grow_with_file_count(
    spark, tmp_path
):
    tracker = spark.sparkContext.statusTracker()

    def count_discovery_tasks(ages: range) -> int:
        expected = [(symbol, TODAY - DAY * age) for symbol in "AB" for age in ages]
        discovered = []
        source_dir = write_tree(
            tmp_path / "fetched",
            {f"{symbol}/1m/{symbol}-1m-{day}.zip": b"x" for symbol, day in expected},
        )
        stream_df = archives.discover_archives(spark, source_dir)
        query = start_foreach_batch(
            stream_df,
            lambda batch_df, _: discovered.extend(batch_df.collect()),
            str(tmp_path / "state"),
            None,
        )
        query.awaitTermination()
        assert sorted(discovered) == sorted(expected)
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
        return sum(
            tracker.getStageInfo(stage_id).numTasks
            for job in jobs
            for stage_id in job.stageIds
        )

    small_batch_tasks = count_discovery_tasks(range(20))
    large_batch_tasks = count_discovery_tasks(range(20, 300))
    assert 0 < large_batch_tasks <= small_batch_tasks


def test_restarted_stream_loads_files_discovered_before_failure(
    store, tmp_path, monkeypatch
):
    def raise_os_error(*args):
        raise OSError("made up for the test")

    for day in (YESTERDAY, YESTERDAY - DAY):
        source_dir = write_tree(
            tmp_path / "fetched", to_file_tree(make_archive("A", day))
        )
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made up"
        ):
            patch.setattr(store.history, "stage", raise_os_error)
            start_archive_ingest(store, source_dir, lambda: TODAY).awaitTermination()
        start_archive_ingest(store, source_dir, lambda: TODAY).awaitTermination()
        assert get_stored_bar_counts(store)["A", day] == 2


def test_stream_ignores_empty_archive_until_it_has_content(store, tmp_path):
    [(relative_path, content)] = to_file_tree(make_archive("A", YESTERDAY)).items()
    for file_bytes, expected in ((b"", {}), (content, {("A", YESTERDAY): 2})):
        start_archive_ingest(
            store,
            write_tree(tmp_path / "fetched", {relative_path: file_bytes}),
            lambda: TODAY,
        ).awaitTermination()
        assert (
            get_stored_bar_counts(store) == expected
            and read_pending_archives(store).isEmpty()
        )


def test_idle_stream_retries_only_changed_or_newly_eligible_archives(
    store, tmp_path, monkeypatch
):
    days = [TODAY - DAY * age for age in range(4)]
    clock = [TODAY]
    files = to_file_tree(make_archive("A", days[0])) | to_file_tree(
        make_archive("A", days[1])
    )
    files |= to_file_tree(make_archive("A", days[2], b"cut")) | to_file_tree(
        make_archive("A", days[3], b"stays cut")
    )
    checksum_path = f"A/1m/A-1m-{days[1]}.zip.CHECKSUM"
    source_dir = write_tree(tmp_path / "fetched", files | {checksum_path: b"0"})
    log_decompressions(monkeypatch, tmp_path / "log")
    query = start_archive_ingest(
        store, source_dir, lambda: clock[-1], interval="100 milliseconds"
    )

    def get_pending_after_two_triggers() -> dict:
        target_progress_count = len(query.recentProgress) + 2
        while len(query.recentProgress) < target_progress_count and query.isActive:
            time.sleep(0.1)
        assert query.exception() is None
        return {
            day: status for _, day, status in read_pending_archives(store).collect()
        }

    try:
        assert get_pending_after_two_triggers() == dict(
            zip(days, ["refused", "mismatch", "unreadable", "unreadable"])
        )
        assert (tmp_path / "log").read_text() == "xx"
        repaired_files = to_file_tree(make_archive("A", days[2])) | {
            checksum_path: make_checksum_file(make_archive("A", days[1]))[
                "body"
            ].encode()
        }
        staging_dir = write_tree(tmp_path / "drafts", repaired_files)
        for relative_path in repaired_files:
            Path(staging_dir, relative_path).replace(Path(source_dir, relative_path))
        clock.append(TODAY + DAY)
        assert get_pending_after_two_triggers() == {days[3]: "unreadable"}
    finally:
        query.stop()
    assert (
        get_stored_bar_counts(store) == {("A", day): 2 for day in days[:3]}
        and (tmp_path / "log").read_text() == "xxxxx"
    )


@pytest.mark.parametrize(
    "held_bytes", [0, 2**20], ids=["read in place", "fetched whole"]
)
def test_file_and_table_sources_yield_same_bars_and_validation_results(
    spark, datasets, tmp_path, monkeypatch, held_bytes
):
    archive_rows = [
        archive
        for archive in brute_force.read(datasets["awkward"], "day_archives")
        if archive["symbol"].isalnum()
    ]
    archive_rows += [
        make_archive(
            "PACKED",
            YESTERDAY,
            make_compressed_zip(
                zipfile.ZIP_LZMA, to_csv_text([make_bar("PACKED", at(YESTERDAY))])
            ),
        )
    ]
    archive_rows += [
        make_archive(f"LONG{archive['symbol']}", YESTERDAY, archive["content"])
        for archive in make_large_archives()
    ]
    source_dir = write_tree(
        tmp_path,
        {
            path: content
            for archive in archive_rows
            for path, content in to_file_tree(archive).items()
        },
    )
    body_templates = ["{digest}", "{upper}  {name}", "", "0", " "]
    checksum_rows = [
        make_checksum_file(archive, body_templates[index % 5])
        for index, archive in enumerate(reversed(archive_rows))
    ]
    checksums_df = make_df(spark, checksum_rows, ARCHIVE_CHECKSUMS)
    monkeypatch.setattr(archives.loose, "HELD_BYTES", held_bytes)

    def decode_with_checksums(df):
        decoded_df = archives.verify_and_decode(
            archives.with_published_checksum(df, checksums_df)
        )
        mismatch_expr = f"failure = '{archives.CHECKSUM_MISMATCH}' AS is_mismatch"
        return decoded_df.selectExpr(
            *MINUTE_BARS.names, "source_checksum", mismatch_expr
        )

    for transform in (
        decode_with_checksums,
        lambda df: archives.verify_checksums(df, checksums_df),
        lambda df: archives.find_unreadable_archives(df).drop("reason"),
    ):
        expected_df = transform(make_df(spark, archive_rows, DAY_ARCHIVES))
        assert_same_rows(
            transform(archives.read_archive_tree(spark, source_dir)[0]), expected_df
        )


def test_large_archive_file_is_hashed_and_decoded_in_bounded_memory(tmp_path):
    content = make_compressed_zip(
        zipfile.ZIP_STORED, (",".join("1" * 12) + "0" * 1_000 + "\n") * 60_000
    )
    (tmp_path / "day.zip").write_bytes(content)
    file_row = {
        "root": tmp_path.as_uri(),
        "file_path": "day.zip",
        "_expected": hashlib.sha256(content).hexdigest(),
    }
    open_files = archives._iter_open_files(pa.RecordBatch.from_pylist([file_row]))
    tracemalloc.start()
    source, is_mismatch = next(open_files)
    line_count = sum(
        len(chunk) for _, _, chunk in archives._read_chunks(source, None, 2**16)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (is_mismatch, line_count) == (False, 60_000) and peak_bytes < len(
        content
    ) / 10


def test_storage_error_propagates_instead_of_marking_archive_unreadable():
    class FailingStream(io.BytesIO):
        def read(self, size=-1):
            if not self.tell():
                raise OSError(errno.EIO, "made up for the test")
            return super().read(size)

    with pytest.raises(OSError, match="made up"):
        list(
            archives._read_chunks(
                FailingStream(make_archive("A", YESTERDAY)["content"]), None, 400
            )
        )
