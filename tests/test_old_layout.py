"""Tests for stores that use the legacy directory layout."""

from __future__ import annotations

import io
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from candlemill.plans.migrate import import_history, repair_timestamps
from candlemill.schemas import BAR_COLUMNS, HISTORY, STORE_FILES
from candlemill.sources import loose
from tests import brute_force
from tests.building import DAY, TODAY, YESTERDAY, at, to_epoch_millis, make_store_file
from tests.comparing import assert_same_rows, column
from tests.test_storage import write_tree

NOON = to_epoch_millis(at(YESTERDAY, "12:00"))
FILES = [
    *(
        make_store_file(
            f"historical/{symbol}/1m/{TODAY - DAY * age}.parquet",
            [NOON - 60_000 * age, NOON, NOON],
        )
        for symbol in "AB"
        for age in range(4)
    ),
    *(
        make_store_file(
            f"live/{symbol}/intraday.parquet", [NOON, NOON + 60_000, NOON + 60_000]
        )
        for symbol in "AB"
    ),
    make_store_file("live/A/current_bar.parquet", [NOON + 120_000]),
    make_store_file("live/B/current_bar.parquet", [NOON + 60_000]),
]


def write_legacy_store(root: Path, files: list[dict]) -> str:
    return write_tree(root, {file["file_path"]: file["content"] for file in files})


def test_repair_timestamps_reports_zero_byte_file_as_error(spark, tmp_path):
    empty_file = {"file_path": f"historical/C/1m/{YESTERDAY}.parquet", "content": b""}
    report = repair_timestamps(
        spark,
        write_legacy_store(tmp_path / "old", [*FILES, empty_file]),
        str(tmp_path / "repaired"),
    )
    assert (report.fixed, report.ok, report.errors) == (0, 8, 1)
    assert_same_rows(report.files, [*FILES, empty_file])
