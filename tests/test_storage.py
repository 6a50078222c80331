"""Tables stay consistent after failed writes, and directories of raw files can be read as tables."""

from __future__ import annotations

import json
import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.errors import ParseException, PySparkException

from candlemill import schemas
from candlemill.plans import ingest, research
from candlemill.session import get_shared_dir
from candlemill.sources import archives, feed, files, tables
from candlemill.sources.files import Folder
from candlemill.sources.sql import run_sql
from candlemill.sources.store import DailyTable, Store
from tests import brute_force
from tests.awkward import make_edge_case_payloads
from tests.building import (
    DAY,
    TODAY,
    YESTERDAY,
    make_archive,
    at,
    make_bar,
    make_daily_row,
    make_df,
    make_message,
    make_checksum_file,
)
from tests.comparing import assert_same_rows, column


def write_tree(root: Path, tree: dict[str, bytes]) -> str:
    for name, content in tree.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


def make_daily_df(spark, *rows):
    return make_df(spark, list(rows), schemas.DAILY_CLOSES)


def test_failed_write_leaves_existing_table_intact(spark, store):
    original_df = make_daily_df(
        spark,
        make_daily_row("A", TODAY, False),
        make_daily_row("B", TODAY - DAY * 40, False),
    )
    store.daily.replace(original_df)
    failing_df = store.daily.read().selectExpr(
        "* EXCEPT (close)", "if(symbol = 'B', raise_error('stop'), 2D) AS close"
    )
    with pytest.raises(PySparkException):
        store.daily.replace(failing_df)
    assert_same_rows(store.daily.read(), original_df)


def test_upsert_rewrites_only_affected_months_and_preserves_reader_snapshots(
    spark, store
):
    store.daily.replace(
        make_daily_df(
            spark,
            make_daily_row("A", TODAY, True),
            make_daily_row("A", TODAY - DAY * 40, False),
        )
    )
    snapshot_df = store.daily.read()
    store.daily.upsert(
        make_daily_df(spark, make_daily_row("A", TODAY, False, 2.0)), ["date", "symbol"]
    )
    assert (
        len(set(snapshot_df.inputFiles()) & set(store.daily.read().inputFiles())) == 1
    )
    assert (
        sorted(column(snapshot_df, "close")),
        sorted(column(store.daily.read(), "close")),
    ) == ([1, 1], [1, 2])


def test_writer_deletes_only_its_own_superseded_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "RETENTION_SECONDS", 0)
    DailyTable(spark, str(tmp_path)).replace(
        make_daily_df(spark, make_daily_row("A", TODAY, True))
    )
    other_writer_paths = set(tmp_path.rglob("*"))
    table = DailyTable(spark, str(tmp_path))
    for day, close in ((TODAY - DAY * 40, 2.0), (TODAY, 3.0), (TODAY, 4.0)):
        table.upsert(
            make_daily_df(spark, make_daily_row("A", day, False, close)),
            ["date", "symbol"],
        )
    assert sorted(column(table.read(), "close")) == [2, 4]
    assert all(path.exists() for path in other_writer_paths)
    assert (
        len(list(tmp_path.glob("data/*"))),
        len(list(tmp_path.glob("versions/0*"))),
    ) == (3, 2)


def test_concurrent_upserts_do_not_lose_updates(spark, tmp_path):
    def upsert_symbol(symbol: str) -> None:
        updates_df = make_daily_df(spark, make_daily_row(symbol, TODAY, False))
        DailyTable(spark, str(tmp_path)).upsert(updates_df, ["date", "symbol"])

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(upsert_symbol, "ABCD"))
    table = DailyTable(spark, str(tmp_path))
    assert sorted(column(table.read(), "symbol")) == list("ABCD")
    assert (
        sum("/data/" in path for path in table.unused_paths())
        == len(list(tmp_path.glob("data/*"))) - 1
        >= 3
    )
    assert sum("/versions/" in path for path in table.unused_paths()) == 3


def test_exactly_one_concurrent_file_creation_succeeds(spark, tmp_path):
    with ThreadPoolExecutor(8) as pool:
        for name in "abcdefgh":
            assert (
                len(
                    set(
                        pool.map(
                            lambda text: Folder(spark, str(tmp_path)).claim(name, text),
                            "12345678",
                        )
                    )
                )
                == 1
            )


def test_append_log_compacts_small_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables.AppendLog, "MERGE_EVERY", 3)
    writer, reader = (
        tables.AppendLog(spark, str(tmp_path), spark.range(0).schema, f"DATE '{TODAY}'")
        for _ in "wr"
    )
    for row_id in range(19):
        writer.append(spark.range(row_id, row_id + 1))
    reader.append(spark.range(19, 20))
    assert (
        sorted(column(reader.entries(), "id")) == list(range(20))
        and len(reader.entries().inputFiles()) == 4
    )
    monkeypatch.setattr(files, "RETENTION_SECONDS", 0)
    for row_id in (20, 21):
        writer.append(spark.range(row_id, row_id + 1))
    assert (
        len(reader.entries().inputFiles()) == 4
        and reader.entries([TODAY]).count() == 22
    )
    # The writer also compacted the other job's append, but deletes only its own files.
    assert (
        len(list(tmp_path.rglob("*.parquet"))) == 5 and len(writer.unused_paths()) == 1
    )


def test_reopened_store_keeps_seed_dataset_and_rejects_another(
    spark, store_of, dataset_of
):
    root = store_of(minute_bars=[make_bar("A", at(YESTERDAY))]).root
    assert column(Store(spark, root).history.read(), "symbol") == ["A"]
    with pytest.raises(ValueError):
        Store(spark, root, dataset_of())


def test_history_rejects_current_day_and_never_modifies_stored_days(spark, store):
    with pytest.raises(ValueError):
        store.history.append(
            make_df(spark, [make_bar("A", at(YESTERDAY)), make_bar("A", at(TODAY))]),
            TODAY,
        )
    with pytest.raises(PySparkException):
        store.history.stage(
            make_df(
                spark,
                [make_bar("A", at(YESTERDAY)), make_bar("A", at(TODAY))],
                schemas.HISTORY,
            ),
            TODAY,
        )
    assert store.history.read().isEmpty()
    store.history.append(make_df(spark, [make_bar("A", at(YESTERDAY), 1.0)]), TODAY)
    store.history.append(
        make_df(
            spark,
            [
                make_bar("A", at(YESTERDAY, "05:00"), 2.0),
                make_bar("B", at(YESTERDAY), 3.0),
            ],
        ),
        TODAY,
    )
    assert column(store.history.read().orderBy("symbol"), "close") == [1, 3]


def test_task_output_from_killed_run_is_not_published(spark, store, tmp_path):
    store.history.append(make_df(spark, [make_bar("A", at(YESTERDAY))]), TODAY)
    history_dir = Path(store.root) / "history"
    partition = f"file_date={YESTERDAY}"
    shutil.copytree(
        history_dir / partition,
        history_dir
        / "_temporary"
        / "0"
        / "task_1_0001_m_000000"
        / f"file_date={YESTERDAY - DAY}",
    )
    store.history.append(make_df(spark, [make_bar("A", at(YESTERDAY - DAY))]), TODAY)
    assert store.history.read().count() == 2


def test_archive_tree_is_read_as_landing_tables(spark, tmp_path):
    archive = make_archive("1000AUSDT", YESTERDAY)
    tree = {
        f"1000AUSDT/1m/{archive['file_name']}": archive["content"],
        f"1000AUSDT/1m/{make_checksum_file(archive)['file_name']}": make_checksum_file(
            archive
        )["body"].encode(),
        "stray.zip": archive["content"],
    }
    archives_df, checksums_df = archives.read_archive_tree(
        spark, write_tree(tmp_path, tree)
    )
    assert column(archives.verify_checksums(archives_df, checksums_df), "status") == [
        "ok"
    ]
    assert_same_rows(
        archives.decode_archives(archives_df).select(schemas.MINUTE_BARS.names),
        brute_force.parse_archive_bars(archive),
    )
    assert all(
        df.isEmpty() for df in archives.read_archive_tree(spark, str(tmp_path / "none"))
    )


def test_archive_folder_ingest_skips_stored_days_and_retries_failures(store, tmp_path):
    days = [TODAY - DAY * age for age in range(4)]
    tree = {
        f"A+B/1m/A+B-1m-{day}.zip": make_archive("A+B", day)["content"] for day in days
    }
    tree |= {
        f"A+B/1m/A+B-1m-{days[2]}.zip.CHECKSUM": b"0",
        f"A+B/1m/A+B-1m-{days[3]}.zip": b"",
    }
    tree |= {f"old/{name}": content for name, content in tree.items()} | {
        f"C/1m/A+B-1m-{days[1]}.zip": b"stray"
    }
    folder = write_tree(tmp_path / "fetched files", tree)

    def run_ingest(verify: bool) -> list[str]:
        outcomes_df = ingest.ingest_archive_folder(store, folder, TODAY, verify)
        return column(outcomes_df.orderBy("file_date", ascending=False), "status")

    assert run_ingest(verify=True) == ["refused", "loaded", "mismatch", "unreadable"]
    assert run_ingest(verify=False) == ["refused", "stored", "loaded", "unreadable"]
    assert store.history.read().count() == 4


def test_parse_messages_flags_invalid_payloads(spark):
    payloads = make_edge_case_payloads(make_bar("A", at(TODAY)))
    messages_df = make_df(
        spark,
        [make_message(seq, payload) for seq, payload in enumerate(payloads)],
        schemas.FEED_MESSAGES,
    )
    assert {
        row.payload: row.is_valid for row in feed.parse_messages(messages_df).collect()
    } == payloads


def test_exported_records_are_strict_json(store_of, tmp_path):
    store = store_of(
        minute_bars=[
            make_bar(
                "A", at(YESTERDAY), 0.1 + 0.2, high=float("inf"), low=float("nan")
            ),
            make_bar("B", at(YESTERDAY)),
        ]
    )
    research.export_json(
        store, str(tmp_path / "export"), TODAY, ["A"], include_live=False
    )
    record = json.loads(
        "".join(path.read_text() for path in (tmp_path / "export").glob("*.json"))
    )
    assert list(record) == ["symbol", *schemas.BAR_COLUMNS]
    assert [record[name] for name in ("close_time", "close", "high", "low")] == [
        "2025-01-09T00:00:59Z",
        0.1 + 0.2,
        None,
        None,
    ]


def test_sql_binds_parameters_and_rejects_non_query_statements(store_of):
    store = store_of(minute_bars=[make_bar(symbol, at(YESTERDAY)) for symbol in "ABC"])
    statement = "WITH b AS (SELECT * FROM minute_bars) SELECT symbol FROM b WHERE symbol != :name ORDER BY 1 DESC;"
    assert column(run_sql(store, statement, {"name": "B"}), "symbol") == ["C", "A"]
    for command in (
        "INSERT OVERWRITE minute_bars SELECT * FROM minute_bars",
        "DROP VIEW live_bars",
    ):
        with pytest.raises(ParseException):
            run_sql(store, command)


def test_shared_dir_is_required_on_a_cluster():
    def make_fake_session(master, checkpoint_dir):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
        )

    assert (
        get_shared_dir(make_fake_session("yarn", "hdfs:///shared/")) == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError):
        get_shared_dir(make_fake_session("yarn", None))
