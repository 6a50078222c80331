"""Outputs are published at fixed paths, in formats that are readable without this library."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from candlemill.plans import daily, publish, research
from candlemill.schemas import DAILY_CLOSES
from candlemill.sources import files, json_files
from candlemill.sources.files import Folder
from candlemill.sources.outputs import publish_parquet
from candlemill.sources.store import Store
from tests.building import (
    DAY,
    TODAY,
    YESTERDAY,
    at,
    make_bar,
    make_catalog,
    make_daily_bars,
    make_daily_row,
    make_df,
    make_listing,
    make_live_bar,
)
from tests.comparing import column
from tests.stopping import Stop, inject_failure_once


def read_published_ids(path) -> list[int]:
    return pq.read_table(path)["id"].to_pylist()


def test_republishing_does_not_duplicate_rows_or_accumulate_files(
    spark, dataset_of, tmp_path
):
    reference_tables = {
        "coin_lists": [{"list_id": 1, "body": "a"}],
        "catalog_pages": [make_catalog([make_listing("AUSDT")])],
    }
    listings = []
    for close in (1.0, 2.0, 3.0):
        data = dataset_of(
            minute_bars=make_daily_bars("AUSDT", [close] * 2), **reference_tables
        )
        publish.publish_outputs(
            data["minute_bars"],
            data["coin_lists"],
            data["catalog_pages"],
            str(tmp_path),
        )
        listings.append(set(tmp_path.rglob("*")))
    for name in (publish.DAILY_PATH, publish.HALF_HOURS_PATH):
        assert pq.read_table(tmp_path / name)["close"].to_pylist() == [3, 3]
        assert spark.read.parquet(str(tmp_path / name)).count() == 2
    assert json.loads((tmp_path / publish.SYMBOL_MAP_PATH).read_text())[
        "symbol_to_coin"
    ] == {"AUSDT": "A"}
    assert len(listings[1]) == len(listings[2])


def test_smaller_edition_fully_replaces_larger_one(spark, tmp_path):
    for num_rows, num_files in ((40, 4), (30, 3), (5, 1), (0, 1)):
        publish_parquet(
            spark.range(0, num_rows, numPartitions=num_files), str(tmp_path / "table")
        )
        assert read_published_ids(tmp_path / "table") == list(range(num_rows))
        assert spark.read.parquet(str(tmp_path / "table")).count() == num_rows


@pytest.mark.parametrize(
    "step", [("write_over", 2), ("link", 1), ("link", 1, True), ("move", 1, True)]
)
def test_interrupted_publish_leaves_one_complete_edition(
    spark, tmp_path, monkeypatch, step
):
    def publish_from(start: int) -> None:
        publish_parquet(
            spark.range(start, start + 4, numPartitions=2), str(tmp_path / "table")
        )

    publish_from(0)
    inject_failure_once(monkeypatch, Folder, *step)
    with pytest.raises(Stop):
        publish_from(10)
    assert read_published_ids(tmp_path / "table") in ([0, 1, 2, 3], [10, 11, 12, 13])
    publish_from(20)
    assert (
        read_published_ids(tmp_path / "table") == [20, 21, 22, 23]
        and len(list(tmp_path.iterdir())) == 2
    )


def test_published_table_is_complete_after_every_step(spark, tmp_path, monkeypatch):
    """A killed job runs no cleanup handlers, so it can leave the path in any of these intermediate states."""
    path, snapshots = tmp_path / "table", []
    publish_parquet(spark.range(0, 4, numPartitions=2), str(path))

    def spy_on(method):
        return lambda *args: (
            method(*args),
            snapshots.append(read_published_ids(path)),
        )[0]

    for name in ("move", "write_over", "link", "remove_own"):
        monkeypatch.setattr(Folder, name, spy_on(getattr(Folder, name)))
    for end in (6, 2):
        publish_parquet(spark.range(0, end, numPartitions=end // 2), str(path))
    assert len(snapshots) > 10 and [ids for ids, _ in groupby(snapshots)] == [
        list(range(end)) for end in (4, 6, 2)
    ]


def test_stale_reader_fails_instead_of_returning_partial_data(spark, tmp_path):
    path = str(tmp_path / "table")
    publish_parquet(spark.range(0, 1_000, numPartitions=2), path)
    spark_df = spark.read.parquet(path)
    arrow_dataset = pq.ParquetDataset(path)
    for _ in range(2):
        publish_parquet(spark.range(0, 4_000, numPartitions=4), path)
        with pytest.raises(Exception, match="FILE_NOT_EXIST"):
            spark_df.count()
        with pytest.raises(FileNotFoundError):
            arrow_dataset.read()


def test_publish_falls_back_to_renames_without_symlink_support(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.outputs.link./here", tmp_path.as_uri()
    )
    for end in (4, 6, 2):
        publish_parquet(
            spark.range(0, end, numPartitions=end // 2), "viewfs://outputs/here/table"
        )
        assert (
            read_published_ids(tmp_path / "table") == list(range(end))
            and not (tmp_path / "table").is_symlink()
        )
    assert len(list(tmp_path.glob(".table.editions/*"))) == 1


def test_publish_replaces_partitioned_table(spark, tmp_path):
    spark.range(4).selectExpr("id", "id % 2 AS part").write.parquet(
        str(tmp_path / "table"), partitionBy="part"
    )
    publish_parquet(spark.range(7, 8), str(tmp_path / "table"))
    assert (
        read_published_ids(tmp_path / "table") == [7]
        and len(list(tmp_path.glob(".table.before-*/part=*"))) == 2
    )


@pytest.mark.parametrize(
    "file_name", ["table", "table/own.parquet"], ids=["a file", "a folder"]
)
def test_externally_written_table_is_replaced_atomically(
    spark, tmp_path, monkeypatch, file_name
):
    (tmp_path / file_name).parent.mkdir(exist_ok=True)
    pq.write_table(spark.range(2).toArrow(), tmp_path / file_name)
    snapshots = []

    def spy_on(method):
        return lambda *args: (
            method(*args),
            snapshots.append(read_published_ids(tmp_path / "table")),
        )[0]

    for name in ("move", "write_over", "link", "link_instead"):
        monkeypatch.setattr(Folder, name, spy_on(getattr(Folder, name)))
    publish_parquet(spark.range(7, 8), str(tmp_path / "table"))
    assert [ids for ids, _ in groupby(snapshots)] == [[0, 1], [7]]
    assert list(map(read_published_ids, tmp_path.glob(".table.before-*"))) == [[0, 1]]


def test_externally_written_table_is_replaced_without_atomic_exchange_support(
    spark, tmp_path, monkeypatch
):
    pq.write_table(spark.range(2).toArrow(), tmp_path / "table")
    monkeypatch.setattr(files, "_exchange", lambda first, second: False)
    publish_parquet(spark.range(7, 8), str(tmp_path / "table"))
    assert [
        *map(
            read_published_ids, [tmp_path / "table", *tmp_path.glob(".table.before-*")]
        )
    ] == [[7], [0, 1]]


def test_only_orphaned_edition_is_listed_as_unused(spark, tmp_path, monkeypatch):
    store = Store(spark, tmp_path / "store", daily_path=tmp_path / "daily.parquet")
    daily_df = make_df(spark, [make_daily_row("A", YESTERDAY, False)], DAILY_CLOSES)
    inject_failure_once(monkeypatch, Folder, "link")
    with pytest.raises(Stop):
        store.daily.replace(daily_df)
    (orphaned_path,) = tmp_path.glob(".daily.parquet.editions/*")
    for _ in range(2):
        store.daily.replace(daily_df)
    assert [path for path in store.unused_paths() if ".editions" in path] == [
        f"file:{orphaned_path}"
    ]


def test_every_job_publishes_daily_table_and_rerun_recovers_failed_publish(
    spark, dataset_of, tmp_path, monkeypatch
):
    data = dataset_of(
        minute_bars=[make_bar("B", at(YESTERDAY), 2.0)],
        live_bars=[make_live_bar("A", "23:57", price=3.0)],
        daily_closes=[make_daily_row("C", YESTERDAY, None)],
    )
    path = tmp_path / "daily.parquet"
    root = Store(spark, tmp_path / "store", data, daily_path=path).root

    def read_closes() -> list[float]:
        return pq.read_table(path)["close"].to_pylist()

    assert not daily.upsert_daily(
        Store(spark, root), YESTERDAY - DAY * 99
    ) and read_closes() == [1]
    assert daily.upsert_daily(Store(spark, root), YESTERDAY) and read_closes() == [2, 1]
    inject_failure_once(monkeypatch, Folder, "link")
    with pytest.raises(Stop):
        daily.upsert_provisional(Store(spark, root), TODAY, at(TODAY, "23:58"))
    assert read_closes() == [2, 1]
    assert not daily.upsert_provisional(
        Store(spark, root), TODAY, at(TODAY + DAY, "01:00")
    ).written
    assert read_closes() == [2, 1, 3]
    daily.build_daily_closes(data["minute_bars"], Store(spark, root).daily)
    assert read_closes() == [2]
    with pytest.raises(ValueError, match="is published at"):
        Store(spark, root, daily_path=tmp_path / "elsewhere")


def test_concurrent_writers_leave_latest_version_at_daily_path(spark, tmp_path):
    def upsert_symbol(symbol: str) -> None:
        updates_df = make_df(
            spark, [make_daily_row(symbol, TODAY, False)], DAILY_CLOSES
        )
        Store(spark, tmp_path / "store", daily_path=tmp_path / "daily").daily.upsert(
            updates_df, daily.DAILY_KEY
        )

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(upsert_symbol, "ABCD"))
    assert pq.read_table(tmp_path / "daily")["symbol"].to_pylist() == list("ABCD")


def test_publish_preserves_externally_written_data(spark, tmp_path):
    spark.range(7, 8).write.parquet(str(tmp_path / "table"))
    for _ in range(3):
        publish_parquet(spark.range(2), str(tmp_path / "table"))
    assert [read_published_ids(path) for path in tmp_path.glob(".table.before-*")] == [
        [7]
    ]
    with pytest.raises(FileExistsError):
        publish_parquet(spark.range(2), str(tmp_path))


def test_symbol_map_is_single_file_with_sorted_keys_at_any_size(
    spark, dataset_of, tmp_path
):
    catalog = make_catalog(
        [make_listing(name) for name in ("1000AUSDT", "KAUSDT", "KBUSDT")]
    )
    path = tmp_path / "map.json"
    data = dataset_of(
        coin_lists=[{"list_id": 1, "body": "kb, ka 1000a,c"}], catalog_pages=[catalog]
    )
    report = research.build_symbol_map(
        data["coin_lists"], data["catalog_pages"], str(path)
    )
    assert (report.mappings, column(report.unmapped, "coin")) == (3, ["C"])
    assert json.loads(path.read_text(), object_pairs_hook=list) == [
        (
            "coin_to_symbol",
            [("1000A", "1000AUSDT"), ("KA", "1000AUSDT"), ("KB", "KBUSDT")],
        ),
        ("symbol_to_coin", [("1000AUSDT", "KA"), ("KBUSDT", "KB")]),
    ]

    for size in (210_000, 0):
        mappings_df = spark.range(size).selectExpr(
            """'C"' || id AS coin""", "'青' || id AS symbol", "true AS is_reverse"
        )
        json_files.write_symbol_map(mappings_df, str(path))
        maps = json.loads(path.read_bytes())
        assert [len(mapping) for mapping in maps.values()] == [size] * 2
        assert all(list(mapping) == sorted(mapping) for mapping in maps.values())
        assert json_files.read_symbol_map(spark, str(path)).by_symbol.count() == size
    assert list(tmp_path.iterdir()) == [path]
