"""Loaders that share only the file system can run concurrently and recover from a process killed mid-commit."""

from __future__ import annotations

import signal
import sys
from pathlib import Path
from subprocess import PIPE, Popen

from candlemill.operators.inventory import build_day_inventory
from candlemill.plans.ingest import ingest_all
from candlemill.sources.store import Store
from tests.building import TODAY, YESTERDAY, make_archive
from tests.comparing import assert_same_rows, column
from tests.test_loading import get_stored_bar_counts


def test_ingest_handles_concurrent_and_killed_loader_process(
    spark, dataset_of, tmp_path
):
    child_data, parent_data = (
        dataset_of(day_archives=[make_archive(symbol, YESTERDAY) for symbol in symbols])
        for symbols in ("AB", "BC")
    )
    shared_store = Store(spark, tmp_path / "shared")
    abandoned_store = Store(spark, tmp_path / "abandoned")

    def load_into(store: Store) -> list[str]:
        return column(
            ingest_all(store, parent_data["day_archives"], None, TODAY).orderBy(
                "symbol"
            ),
            "status",
        )

    command = [
        sys.executable,
        "-m",
        "tests.other_loader",
        child_data.folder,
        shared_store.root,
        abandoned_store.root,
    ]
    with Popen(
        command, cwd=Path(__file__).parents[1], stdin=PIPE, stdout=PIPE, text=True
    ) as child:
        assert "staged\n" in child.stdout
        assert load_into(shared_store) == ["loaded", "loaded"]
        stdout, _ = child.communicate("\n", timeout=300)
    assert (
        "loaded stored" in stdout.splitlines() and child.returncode == -signal.SIGKILL
    )

    assert (
        Path(abandoned_store.root, "history").exists()
        and not Path(abandoned_store.root, "inventory").exists()
    )
    assert load_into(abandoned_store) == ["stored", "loaded"]
    for store in (shared_store, abandoned_store):
        assert get_stored_bar_counts(store) == {
            (symbol, YESTERDAY): 2 for symbol in "ABC"
        }
        assert_same_rows(
            store.history.inventory(), build_day_inventory(store.history.read())
        )
