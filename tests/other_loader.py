"""A loader in a process and a Spark session of its own: ``python -m tests.other_loader DATASET STORE STORE``.

Its load into the first store waits for a line of input just before it commits. Its load into the second is killed
after it has taken its number, with only some of its files in place.
"""

from __future__ import annotations

import os
import signal
import sys

from candlemill.plans.ingest import ingest_all
from candlemill.session import build_session
from candlemill.sources.dataset import Dataset
from candlemill.sources.files import Folder
from candlemill.sources.store import Store
from tests.building import TODAY


def main(dataset_path: str, shared_root: str, crash_root: str) -> None:
    spark = build_session(
        "other loader", "local[2]", {"spark.sql.shuffle.partitions": "2"}
    )
    archives_df = Dataset(spark, dataset_path)["day_archives"]
    shared_store = Store(spark, shared_root)
    original_commit = shared_store.history.commit
    original_move = Folder.move

    def wait_then_commit(*args):
        print("staged", flush=True)
        sys.stdin.readline()
        return original_commit(*args)

    def move_then_crash(*args):
        original_move(*args)
        os.kill(os.getpid(), signal.SIGKILL)

    shared_store.history.commit = wait_then_commit
    print(
        *(
            row.status
            for row in ingest_all(shared_store, archives_df, None, TODAY)
            .orderBy("symbol")
            .collect()
        ),
        flush=True,
    )
    Folder.move = move_then_crash
    ingest_all(Store(spark, crash_root), archives_df, None, TODAY)


if __name__ == "__main__":
    main(*sys.argv[1:])
