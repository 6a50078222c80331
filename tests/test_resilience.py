"""Query results stay correct after executor loss and with broadcast joins disabled."""

from __future__ import annotations

import pytest

from candlemill import execution
from candlemill.queries import series, streams, universe
from tests.comparing import assert_same_table, run_sql


def simulate_executor_loss(spark) -> None:
    """Drop all shuffle output and cached blocks to simulate losing every executor."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs().keys()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (series.live_view, series.LIVE_VIEW_SQL),
        (streams.stream_ticks, streams.STREAM_TICKS_SQL),
        (universe.momentum_signal_history, universe.MOMENTUM_SIGNAL_HISTORY_SQL),
    ],
    ids=["ranges", "stream", "panel"],
)
def test_shuffle_joins_return_same_rows_after_executor_loss(
    spark, datasets, monkeypatch, query, statement
):
    monkeypatch.setattr(execution, "BROADCAST_ROWS", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    result_df = query(session, datasets["awkward"])
    simulate_executor_loss(spark)
    assert_same_table(result_df, run_sql(datasets["awkward"], statement))
