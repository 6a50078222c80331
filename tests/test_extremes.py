"""A single extreme value must not fail a job, especially a streaming job, which would replay it on every restart."""

from __future__ import annotations

import math

import pytest

from candlemill.queries import analytics, health, ingest, rollups, streams, universe
from tests.building import (
    TODAY,
    YESTERDAY,
    make_archive,
    at,
    make_bar,
    make_daily_bars,
    make_event,
    make_live_bar,
    make_message,
    make_store_file,
    write_dataset,
    make_zip,
)

MAX_LONG = 2**63 - 1


@pytest.fixture(scope="module")
def datasets(tmp_path_factory) -> dict[str, str]:
    """Write a dataset with valid rows for symbol A and synthetic corrupt rows for symbol X."""
    valid_bar = make_bar("A", at(YESTERDAY))
    corrupt_bar = make_bar("X", at(YESTERDAY))
    extreme_overrides = [
        {"t": -8 * 10**15, "T": -8 * 10**15},
        {"t": MAX_LONG, "T": MAX_LONG},
        {"t": -MAX_LONG},
        {"n": MAX_LONG},
        {"t": 10**30},
    ]
    events = [
        make_event(valid_bar),
        make_event(make_bar("A", at(TODAY))),
        *(make_event(corrupt_bar, **overrides) for overrides in extreme_overrides),
    ]
    dataset_dir = write_dataset(
        tmp_path_factory.mktemp("extreme"),
        minute_bars=[
            *make_daily_bars("A", [100.0, 110.0] * 15),
            *make_daily_bars(
                "X",
                [math.inf, 1e308, 1.0] * 10,
                num_trades=MAX_LONG,
                quote_volume=math.inf,
            ),
            {**corrupt_bar, "open_time": MAX_LONG // 5},
        ],
        live_bars=[
            make_live_bar("A", "23:57"),
            make_live_bar("X", "23:56"),
            make_live_bar("X", "23:57", "current", num_trades=MAX_LONG),
        ],
        feed_messages=[make_message(seq, event) for seq, event in enumerate(events)],
        day_archives=[
            make_archive("A", YESTERDAY),
            make_archive(
                "X", YESTERDAY, make_zip(f"1,inf,1,1,1,1,-{MAX_LONG},1,1e30,1,1")
            ),
        ],
        store_files=[
            make_store_file(
                f"historical/{symbol}/1m/2024-01-01.parquet", [-MAX_LONG, MAX_LONG // 2]
            )
            for symbol in "AX"
        ],
    )
    return {"extreme": dataset_dir}


@pytest.mark.parametrize("dataset", ["extreme"])
@pytest.mark.parametrize(
    "query",
    [
        analytics.correlation_clusters,
        analytics.volatility_forecast,
        health.bad_timestamp_audit,
        health.feed_history_reconciliation,
        ingest.decode_archives,
        rollups.resample_multi_width,
        rollups.upsert_provisional,
        streams.stream_gap_fill,
        streams.stream_live_store,
        streams.stream_running_daily,
        streams.stream_resample_bars,
        universe.universe_exit_buffer,
    ],
)
def test_valid_rows_are_processed_despite_extreme_values(query, result):
    assert "A" in result["symbol"].to_pylist()
