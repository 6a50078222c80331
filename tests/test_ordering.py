"""Tests that distributed ranking and window operators match native window functions, including on skewed data."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from candlemill.operators.ordering import (
    SERIES_BLOCK_MINUTES,
    apply_rolling_window,
    add_preceding_max,
    add_row_numbers,
    top_per_group,
)
from tests.building import MINUTE, TODAY, at, make_bar, make_df
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def skewed(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "7")
    session.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", "10")
    return session.range(0, 3_000, numPartitions=5).selectExpr(
        "id",
        "if(id % 3 > 0, 'hot', string(id % 50)) AS key",
        "if(id % 2 = 0, 0, pmod(hash(id), 100)) AS score",
        "if(id % 11 = 0, NULL, id + pmod(hash(id), 400)) AS value",
    )


@pytest.mark.parametrize("group", [["key"], []])
def test_add_row_numbers_matches_native_window(skewed, group):
    expected_expr = f"row_number() OVER ({'PARTITION BY key' if group else ''} ORDER BY score DESC, id) AS place"
    assert_same_rows(
        add_row_numbers(skewed, group, [F.desc("score"), "id"], "place"),
        skewed.selectExpr("*", expected_expr),
    )


@pytest.mark.parametrize("limit", [3, 25])
def test_top_per_group_below_and_above_the_threshold(skewed, limit):
    ranked_df = skewed.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY score, id) AS place"
    )
    assert_same_rows(
        top_per_group(skewed, ["key"], ["score", "id"], limit),
        ranked_df.filter(f"place <= {limit}"),
    )


@pytest.mark.parametrize("rows_per_slice", [100, 1_000_000])
@pytest.mark.parametrize(
    "position", ["id * id - 9", "id + 9000000000000000000", "if(id < 2, NULL, id)"]
)
def test_add_preceding_max_matches_native_window(skewed, position, rows_per_slice):
    df = skewed.selectExpr("*", f"{position} AS at")
    expected_expr = "max(value) OVER (PARTITION BY key ORDER BY at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS most"
    assert_same_rows(
        add_preceding_max(df, "key", "at", "value", "most", rows_per_slice),
        df.selectExpr("*", expected_expr),
    )


def test_add_preceding_max_includes_ties_for_rows_with_null_value(skewed):
    df = skewed.selectExpr("*", "id div 40 AS at")
    expected_df = df.selectExpr(
        "*", "max(value) OVER (PARTITION BY key ORDER BY at) AS most"
    )
    assert_same_rows(
        add_preceding_max(df, "key", "at", "value", "most", 100).filter(
            "value IS NULL"
        ),
        expected_df.filter("value IS NULL"),
    )


@pytest.mark.parametrize("reach", [1, 6])
def test_rolling_window_spans_dense_sparse_and_empty_blocks(spark, reach):
    rng = random.Random(3)
    rows = [
        make_bar(
            symbol,
            at(TODAY) + MINUTE * (block * SERIES_BLOCK_MINUTES + step),
            rng.random(),
        )
        for symbol in "AB"
        for block in range(40)
        for step in range(rng.choice([0, 1, 2, 5, 6, 7, 12, 13, 30]))
    ]

    def add_rolling_sum(df, window):
        return df.selectExpr(
            "*", f"sum(close) OVER ({window} ROWS {reach} PRECEDING) AS total"
        )

    bars_df = make_df(spark, rows)
    assert_same_rows(
        apply_rolling_window(bars_df, reach, add_rolling_sum),
        add_rolling_sum(bars_df, "PARTITION BY symbol ORDER BY open_time"),
    )
