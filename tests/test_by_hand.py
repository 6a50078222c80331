"""Tests against hand-computed results, covering ties, missing closes, division by zero and rounding."""

from __future__ import annotations

import math

import pytest

from candlemill.operators import (
    bars,
    liquidity,
    momentum,
    quality,
    returns,
    rollups,
    signals,
    statistics,
    universe,
)
from candlemill.operators.panel import DailyPanel
from candlemill.operators.symbols import create_symbol_df
from candlemill.plans import research
from candlemill.schemas import (
    DAILY_CLOSES,
    DATE,
    DOUBLE,
    INT,
    LIVE_BARS,
    STRING,
    schema,
)
from tests.building import (
    DAY,
    MINUTE,
    TODAY,
    YESTERDAY,
    at,
    make_bar,
    make_daily_bars,
    make_daily_row,
    make_df,
    make_live_bar,
)
from tests.comparing import assert_same_rows

START = at(YESTERDAY)
ANNUALIZATION_FACTOR = math.sqrt(525_600)


def assert_rows(result, *expected: tuple) -> None:
    assert_same_rows(
        result, [dict(zip(result.columns, row, strict=True)) for row in expected]
    )


def make_minute_bars(
    symbol: str, closes: list[float | None], **overrides
) -> list[dict]:
    return [
        make_bar(symbol, START + MINUTE * i, close, **overrides)
        for i, close in enumerate(closes)
    ]


def test_hourly_vwap(spark):
    rows = [
        make_bar("A", START - MINUTE),
        make_bar("A", START),
        make_bar("A", START + MINUTE * 59, volume=30.0, num_trades=None),
    ]
    rows.append(make_bar("A", START + MINUTE * 60, volume=0.0))
    result = rollups.hourly_vwap(make_df(spark, rows), YESTERDAY)
    assert_rows(
        result, ("A", START, 50, 2_000, 3), ("A", START + MINUTE * 60, None, 1_000, 3)
    )


def test_bar_metrics(spark):
    rows = [
        make_bar("A", START),
        make_bar("B", START, volume=0.0, quote_volume=0.0),
        make_bar("C", START, quote_volume=math.nan),
    ]
    result = bars.bar_metrics(make_df(spark, rows)).drop("open_time")
    assert_rows(
        result, ("A", 100, 1_000, 0.4), ("B", None, 0, None), ("C", None, None, None)
    )


def test_liquidity_divides_21_day_sum_by_20_and_daily_average_uses_days_with_bars(
    spark,
):
    bars_df = make_df(
        spark,
        [
            *make_daily_bars("A", [1.0] * 22),
            make_bar("B", START, quote_volume=None, volume=0.0),
        ],
    )
    assert_rows(
        liquidity.liquidity_stats(bars_df, YESTERDAY),
        ("A", 21_000, 100, 1_050),
        ("B", 0, None, 0),
    )
    assert_rows(
        liquidity.avg_daily_dollar_volume(bars_df), ("A", 22, 1_000), ("B", 1, 0)
    )


def test_annualized_volatility_skips_return_after_missing_day(spark):
    bars_df = make_df(
        spark,
        [
            *make_daily_bars("A", [100.0, 110.0, 99.0]),
            *make_daily_bars("B", [100.0, None, 50.0]),
        ],
    )
    result = returns.annualized_volatility(returns.daily_returns(bars_df))
    assert_rows(result, ("A", 2, math.sqrt(0.02 * 252)), ("B", 0, None))


def test_daily_volatility_resets_at_midnight(spark):
    rows = [
        make_bar("A", START - MINUTE, 5.0, quote_volume=0.0),
        *make_minute_bars("A", [1.0, math.e, 1.0]) * 2,
    ]
    result = returns.daily_volatility_and_flow(make_df(spark, rows))
    assert_rows(
        result,
        ("A", YESTERDAY - DAY, 0, None, None, 3),
        ("A", YESTERDAY, 2, math.sqrt(2) * ANNUALIZATION_FACTOR, 0.4, 9),
    )


def test_top_dollar_volume_breaks_ties_by_symbol_and_preserves_null_last_close(spark):
    rows = [
        *make_minute_bars("B", [1.0, 2.0]),
        *make_minute_bars("A", [1.0, None]),
        *make_minute_bars("C", [3.0], quote_volume=None),
    ]
    result = liquidity.top_dollar_volume(
        make_df(spark, [*rows, make_bar("D", at(TODAY))]), YESTERDAY
    )
    assert_rows(
        result, (1, "A", 2_000, 6, None), (2, "B", 2_000, 6, 2), (3, "C", None, 3, 3)
    )


def test_top_taker_ratio_requires_volume_above_minimum(spark):
    volumes = {"ON": (1e6, 1e6), "B": (2e6, 1e6), "A": (4e6, 2e6), "NONE": (2e6, None)}
    rows = [
        make_bar(symbol, START, quote_volume=total, taker_buy_quote_volume=buys)
        for symbol, (total, buys) in volumes.items()
    ]
    result = liquidity.top_taker_ratio(make_df(spark, rows), YESTERDAY)
    assert_rows(result, (1, "A", 0.5, 4e6), (2, "B", 0.5, 2e6), (3, "NONE", None, 2e6))


def test_top_latest_volatility_rounds_and_ignores_bars_outside_window(spark):
    rows = [
        *make_minute_bars("A", [1.0, math.e, 1.0]),
        *make_minute_bars("CALMED", [9.0] + [1.0] * 21),
        *make_minute_bars("YOUNG", [1.0, 2.0]),
    ]
    assert_rows(
        returns.top_latest_volatility(make_df(spark, rows), YESTERDAY),
        (1, "A", 102_528.04),
        (2, "CALMED", 0),
    )


def test_symbol_summary_preserves_nulls_from_last_bar(spark):
    rows = [
        make_bar("A", START - DAY),
        make_bar("A", START, None, volume=0.0, quote_volume=500.0),
    ]
    assert_rows(
        statistics.symbol_summary(make_df(spark, rows)),
        ("A", 2, START - DAY, START, None, None, 750, 0.6),
    )


def test_quartiles_with_infinite_values(spark):
    stats_df = statistics.describe_bars(
        make_df(spark, make_minute_bars("A", [1.0, math.inf, math.inf])), ["close"]
    )
    assert_rows(
        stats_df.select("min_value", "p25", "p50", "p75"),
        (1, math.inf, math.inf, math.inf),
    )


def test_provisional_audit_totals_include_dates_beyond_limit(spark):
    rows = [
        make_daily_row("A", TODAY, None),
        make_daily_row("A", YESTERDAY, True),
        make_daily_row("B", YESTERDAY, False),
    ]
    result = quality.provisional_audit(
        make_df(
            spark, [*rows, make_daily_row("A", TODAY - DAY * 9, True)], DAILY_CLOSES
        ),
        2,
    )
    assert_rows(result, (TODAY, 1, 0, 2, YESTERDAY), (YESTERDAY, 2, 1, 2, YESTERDAY))


def test_provisional_drift(spark):
    daily_df = make_df(
        spark,
        [make_daily_row(symbol, YESTERDAY, symbol != "E", 101.0) for symbol in "ABCDE"],
        DAILY_CLOSES,
    )
    history_df = make_df(
        spark,
        [
            *make_minute_bars("A", [100.0, None]),
            *make_minute_bars("B", [0.0]),
            *make_minute_bars("C", [None]),
        ],
    )
    result = quality.provisional_drift(daily_df, history_df).drop(
        "date", "provisional_close"
    )
    assert_rows(
        result,
        ("A", 100, 0.01, True),
        ("B", 0, None, True),
        ("C", None, None, True),
        ("D", None, None, False),
    )


def test_max_bar_gap_spans_historical_and_live_tiers(spark):
    history_df = make_df(
        spark,
        [make_bar("A", at(YESTERDAY, "23:58"))] * 2
        + [make_bar("B", START), make_bar("B", START - DAY * 2)],
    )
    result = quality.max_bar_gap(
        history_df, make_df(spark, [make_live_bar("A", "00:01")], LIVE_BARS), TODAY
    )
    assert_rows(
        result,
        ("A", 2, at(YESTERDAY, "23:58"), at(TODAY, "00:01"), 180_000),
        ("B", 1, START, START, None),
    )


def test_bar_quality_audit_counts_each_violation(spark):
    violations = [
        {},
        {"volume": math.nan},
        {"high": 99.0},
        {"taker_buy_base_volume": 11.0},
        {"file_date": TODAY},
    ]
    rows = [
        make_bar("A", START + MINUTE * i, **overrides)
        for i, overrides in enumerate(violations)
    ]
    assert_rows(
        quality.bar_quality_audit(
            make_df(spark, [*rows, rows[0], make_bar("A", None)])
        ),
        ("A", 7, 1, 2, 1, 1, 1),
    )


def test_portfolio_exposure_ranks_longs_and_shorts_and_rounds(spark):
    portfolio_schema = schema(
        symbol=STRING, momentum=DOUBLE, position=INT, weight=DOUBLE
    )
    rows = [("B", 0.2, 1, 0.5), ("A", 0.2, 1, 0.5), ("C", 0.0, 0, 0.0)]
    rows += [("D", -0.1, -1, -1 / 3), ("E", -0.3, -1, -1 / 3)]
    result = momentum.portfolio_exposure(
        spark.createDataFrame(rows, portfolio_schema)
    ).drop("momentum", "weight")
    expected_positions = [
        ("long", 1, "A"),
        ("long", 2, "B"),
        ("short", 1, "E"),
        ("short", 2, "D"),
    ]
    assert_rows(result, *((*row, 1.667, 0.333) for row in expected_positions))


def test_universe_turnover(spark):
    result = universe.universe_turnover(
        create_symbol_df(spark, ["A", "B"]), create_symbol_df(spark, ["B", "C"])
    )
    assert_rows(result, ("A", "removed"), ("C", "added"))


def test_coverage_and_cross_section_for_small_universe(spark):
    closes = [100.0, 110.0, 99.0]
    rows = [
        *make_daily_bars("B", closes, quote_volume=5e3),
        *make_daily_bars("A", closes),
        *make_daily_bars("PEG", [1.0] * 3),
    ]
    history_df = make_df(spark, [*rows, make_bar("B", START - DAY * 99)])
    first_date = YESTERDAY - DAY * 2
    coverage_df = universe.universe_coverage(history_df, YESTERDAY)
    assert_rows(
        coverage_df,
        (1, "A", first_date, YESTERDAY),
        (2, "B", YESTERDAY - DAY * 99, YESTERDAY),
    )
    live_df = make_df(spark, [make_live_bar("A", "09:00", close=99.0)], LIVE_BARS)
    report = research.cross_section_report(history_df, live_df, TODAY)
    assert_rows(
        report.summary,
        ("A", 99, math.sqrt(0.01 * 252), 1_000),
        ("B", None, math.sqrt(0.02 * 252), 5_000),
    )


def test_backtest_compounds_through_day_without_positions_and_negative_equity(spark):
    days = [YESTERDAY - DAY * days_ago for days_ago in (5, 4, 3, 1, 0)]
    positions = [
        (days[1], "A", 1.0, 0.5),
        (days[1], "B", -1.0, None),
        (days[2], "B", -0.5, 4.0),
        (days[4], "A", 1.0, None),
    ]
    weights_df = spark.createDataFrame(
        positions, schema(as_of=DATE, symbol=STRING, weight=DOUBLE, next_return=DOUBLE)
    )
    assert_rows(
        momentum.backtest(
            weights_df,
            DailyPanel.from_bars(
                make_df(spark, [make_bar("A", at(day)) for day in days])
            ),
        ),
        (days[1], 2, 1, 0.5, 2, 1.5, 0),
        (days[2], 1, 0, -2, 1.5, -1.5, -2),
        (days[3], 0, 0, 0, 0.5, -1.5, -2),
        (days[4], 1, 1, 0, 1, -1.5, -2),
    )


@pytest.mark.parametrize(
    "volumes, signal, z_score",
    [([6, 4, 2], 1, math.sqrt(0.5)), ([0.1, 0.2, 0.3], -1, None)],
)
def test_volume_signal_requires_full_window_with_nonzero_variance(
    spark, volumes, signal, z_score
):
    volumes_by_symbol = {
        "A": volumes,
        "B": [0, 7, 14],
        "FLAT": [5, 5, 5],
        "HOLE": [1, None, 3],
        "INFINITE": [1, math.inf, 3],
    }
    rows = [
        {
            "symbol": symbol,
            "date": TODAY - DAY * days_ago,
            "open": float(i),
            "volume": float(volume),
        }
        for symbol, symbol_volumes in volumes_by_symbol.items()
        for i, (days_ago, volume) in enumerate(zip((5, 1, 0), symbol_volumes))
        if volume is not None
    ]
    result = signals.open_volume_signal(make_df(spark, rows, DAILY_CLOSES), dates=3)
    assert result.count() == len(rows)
    assert_rows(
        result.dropna(subset="signal"),
        (TODAY, "A", signal, z_score),
        (TODAY, "B", -1, z_score and -z_score),
    )


@pytest.mark.parametrize("factor", [1, 1e160, 1e-170])
def test_volume_signal_is_scale_invariant(spark, factor):
    rows = [
        {
            **make_daily_row("A", TODAY - DAY * days_ago, False),
            "open": price * factor,
            "volume": volume * factor,
        }
        for days_ago, price, volume in ((2, 1, 1), (1, 2, 3), (0, 3, 2))
    ]
    result = signals.open_volume_signal(make_df(spark, rows, DAILY_CLOSES), dates=3)
    assert_rows(result.dropna(subset="signal"), (TODAY, "A", -0.5, None))
