"""Universe selection, the momentum signal and the models follow their rules and have no look-ahead bias."""

from __future__ import annotations

import pytest

from candlemill.operators import correlation, models, momentum, universe
from candlemill.operators.bars import filter_by_open_date
from candlemill.operators.panel import DailyPanel
from candlemill.operators.universe import UniverseRules
from candlemill.sources.dataset import Dataset
from tests.building import (
    DAY,
    MINUTE,
    YESTERDAY,
    at,
    make_bar,
    make_daily_bars,
    make_df,
)
from tests.comparing import assert_same_rows, column, to_records

VOLATILE_CLOSES = [100.0, 110.0] * 5


def make_bars_with_volumes(symbol: str, volumes: list[float]) -> list[dict]:
    closes = (VOLATILE_CLOSES * 2)[: len(volumes)]
    return [
        {**row, "quote_volume": volume}
        for row, volume in zip(make_daily_bars(symbol, closes), volumes)
    ]


@pytest.fixture(scope="module")
def market(spark, datasets):
    return Dataset(spark, datasets["market"])["minute_bars"]


@pytest.mark.parametrize(
    ("rules", "members"),
    [
        (UniverseRules(size=2), ["STEADY"]),
        (UniverseRules(size=2, min_volatility=0), ["PEGGED"]),
        (UniverseRules(size=2, persistence_days=1), ["SPIKE", "ABSENT"]),
        (UniverseRules(size=1), []),
    ],
)
def test_universe_screens_for_pegged_prices_volume_spikes_and_missing_days(
    spark, rules, members
):
    rows = [
        *make_daily_bars("PEGGED", [1.0] * 10, quote_volume=900.0),
        *make_daily_bars("ABSENT", [*VOLATILE_CLOSES[:9], None], quote_volume=800.0),
        *make_bars_with_volumes("STEADY", [700.0] * 10),
        *make_bars_with_volumes("SPIKE", [1.0] * 9 + [50_000.0]),
    ]
    assert (
        column(
            universe.build_universe(make_df(spark, rows), YESTERDAY, rules).orderBy(
                "place"
            ),
            "symbol",
        )
        == members
    )


def test_zero_threshold_accepts_undefined_volatility(spark):
    bars_df = make_df(spark, make_daily_bars("NEW", [1.0]))
    assert column(universe.volatility_screen(bars_df, YESTERDAY), "passes") == [False]
    assert column(
        universe.volatility_screen(bars_df, YESTERDAY, UniverseRules(min_volatility=0)),
        "passes",
    ) == [True]


def test_exit_buffer_retains_member_only_through_short_volume_dips(spark):
    volumes = [9.0, 9.0, 9.0, 1.0, 9.0, 1.0, 1.0, 99.0, 99.0]
    bars_df = make_df(
        spark,
        make_bars_with_volumes("A", volumes) + make_bars_with_volumes("B", [8.0] * 9),
    )
    members = to_records(
        universe.universe_exit_buffer(
            bars_df, UniverseRules(size=1, persistence_days=2)
        ).orderBy("date")
    )
    assert [row["symbol"] for row in members] == list("AAAABBA")
    assert [(row["date"] - row["member_since"]).days for row in members] == [
        0,
        1,
        2,
        3,
        0,
        1,
        0,
    ]


def test_momentum_signal_has_no_lookahead_bias(market):
    day = YESTERDAY - DAY * 9
    point_in_time_df = momentum.momentum_signal(
        filter_by_open_date(market, last=day), day
    ).select("symbol", "momentum", "position", "weight")
    assert not point_in_time_df.isEmpty()
    assert_same_rows(
        momentum.momentum_signal_history(market)
        .filter(f"as_of = '{day}'")
        .select(point_in_time_df.columns),
        point_in_time_df,
    )


@pytest.mark.parametrize(
    ("values", "ranks", "weights"),
    [
        ([1, 2, 2, 3], [1, 2.5, 2.5, 4], [-1, 0, 0, 1]),
        ([1, 1, 2, 3], [1.5, 1.5, 3, 4], [0, 0, 0, 1]),
        ([1, 2, 3], [1, 2, 3], [0, 0, 0]),
        (
            [1, 2, 3, 4, 5, 6, 9],
            [1, 2, 3, 4, 5, 6, 7],
            [-1 / 3, -2 / 3, 0, 0, 0, 0.4, 0.6],
        ),
    ],
)
def test_ties_get_average_rank_and_positions_are_volume_weighted(
    spark, values, ranks, weights
):
    members_df = spark.sql(
        f"SELECT posexplode(array{tuple(values)}) AS (symbol, momentum)"
    ).selectExpr(
        "0 AS as_of", "symbol", "double(momentum)", "double(momentum) AS avg_daily_dv"
    )
    signal_df = momentum.long_short_weights(members_df).orderBy("symbol")
    assert column(signal_df, "momentum_rank") == ranks
    assert column(signal_df, "weight") == pytest.approx(weights)
    assert_same_rows(
        momentum.add_rank_and_zscore(members_df, "momentum"),
        signal_df.drop("position", "weight"),
    )


def test_correlation_is_null_for_constant_or_non_overlapping_series(spark):
    rows = (
        make_daily_bars("A", VOLATILE_CLOSES)
        + make_daily_bars("FLAT", [1.0] * 10)
        + make_daily_bars("MIRROR", VOLATILE_CLOSES[::-1])
    )
    returns_df = DailyPanel.from_bars(make_df(spark, rows)).returns()
    pairs_df = correlation.pairwise_correlation(
        returns_df, ["A", "FLAT", "MIRROR", "NONE"]
    ).filter("symbol_a = 'A'")
    assert sorted(row[1:] for row in pairs_df.collect()) == [
        ("FLAT", 9, None),
        ("MIRROR", 9, -1),
        ("NONE", 0, None),
    ]


def test_order_flow_model_requires_three_samples_and_nonzero_variance(spark):
    def make_flow_bars(symbol, buy_volumes):
        return [
            make_bar(
                symbol,
                at(YESTERDAY) + MINUTE * offset,
                taker_buy_quote_volume=buy_volume,
            )
            for offset, buy_volume in enumerate(buy_volumes)
        ]

    rows = (
        make_flow_bars("FEW", [1.0, 2.0, 3.0])
        + make_flow_bars("SAME_FLOW", [1.0] * 5)
        + make_flow_bars("SAME_PRICE", [1.0, 2.0, 3.0, 4.0])
    )
    fits = sorted(
        map(tuple, models.order_flow_model(make_df(spark, rows * 2)).collect())
    )
    assert fits == [
        ("FEW", 2, None, None, None),
        ("SAME_FLOW", 4, None, None, None),
        ("SAME_PRICE", 3, 0, 0, None),
    ]


def test_forecast_is_independent_of_same_day_data_and_row_order(market):
    day = YESTERDAY - DAY * 2
    train_through = YESTERDAY - DAY * 9
    perturbed_df = market.selectExpr(
        "symbol",
        "open_time",
        "low",
        *(
            f"{name} * if(open_time >= '{day}', 3, 1) AS {name}"
            for name in ("high", "close", "num_trades")
        ),
    )
    original_model = models.volatility_forecast(market, train_through)
    perturbed_model = models.volatility_forecast(
        perturbed_df.repartition(5), train_through
    )
    before, after = (
        column(
            model.forecasts.filter(f"date <= '{day}'").orderBy("symbol", "date"),
            "forecast",
        )
        for model in (original_model, perturbed_model)
    )
    assert before and before == after
    assert original_model.model_mse < original_model.baseline_mse


def test_forecasts_default_to_zero_without_training_data(spark):
    model = models.volatility_forecast(
        make_df(spark, make_daily_bars("A", VOLATILE_CLOSES)), YESTERDAY - DAY * 30
    )
    assert column(model.forecasts, "forecast") == [0] * 9
