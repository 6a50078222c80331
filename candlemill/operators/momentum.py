"""Cross-sectional momentum: ranks, long and short positions, and their weights."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.execution import broadcast_if_small
from candlemill.functions import exprs
from candlemill.functions.numbers import simple_return, has_variation
from candlemill.functions.times import day_number, days_before
from candlemill.operators.bars import Bars
from candlemill.operators.ordering import add_row_numbers
from candlemill.operators.panel import DailyPanel
from candlemill.operators.universe import (
    UniverseRules,
    build_universe_panel,
    compute_universes,
)


@dataclass(frozen=True)
class MomentumRules:
    """Parameters for the momentum signal and portfolio construction.

    Attributes:
        universe: Rules that select the tradable symbols.
        horizon: Number of panel dates over which the momentum return is measured.
        history_days: Lookback window in calendar days, ending on the as-of date. Must cover the horizon.
        side_share: Fraction of symbols held on each of the long and short sides.
    """

    universe: UniverseRules = UniverseRules(size=20)
    horizon: int = 20
    history_days: int = 25
    side_share: float = 0.3


DEFAULT_RULES = MomentumRules()


def _period_return_expr(is_latest: str, is_earliest: str) -> str:
    return simple_return(
        f"max(if({is_latest}, close, NULL))", f"max(if({is_earliest}, close, NULL))"
    )


def compute_momentum(
    bars: Bars, as_of: date, rules: MomentumRules = DEFAULT_RULES
) -> DataFrame:
    """Compute momentum for symbols with both a start and an end close. Empty if the calendar is too short."""
    panel = DailyPanel.from_bars(
        bars, days_before(as_of, rules.history_days - 1), as_of
    )
    if len(panel.calendar) <= rules.horizon:
        return panel.days.selectExpr("symbol", "close AS momentum").limit(0)
    is_latest, is_earliest = (
        f"unix_date(date) = {panel.calendar[-1 - offset]}"
        for offset in (0, rules.horizon)
    )
    return (
        panel.days.filter(f"{is_latest} OR {is_earliest}")
        .groupBy("symbol")
        .agg(*exprs(f"{_period_return_expr(is_latest, is_earliest)} AS momentum"))
        .filter("momentum IS NOT NULL")
    )


def add_rank_and_zscore(df: DataFrame, measure: str) -> DataFrame:
    """Add ``<measure>_rank`` (ascending, ties averaged) and ``z_score`` to a cross-section of any size.

    Rows with a null measure are dropped.
    """
    numbered = add_row_numbers(
        df.filter(f"{measure} IS NOT NULL"), [], [measure, "symbol"], "_place"
    )
    ranks = numbered.groupBy(measure).agg(
        *exprs(f"(min(_place) + max(_place)) / 2 AS {measure}_rank")
    )
    stddev_expr = f"if({has_variation(measure)}, stddev_samp({measure}), NULL)"
    moments = numbered.selectExpr(
        f"struct(avg({measure}) AS mean, {stddev_expr} AS deviation)"
    ).scalar()
    z_score_expr = (
        f"try_divide({measure} - _moments.mean, _moments.deviation) AS z_score"
    )
    ranked = numbered.join(ranks, measure).withColumn("_moments", moments)
    return ranked.selectExpr(*df.columns, f"{measure}_rank", z_score_expr)


def long_short_weights(
    members: DataFrame, side_share: float = DEFAULT_RULES.side_share
) -> DataFrame:
    """Rank members by ``momentum`` per ``as_of`` date, going long the top and short the bottom ``side_share``.

    Weights are proportional to ``avg_daily_dv`` and sum to 1 for longs and -1 for shorts. Tied symbols share
    a rank, so a tie at a cutoff can shrink or grow a side. Each date's rows must form a single universe.
    """
    date_window = "OVER (PARTITION BY as_of)"
    tie_count = "count(*) OVER (PARTITION BY as_of ORDER BY momentum RANGE BETWEEN CURRENT ROW AND CURRENT ROW)"
    side_size = f"floor(members * {side_share}BD)"
    side_volume = "sum(avg_daily_dv) OVER (PARTITION BY as_of, position)"
    return (
        members.selectExpr(
            "*",
            f"rank() OVER (PARTITION BY as_of ORDER BY momentum) + ({tie_count} - 1) / 2 AS momentum_rank",
            f"try_divide(momentum - avg(momentum) {date_window}, stddev_samp(momentum) {date_window}) AS z_score",
            f"count(*) {date_window} AS members",
        )
        .selectExpr(
            "* EXCEPT (members)",
            f"CASE WHEN momentum_rank > members - {side_size} THEN 1"
            f" WHEN momentum_rank <= {side_size} THEN -1 ELSE 0 END AS position",
        )
        .selectExpr(
            "*",
            f"coalesce(nullif(position * try_divide(avg_daily_dv, {side_volume}), 0), 0) AS weight",
        )
    )


def _compute_signals(
    panel: DailyPanel, as_of_days: Sequence[int], rules: MomentumRules
) -> DataFrame:
    """Compute the signal for each as-of day number, using the calendar of that date's universe members."""
    member_days = compute_universes(panel, as_of_days, rules.universe).selectExpr(
        "as_of",
        "symbol",
        f"try_divide(dollar_volume, {rules.universe.lookback_days}) AS avg_daily_dv",
        f"explode(sequence(date_sub(as_of, {rules.history_days - 1}), as_of)) AS date",
    )
    member_days = broadcast_if_small(
        member_days, len(as_of_days) * rules.universe.size * rules.history_days
    )
    members = (
        panel.days.join(member_days, ["symbol", "date"])
        .selectExpr(
            "*", "dense_rank() OVER (PARTITION BY as_of ORDER BY date DESC) - 1 AS age"
        )
        .groupBy("as_of", "symbol")
        .agg(
            *exprs(
                f"{_period_return_expr('age = 0', f'age = {rules.horizon}')} AS momentum",
                "max(avg_daily_dv) AS avg_daily_dv",
            )
        )
        .filter("momentum IS NOT NULL")
    )
    return long_short_weights(members, rules.side_share)


def momentum_signal(
    bars: Bars, as_of: date, rules: MomentumRules = DEFAULT_RULES
) -> DataFrame:
    """Return momentum, rank, z-score, position and weight for the universe on ``as_of``."""
    panel = build_universe_panel(bars, as_of, rules.universe, rules.history_days)
    return _compute_signals(panel, [day_number(as_of)], rules).drop("as_of")


def _compute_signal_history(panel: DailyPanel, rules: MomentumRules) -> DataFrame:
    forward_returns = panel.returns().selectExpr(
        "previous_date AS as_of", "symbol", "simple_return AS next_return"
    )
    signals = _compute_signals(panel, panel.calendar, rules).selectExpr(
        "as_of", "symbol", "momentum", "position", "weight"
    )
    return signals.join(forward_returns, ["as_of", "symbol"], "left")


def momentum_signal_history(
    bars: Bars, rules: MomentumRules = DEFAULT_RULES
) -> DataFrame:
    """Return the point-in-time signal for every date, with the forward return as ``next_return``."""
    return _compute_signal_history(DailyPanel.from_bars(bars), rules)


def backtest(signals: DataFrame, panel: DailyPanel) -> DataFrame:
    """Backtest holding each date's ``weight`` until the next panel date, ignoring transaction costs.

    Returns one row per date, starting at the first position: the number of ``positions``, how many are ``unpriced``
    (no ``next_return``, treated as zero return), ``portfolio_return``, ``turnover`` since the previous date,
    compounded ``equity``, and ``drawdown`` from the running peak, which starts at 1. The final unpartitioned
    windows process only one row per date.
    """
    dates = {"as_of": panel.calendar, "next_date": [*panel.calendar, None][1:]}
    date_lookup = panel.lookup(
        pa.table({name: pa.array(days, pa.date32()) for name, days in dates.items()})
    )
    # Each position is opened on its date and closed on the next; only the net change per symbol is traded.
    trades = (
        signals.filter("weight != 0")
        .join(date_lookup, "as_of")
        .selectExpr(
            "symbol",
            "weight",
            "next_return",
            "stack(2, as_of, 1, next_date, -1) AS (as_of, side)",
        )
        .filter("as_of IS NOT NULL")
        .groupBy("as_of", "symbol")
        .agg(
            *exprs(
                "abs(sum(side * weight)) AS traded",
                "max(if(side > 0, weight, NULL)) AS weight",
                "max(if(side > 0, next_return, NULL)) AS next_return",
            )
        )
    )
    running_window = Window.orderBy("as_of")
    return (
        trades.unionByName(date_lookup.select("as_of"), allowMissingColumns=True)
        .groupBy("as_of")
        .agg(
            *exprs(
                "count(weight) AS positions",
                "count(weight) - count(next_return) AS unpriced",
                "coalesce(sum(weight * next_return), 0) AS portfolio_return",
                "coalesce(sum(traded), 0) AS turnover",
            )
        )
        .withColumn("has_begun", F.sum("positions").over(running_window) > 0)
        .withColumn(
            "equity", F.product(1 + F.col("portfolio_return")).over(running_window)
        )
        .withColumn(
            "drawdown",
            F.col("equity")
            / F.greatest(F.max("equity").over(running_window), F.lit(1.0))
            - 1,
        )
        .filter("has_begun")
        .drop("has_begun")
    )


def momentum_backtest(bars: Bars, rules: MomentumRules = DEFAULT_RULES) -> DataFrame:
    """Backtest the momentum portfolio, rebalancing on every panel date."""
    panel = DailyPanel.from_bars(bars)
    return backtest(_compute_signal_history(panel, rules), panel)


def portfolio_exposure(signal: DataFrame) -> DataFrame:
    """Return one date's long and short positions, with gross and net exposure.

    Longs are ranked by descending momentum, shorts by ascending. The windows process only one universe's rows.
    """
    return signal.filter(F.col("position") != 0).selectExpr(
        "if(position > 0, 'long', 'short') AS side",
        "row_number() OVER (PARTITION BY position ORDER BY position * momentum DESC, symbol) AS place",
        "symbol",
        "momentum",
        "weight",
        "round(sum(abs(weight)) OVER (), 3) AS gross_exposure",
        "round(sum(weight) OVER (), 3) AS net_exposure",
    )
