"""Correlations of daily returns among the members of a universe."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions import exprs
from candlemill.functions.numbers import nan_to_null, has_variation
from candlemill.functions.times import days_before
from candlemill.operators.bars import Bars, filter_symbols
from candlemill.operators.symbols import create_symbol_df
from candlemill.operators.universe import (
    DEFAULT_RULES,
    UniverseRules,
    get_member_symbols,
    build_universe_panel,
)


def pairwise_correlation(returns: DataFrame, symbols: Sequence[str]) -> DataFrame:
    """Compute the correlation matrix for a short list of symbols: one row per pair, rounded to two decimals.

    Each pair uses the ``n_days`` on which both symbols have a simple return; the correlation is null if either
    series is constant over those days. Output size depends only on the list, not on the data. For the whole
    market, see ``candlemill.operators.peers``.
    """
    valid_returns = (
        filter_symbols(returns, symbols)
        .select("date", "symbol", "simple_return")
        .dropna()
    )
    # Add a null-date placeholder per symbol so that pairs with no overlapping dates still appear.
    padded_returns = valid_returns.unionByName(
        create_symbol_df(returns.sparkSession, symbols), allowMissingColumns=True
    )
    pairs = padded_returns.toDF("date_a", "symbol_a", "a").join(
        padded_returns.toDF("date_b", "symbol_b", "b"),
        F.expr("date_a <=> date_b AND symbol_a < symbol_b"),
    )
    # Spark's built-in corr raises an error for a constant series.
    pearson = nan_to_null("try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))")
    correlation = f"if({has_variation('a')} AND {has_variation('b')}, bround({pearson}, 2), NULL) AS correlation"
    return pairs.groupBy("symbol_a", "symbol_b").agg(
        *exprs("count(a) AS n_days", correlation)
    )


def return_correlation(
    bars: Bars, as_of: date, days: int = 20, rules: UniverseRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the return correlation matrix for the ``as_of`` universe over the ``days`` ending on that date."""
    start_date = days_before(as_of, days - 1)
    panel = build_universe_panel(bars, as_of, rules, at_least_days=days)
    symbols = get_member_symbols(panel, as_of, rules)
    return pairwise_correlation(
        panel.restricted(symbols, start_date).returns(), symbols
    )
