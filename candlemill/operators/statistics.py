"""Descriptive statistics per symbol."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from candlemill.execution import broadcast_if_small, materialize
from candlemill.functions import exprs
from candlemill.functions.numbers import has_variation
from candlemill.functions.times import DAY_MINUTES, period_index
from candlemill.operators.bars import select_measures
from candlemill.schemas import PRICE_COLUMNS

QUARTILES = (0.25, 0.5, 0.75)

# Above this row count, a symbol's values are clamped to reduce cardinality before computing exact quartiles.
LARGE_SYMBOL_ROWS = 20_000
# The sketch's relative rank error is at most 1/10,000. Each bracket extends four times that on either side
# of its quartile. With at least 10,000 values, this also covers the two neighbors used for interpolation.
_SKETCH_ACCURACY = 10_000
_BRACKET_MARGIN = 4 / _SKETCH_ACCURACY


def _array_literal(values: Sequence[float]) -> str:
    return f"array({', '.join(f'{value}D' for value in values)})"


def _quartile_brackets(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``<column>_brackets`` per symbol: a flat array of each quartile's lower and upper bound."""
    quantiles_expr = _array_literal(
        [
            quartile + sign * _BRACKET_MARGIN
            for quartile in QUARTILES
            for sign in (-1, 1)
        ]
    )
    return df.groupBy("symbol").agg(
        *exprs(
            *(
                f"if(count({name}) >= {_SKETCH_ACCURACY}, percentile_approx({name}, {quantiles_expr}, {_SKETCH_ACCURACY}),"
                f" NULL) AS {name}_brackets"
                for name in columns
            )
        )
    )


def _clamp_to_brackets(name: str) -> str:
    """Build SQL that clamps values outside the brackets to the next higher bound, or to the last bound if none.

    Clamping preserves sort order and leaves values near the quartiles unchanged, so the quartiles stay
    exact while all but about 0.3% of the values collapse onto the bounds.
    """
    bound_at = f"{name}_brackets[{{}}]".format
    when_clauses = " ".join(
        f"WHEN {name} <= {bound_at(2 * i + 1)} THEN greatest({name}, {bound_at(2 * i)})"
        for i in range(len(QUARTILES))
    )
    max_bound = bound_at(2 * len(QUARTILES) - 1)
    return f"CASE {when_clauses} WHEN {name} > {max_bound} THEN {max_bound} ELSE {name} END"


def _quartiles_by_sorting(name: str) -> str:
    """Build a SQL aggregate that computes quartiles by sorting each group, which is fastest for small groups."""
    lower, upper = (
        f"get(ordered, int({round_fn}(at)))" for round_fn in ("floor", "ceil")
    )
    positions_expr = (
        f"transform({_array_literal(QUARTILES)}, share -> share * (size(ordered) - 1))"
    )
    interpolation_expr = f"{lower} * (ceil(at) - at) + {upper} * (at - floor(at))"
    quartiles_expr = f"transform({positions_expr}, at -> if({lower} = {upper}, {lower}, {interpolation_expr}))"
    return f"transform(array(sort_array(collect_list({name}))), ordered -> {quartiles_expr})[0]"


def _quartiles_by_clamping(name: str) -> str:
    """Build a SQL aggregate that computes quartiles from counts of the few distinct values left after clamping."""
    return f"percentile({_clamp_to_brackets(name)}, {_array_literal(QUARTILES)})"


def _describe(
    df: DataFrame, columns: Sequence[str], quartiles_fn: Callable[[str], str]
) -> DataFrame:
    summary_structs = ", ".join(
        f"struct('{name}' AS measure, count({name}) AS n, avg({name}) AS mean,"
        f" stddev_samp({name}) * if({has_variation(name)}, 1, 0) AS std,"
        f" min({name}) AS min_value, {quartiles_fn(name)} AS quartiles, max({name}) AS max_value)"
        for name in columns
    )
    quartile_exprs = [
        f"quartiles[{i}] AS p{quartile * 100:.0f}"
        for i, quartile in enumerate(QUARTILES)
    ]
    return (
        df.groupBy("symbol")
        .agg(*exprs(f"array({summary_structs}) AS summaries"))
        .selectExpr("symbol", "inline_outer(summaries)")
        .selectExpr(
            "symbol",
            "measure",
            "n",
            "mean",
            "std",
            "min_value",
            *quartile_exprs,
            "max_value",
        )
    )


def describe_bars(
    bars: DataFrame, columns: Sequence[str] = (*PRICE_COLUMNS, "volume")
) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact interpolated quartiles per symbol and ``measure``.

    Exact quartiles require all of a group's values in one task, so row counts per symbol are checked first.
    Small groups are sorted directly. For large groups, a sketch brackets each quartile and values outside
    the brackets are clamped to reduce cardinality.
    """
    measures = select_measures(bars, *columns)
    large_symbols = materialize(
        measures.groupBy("symbol").count().filter(f"count > {LARGE_SYMBOL_ROWS}")
    )
    large_symbol_count = large_symbols.count()
    if not large_symbol_count:
        return _describe(measures, columns, _quartiles_by_sorting)

    large_symbols = broadcast_if_small(large_symbols, large_symbol_count)
    brackets = materialize(
        _quartile_brackets(measures.join(large_symbols, "symbol", "left_semi"), columns)
    )
    measures_with_brackets = measures.join(
        broadcast_if_small(brackets, large_symbol_count * len(columns)), "symbol"
    )
    small_symbol_stats = _describe(
        measures.join(large_symbols, "symbol", "left_anti"),
        columns,
        _quartiles_by_sorting,
    )
    return small_symbol_stats.unionByName(
        _describe(measures_with_brackets, columns, _quartiles_by_clamping)
    )


def approx_bar_quantiles(
    bars: DataFrame,
    columns: Sequence[str] = ("close", "quote_volume"),
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    accuracy: int = 400,
) -> DataFrame:
    """Compute approximate quantiles per symbol and ``measure`` in one pass using mergeable sketches.

    Each ``estimate`` is one of the ``n`` input values, with a rank error of at most ``n / accuracy``.
    """
    quantiles_expr = _array_literal([percentile / 100 for percentile in percentiles])
    sketch_structs = ", ".join(
        f"struct('{name}' AS measure, count({name}) AS n, percentile_approx({name}, {quantiles_expr}, {accuracy}) AS estimates)"
        for name in columns
    )
    labeled_estimates_expr = (
        f"arrays_zip(array({', '.join(map(str, percentiles))}), estimates)"
    )
    return (
        select_measures(bars, *columns)
        .groupBy("symbol")
        .agg(*exprs(f"array({sketch_structs}) AS sketches"))
        .selectExpr("symbol", "inline_outer(sketches)")
        .filter("n > 0")
        .selectExpr(
            "symbol",
            "measure",
            "n",
            f"inline({labeled_estimates_expr}) AS (percent, estimate)",
        )
        .selectExpr("symbol", "measure", "percent", "n", "estimate")
    )


def symbol_summary(bars: DataFrame) -> DataFrame:
    """Summarize time range, last price, liquidity and order flow per symbol. Expects deduplicated minute bars."""
    taker_ratio_expr = "try_divide(taker_buy_quote_volume, quote_volume)"
    return (
        select_measures(
            bars, "close", "volume", "quote_volume", "taker_buy_quote_volume"
        )
        .groupBy("symbol")
        .agg(
            *exprs(
                "count(*) AS bars",
                "min(open_time) AS first_time",
                "max(open_time) AS last_time",
                "max_by(close, open_time) AS last_close",
                "max_by(try_divide(quote_volume, volume), open_time) AS last_vwap",
                f"coalesce(sum(quote_volume), 0) / count(DISTINCT {period_index('open_time', DAY_MINUTES)})"
                " AS avg_daily_dv",
                f"avg({taker_ratio_expr}) AS avg_taker_ratio",
            )
        )
    )
