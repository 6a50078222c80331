"""Signals derived from the daily table, with cross-sectional z-scores."""

from __future__ import annotations

from pyspark.sql import DataFrame

from candlemill.execution import prepare_lookup, materialize
from candlemill.functions import optimization_barrier, exprs
from candlemill.functions.numbers import finite_or_null

# A signal standard deviation at or below this tolerance is treated as floating-point noise.
_VARIANCE_EPSILON = 1e-12


def _array_sum_expr(array_expr: str) -> str:
    return f"aggregate({array_expr}, 0D, (total, value) -> total + value)"


def _dot_product_expr(left: str, right: str) -> str:
    return _array_sum_expr(f"zip_with({left}, {right}, (one, other) -> one * other)")


def _scaled_deviations_expr(name: str) -> str:
    """Build SQL that scales an array by its maximum absolute value, then subtracts the mean.

    Scaling prevents overflow and underflow when squaring. Each single-element ``transform`` binds an
    intermediate value so that it is evaluated once instead of for every array element.
    """
    max_abs_expr = f"array(greatest(array_max({name}), -array_min({name})))"
    scaled_expr = f"transform({max_abs_expr}, unit -> transform({name}, value -> try_divide(value, unit)))"
    mean_expr = f"array(try_divide({_array_sum_expr('scaled')}, size(scaled)))"
    centered_expr = (
        f"transform({mean_expr}, mean -> transform(scaled, value -> value - mean))[0]"
    )
    return f"transform({scaled_expr}, scaled -> {centered_expr})[0] AS {name}"


def open_volume_signal(daily_bars: DataFrame, dates: int = 10) -> DataFrame:
    """Compute the negated open-volume correlation over a rolling window of ``dates`` dates, and its z-score.

    The calendar is the union of all symbols' dates, so dates missing for every symbol are skipped. ``signal`` is
    null unless the symbol has finite values for the full window and neither series is constant. ``z_score`` is
    cross-sectional per date. Windows are partitioned by symbol, and per-date statistics use map-side aggregation.
    """
    calendar = (
        daily_bars.select("date")
        .distinct()
        .selectExpr("date", "row_number() OVER (ORDER BY date) AS step")
    )
    inputs = daily_bars.selectExpr(
        "date",
        "symbol",
        f"{finite_or_null('open')} AS x",
        f"{finite_or_null('volume')} AS y",
    )
    over_clause = f"OVER (PARTITION BY symbol ORDER BY step RANGE BETWEEN {dates - 1} PRECEDING AND CURRENT ROW)"
    window_exprs = (f"collect_list({name}) {over_clause} AS {name}" for name in "xy")
    is_defined = " AND ".join(
        f"size({name}) = {dates} AND array_min({name}) < array_max({name})"
        for name in "xy"
    )
    pearson_expr = f"try_divide({_dot_product_expr('x', 'y')}, sqrt({_dot_product_expr('x', 'x')}) * sqrt({_dot_product_expr('y', 'y')}))"
    signals = materialize(
        inputs.join(prepare_lookup(calendar), "date")
        .selectExpr("date", "symbol", *window_exprs)
        .selectExpr(
            "date",
            "symbol",
            optimization_barrier(
                f"{is_defined} AS is_defined", *map(_scaled_deviations_expr, "xy")
            ),
        )
        .selectExpr(
            "date", "symbol", f"if(is_defined, 0 - {pearson_expr}, NULL) AS signal"
        )
        .selectExpr("date", "symbol", f"{finite_or_null('signal')} AS signal")
    )
    stddev_expr = (
        f"if(stddev_samp(signal) > {_VARIANCE_EPSILON}, stddev_samp(signal), NULL)"
    )
    daily_stats = signals.groupBy("date").agg(
        *exprs("avg(signal) AS mean", f"{stddev_expr} AS deviation")
    )
    signals_with_stats = signals.join(prepare_lookup(daily_stats), "date")
    return signals_with_stats.selectExpr(
        *signals.columns, "(signal - mean) / deviation AS z_score"
    )
