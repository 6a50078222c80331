"""Least-squares models fitted with aggregations: per-symbol order flow and next-day volatility."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import DataFrame

from candlemill.execution import materialize
from candlemill.functions import exprs
from candlemill.functions.numbers import (
    finite_or_null,
    is_finite,
    latest,
    log_return,
    has_variation,
)
from candlemill.functions.times import MINUTE_MICROS, date_literal, utc_date
from candlemill.operators.bars import select_measures, filter_by_open_date
from candlemill.operators.panel import DailyPanel

log = logging.getLogger(__name__)

# Light L2 regularization keeps the weights of nearly collinear features from offsetting each other.
_RIDGE_PENALTY = 0.02
# Floating-point sums vary slightly with order. Rounding the model parameters keeps forecasts reproducible.
_MODEL_DIGITS = 7


def order_flow_model(bars: DataFrame) -> DataFrame:
    """Regress the next minute's log return on the current minute's taker buy ratio minus 0.5, per symbol.

    Each bar is emitted twice, keyed by its own timestamp and by the previous minute. A single aggregation then
    deduplicates rows and pairs consecutive bars, with no sort and at most two distinct bars per group.
    """
    buy_imbalance = "if(quote_volume > 0, try_divide(taker_buy_quote_volume, quote_volume) - 0.5, NULL)"
    open_micros = "unix_micros(open_time)"
    stack_expr = f"stack(2, {open_micros}, {buy_imbalance}, close, NULL, {open_micros} - {MINUTE_MICROS}, NULL, NULL, close)"
    examples = (
        select_measures(
            filter_by_open_date(bars), "close", "quote_volume", "taker_buy_quote_volume"
        )
        .selectExpr("symbol", f"{stack_expr} AS (at, x, close, later)")
        .groupBy("symbol", "at")
        .agg(*exprs("max(x) AS x", f"{log_return('max(later)', 'max(close)')} AS y"))
        .filter("x IS NOT NULL AND y IS NOT NULL")
    )
    can_fit = f"count(*) >= 3 AND {has_variation('x')}"
    return examples.groupBy("symbol").agg(
        *exprs(
            "count(*) AS n",
            f"if({can_fit}, regr_slope(y, x), NULL) AS slope",
            f"if({can_fit}, regr_intercept(y, x), NULL) AS intercept",
            f"if({can_fit} AND {has_variation('y')}, regr_r2(y, x), NULL) AS r2",
        )
    )


@dataclass(frozen=True)
class VolatilityForecast:
    """Out-of-sample forecasts, with the MSE of the model and of a baseline that predicts the training mean."""

    forecasts: DataFrame
    weights: dict[str, float]
    model_mse: float | None
    baseline_mse: float | None


def _trailing_agg_expr(aggregate: str, days: int) -> str:
    """Build a window aggregate over a symbol's preceding days, excluding the current date to avoid look-ahead bias."""
    return f"{aggregate} OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN {days} PRECEDING AND 1 PRECEDING)"


_FEATURES = {
    "usual_move": _trailing_agg_expr("avg(actual)", 60),
    "recent_move": _trailing_agg_expr("avg(actual)", 5),
    "usual_range": _trailing_agg_expr("avg(bar_range)", 20),
    "recent_range": _trailing_agg_expr("avg(bar_range)", 3),
    "activity": f"tanh({log_return(_trailing_agg_expr('avg(bar_trades)', 1), _trailing_agg_expr('avg(bar_trades)', 20))})"
    f" * {_trailing_agg_expr('avg(actual)', 60)}",
}


def _build_examples(bars: DataFrame) -> DataFrame:
    """Build the label (``actual``, the absolute log return) and lagged features for each symbol-day with a return."""
    # Scale ranges by 1e9 and average them as integers, because integer sums are order-independent.
    bar_range = (
        f"try_cast({log_return('if(high >= low, high, NULL)', 'low')} * 1e9 AS BIGINT)"
    )
    agg_exprs = (
        f"{latest('close')} AS close",
        f"avg({bar_range}) / 1e9 AS bar_range",
        "avg(num_trades) AS bar_trades",
    )
    daily = (
        select_measures(filter_by_open_date(bars), "high", "low", "close", "num_trades")
        .groupBy(*exprs(f"{utc_date('open_time')} AS date", "symbol"))
        .agg(*exprs(*agg_exprs))
    )
    return (
        DailyPanel(materialize(daily))
        .returns()
        .selectExpr("*", "abs(log_return) AS actual")
        .selectExpr(
            "symbol",
            "date",
            "actual",
            *(f"{feature} AS {name}" for name, feature in _FEATURES.items()),
        )
        .filter("actual IS NOT NULL")
        .selectExpr(
            "symbol",
            "date",
            "actual",
            *(f"{finite_or_null(name)} AS {name}" for name in _FEATURES),
        )
    )


def _round_significant(value: float | None) -> float:
    return float(f"{value or 0:.{_MODEL_DIGITS}g}")


def _fit(train_df: DataFrame) -> tuple[float, dict[str, float], str]:
    """Fit a ridge regression on standardised features and return the label mean, weights and forecast expression.

    Missing features are mean-imputed, and features are clipped to four standard deviations to limit the effect
    of a bad tick.
    """
    moments = train_df.selectExpr(
        "avg(actual)",
        *(f"array(avg({name}), stddev_pop({name}))" for name in _FEATURES),
    )
    label_mean, *feature_stats = moments.first()
    feature_exprs = [
        f"least(greatest(coalesce(try_divide({name} - {_round_significant(mean)}D, {_round_significant(stddev)}D), 0), -4), 4)"
        for name, (mean, stddev) in zip(_FEATURES, feature_stats)
    ]
    terms = ["1", *_FEATURES]
    cross_products = ", ".join(
        f"coalesce(avg({left} * {right}), 0)"
        for left in terms
        for right in [*terms, "actual"]
    )
    standardised = train_df.selectExpr(
        "actual", *(f"{expr} AS {name}" for name, expr in zip(_FEATURES, feature_exprs))
    )
    equations = np.reshape(
        standardised.selectExpr(f"array({cross_products})").first()[0], (len(terms), -1)
    )
    penalty = np.diag([0, *[_RIDGE_PENALTY] * len(_FEATURES)])
    intercept, *weights = map(
        _round_significant,
        np.linalg.lstsq(equations[:, :-1] + penalty, equations[:, -1])[0],
    )
    linear_expr = " + ".join(
        [
            f"{intercept}D",
            *(f"{weight}D * {expr}" for weight, expr in zip(weights, feature_exprs)),
        ]
    )
    return (
        label_mean or 0.0,
        dict(zip(_FEATURES, weights)),
        f"greatest({linear_expr}, 0)",
    )


def volatility_forecast(bars: DataFrame, train_through: date) -> VolatilityForecast:
    """Forecast the absolute daily log return for each date after ``train_through``, using only prior data.

    A single linear model is trained across all symbols on past absolute returns, minute-bar ranges and trading
    activity, so it also applies to symbols not seen in training.
    """
    examples = materialize(_build_examples(bars))
    is_training = f"date <= {date_literal(train_through)}"
    label_mean, weights, forecast_expr = _fit(
        examples.filter(f"{is_training} AND {is_finite('actual')}")
    )
    forecasts = examples.filter(f"NOT {is_training}").selectExpr(
        "symbol", "date", "actual", f"{forecast_expr} AS forecast"
    )
    mse_values = forecasts.selectExpr(
        "avg(pow(actual - forecast, 2))", f"avg(pow(actual - {label_mean}D, 2))"
    ).first()
    log.info(
        "volatility forecast: mean squared error %s against %s for the training mean",
        *mse_values,
    )
    return VolatilityForecast(forecasts, weights, *mse_values)
