"""Numeric SQL expressions that return null for undefined results instead of NaN or an error."""

from __future__ import annotations

# Periods per year, for annualising a standard deviation.
TRADING_DAYS = 252
CALENDAR_DAYS = 365
CALENDAR_MINUTES = 525_600


def nan_to_null(value: str) -> str:
    """Replace NaN with null."""
    return f"nanvl({value}, NULL)"


def is_finite(value: str) -> str:
    """Check that a double is neither NaN nor infinite; null for null input."""
    return f"abs({value}) < double('Infinity')"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if({is_finite(value)}, {value}, NULL)"


def simple_return(price: str, prev_price: str) -> str:
    """Compute the simple return from ``prev_price`` to ``price``; null if ``prev_price`` is zero."""
    return f"(try_divide({price}, {prev_price}) - 1)"


def log_return(price: str, prev_price: str) -> str:
    """Compute the log return from ``prev_price`` to ``price``; null unless both are positive."""
    return f"if({price} > 0 AND {prev_price} > 0, ln(try_divide({price}, {prev_price})), NULL)"


def average_price(quote_volume: str, volume: str) -> str:
    """Compute the volume-weighted average price (VWAP); null unless the volume is positive."""
    return f"if({volume} > 0, try_divide({quote_volume}, {volume}), NULL)"


def annualized(stddev: str, periods_per_year: int) -> str:
    """Annualise a per-period standard deviation."""
    return f"({nan_to_null(stddev)} * sqrt({periods_per_year}))"


def has_variation(value: str) -> str:
    """Check whether a group's values differ. Unlike a standard deviation test, this has no rounding error."""
    return f"min({value}) < max({value})"


def earliest(value: str, time_col: str = "open_time") -> str:
    """Return the earliest non-null value in a group, ordered by ``time_col``."""
    return f"min_by({value}, if({value} IS NULL, NULL, {time_col}))"


def latest(value: str, time_col: str = "open_time") -> str:
    """Return the latest non-null value in a group, ordered by ``time_col``."""
    return f"max_by({value}, if({value} IS NULL, NULL, {time_col}))"
