"""Build and apply a bidirectional mapping between a second venue's coin names and listed symbols."""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from candlemill.execution import prepare_lookup
from candlemill.functions import exprs
from candlemill.functions.text import split_names

# Each venue's prefix for a 1,000-coin lot, and the quote asset shared by all listed symbols.
COIN_THOUSAND_PREFIX = "K"
SYMBOL_THOUSAND_PREFIX = "1000"
QUOTE_ASSET = "USDT"


class SymbolMap(NamedTuple):
    """Two lookup DataFrames of ``coin`` and ``symbol``: one unique by coin, the other unique by symbol."""

    by_coin: DataFrame
    by_symbol: DataFrame


def create_symbol_df(spark: SparkSession, symbols: Collection[str]) -> DataFrame:
    """Create a DataFrame with one row per distinct ``symbol``."""
    return spark.createDataFrame(
        pa.table({"symbol": pa.array(sorted(set(symbols)), pa.string())})
    )


def normalize_symbols(symbol_lists: DataFrame) -> DataFrame:
    """Parse the delimited ``body`` column into distinct, uppercase ``coin`` names."""
    return symbol_lists.selectExpr(f"explode({split_names('body')}) AS coin").distinct()


def match_coins(coins: DataFrame, listed_symbols: DataFrame) -> DataFrame:
    """Map each ``coin`` to its listed ``symbol`` (null if unmatched), flagging reverse lookup rows with ``is_reverse``.

    A leading K can be a 1,000-coin lot prefix or part of the name, so both candidates are looked up and the lot
    takes precedence. If two coins map to the same symbol, the reverse lookup uses the one that sorts last.
    """
    has_lot_prefix = f"startswith(coin, '{COIN_THOUSAND_PREFIX}') AND length(coin) > 1"
    lot_symbol_expr = f"if({has_lot_prefix}, concat('{SYMBOL_THOUSAND_PREFIX}', substr(coin, 2), '{QUOTE_ASSET}'), NULL)"
    candidates_expr = (
        f"array_compact(array({lot_symbol_expr}, concat(coin, '{QUOTE_ASSET}')))"
    )
    # Partition unmapped coins by coin to avoid null-key skew. A symbol has at most two coins, so windows stay small.
    max_coin_expr = (
        "max(coin) OVER (PARTITION BY symbol, if(symbol IS NULL, coin, NULL))"
    )
    return (
        coins.selectExpr(
            "coin", f"posexplode({candidates_expr}) AS (preference, candidate)"
        )
        .join(
            listed_symbols.selectExpr("symbol AS candidate", "symbol"),
            "candidate",
            "left",
        )
        .groupBy("coin")
        .agg(
            *exprs(
                "min_by(symbol, preference) FILTER (WHERE symbol IS NOT NULL) AS symbol"
            )
        )
        .selectExpr("*", f"symbol IS NOT NULL AND coin = {max_coin_expr} AS is_reverse")
    )


def unmapped_symbols(matches: DataFrame) -> DataFrame:
    """Return the coins with no matching listed symbol."""
    return matches.filter("symbol IS NULL").select("coin")


def _join_mapping(
    df: DataFrame, mapping_df: DataFrame, source: str, target: str
) -> DataFrame:
    return df.join(
        prepare_lookup(mapping_df.toDF(source, target)), source, "left"
    ).selectExpr(*df.columns, target)


def to_coins(
    df: DataFrame, mapping: SymbolMap, source: str = "symbol", target: str = "coin"
) -> DataFrame:
    """Add a ``target`` column with the second venue's coin name for each symbol in ``source``, or null if unmapped."""
    return _join_mapping(df, mapping.by_symbol.select("symbol", "coin"), source, target)


def to_symbols(
    df: DataFrame, mapping: SymbolMap, source: str = "coin", target: str = "symbol"
) -> DataFrame:
    """Add a ``target`` column with the listed symbol for each coin in ``source``, or null if unmapped."""
    return _join_mapping(df, mapping.by_coin.select("coin", "symbol"), source, target)
