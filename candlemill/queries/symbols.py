"""Queries that map symbols between two trading venues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import symbols
from candlemill.plans import research
from candlemill.queries.sql_parts import LISTED_SYMBOLS
from candlemill.session import new_work_dir
from candlemill.sources.catalog import select_instruments
from candlemill.sources.dataset import Dataset
from candlemill.sources.json_files import read_symbol_map


def normalize_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct uppercased coin names from the second venue's lists."""
    return symbols.normalize_symbols(Dataset(spark, data_dir)["coin_lists"])


# DuckDB uppercases characters one-to-one, whereas full Unicode case mapping expands the sharp s to "SS".
NORMALIZE_SYMBOLS_SQL = r"""
SELECT DISTINCT coin FROM (
    SELECT unnest(regexp_split_to_array(upper(replace(body, 'ß', 'ss')), '[,\s\pZ\x0b\x1c-\x1f\x85]+')) AS coin
    FROM coin_lists)
WHERE coin != ''
"""


def build_symbol_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bidirectional symbol map and return each coin with its listed symbol, or null if unmatched."""
    dataset = Dataset(spark, data_dir)
    location = f"{new_work_dir(spark, 'names')}/map.json"
    return research.build_symbol_map(
        dataset["coin_lists"], dataset["catalog_pages"], location
    ).matches


BUILD_SYMBOL_MAP_SQL = f"""
WITH listed AS {LISTED_SYMBOLS}
SELECT *, symbol IS NOT NULL AND coin = max(coin) OVER (PARTITION BY symbol) AS is_reverse FROM (
    SELECT coin, coalesce(lot.symbol, plain.symbol) AS symbol FROM ({NORMALIZE_SYMBOLS_SQL})
    LEFT JOIN listed lot ON lot.symbol = CASE WHEN coin LIKE 'K_%' THEN '1000' || coin[2:] || 'USDT' END
    LEFT JOIN listed plain ON plain.symbol = coin || 'USDT')
"""


def unmapped_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the second venue's coins that match no listed symbol."""
    instruments = select_instruments(Dataset(spark, data_dir)["catalog_pages"])
    return symbols.unmapped_symbols(
        symbols.match_coins(normalize_symbols(spark, data_dir), instruments)
    )


UNMAPPED_SYMBOLS_SQL = f"SELECT coin FROM ({BUILD_SYMBOL_MAP_SQL}) WHERE symbol IS NULL"


def translate_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily closes with symbols translated to the second venue's coins and back using the saved map."""
    dataset = Dataset(spark, data_dir)
    location = f"{new_work_dir(spark, 'names')}/map.json"
    research.build_symbol_map(dataset["coin_lists"], dataset["catalog_pages"], location)
    mapping = read_symbol_map(spark, location)
    closes = dataset["daily_closes"].select("date", "symbol", "close")
    return symbols.to_symbols(
        symbols.to_coins(closes, mapping), mapping, target="symbol_back"
    )


TRANSLATE_SYMBOLS_SQL = f"""
WITH matches AS ({BUILD_SYMBOL_MAP_SQL})
SELECT date, daily.symbol, close, there.coin, back.symbol AS symbol_back FROM daily_closes daily
LEFT JOIN (SELECT * FROM matches WHERE is_reverse) there ON there.symbol = daily.symbol
LEFT JOIN matches back ON back.coin = there.coin
"""
