"""Publish the daily table, the 30-minute table and the symbol map for downstream consumers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from candlemill.functions import exprs
from candlemill.functions.times import utc_date
from candlemill.operators.bars import conform_daily
from candlemill.operators.rollups import official_closes
from candlemill.operators.symbols import to_coins
from candlemill.plans.daily import DAILY_KEY
from candlemill.plans.research import build_resampled, build_symbol_map, read_resampled
from candlemill.schemas import DAILY_CLOSES
from candlemill.sources.files import Folder
from candlemill.sources.json_files import read_symbol_map
from candlemill.sources.outputs import publish_parquet

log = logging.getLogger(__name__)

# Stable output paths, relative to the publish location.
DAILY_PATH = "daily_closes.parquet"
HALF_HOURS_PATH = "bars_30m.parquet"
SYMBOL_MAP_PATH = "symbol_map.json"


def publish_daily(daily: DataFrame, location: str) -> None:
    """Publish the daily table, including provisional rows, sorted by date and symbol."""
    publish_parquet(
        conform_daily(daily).orderBy(*DAILY_KEY), f"{location}/{DAILY_PATH}"
    )


def publish_outputs(
    history: DataFrame, coin_lists: DataFrame, catalog: DataFrame, location: str
) -> None:
    """Rebuild and overwrite all three outputs. If there are no bars, the two tables are left unchanged.

    Each output is replaced in its own atomic step, so an interrupted run leaves none partially written.
    """
    if build_resampled(history, f"{location}/{HALF_HOURS_PATH}") is not None:
        publish_daily(official_closes(history), location)
    build_symbol_map(coin_lists, catalog, f"{location}/{SYMBOL_MAP_PATH}")
    log.info("outputs published under %s", location)


def read_outputs(spark: SparkSession, location: str) -> DataFrame:
    """Return the published daily rows with their 30-minute bar and trade counts and the second venue's coin name.

    Only the three published paths are read, so the result shows what downstream consumers see and whether the
    outputs are consistent.
    """
    half_hour_totals = (
        read_resampled(spark, f"{location}/{HALF_HOURS_PATH}")
        .groupBy(*exprs(f"{utc_date('open_time')} AS date", "symbol"))
        .agg(
            *exprs("count(*) AS half_hours", "try_sum(num_trades) AS half_hour_trades")
        )
    )
    daily = Folder(spark, f"{location}/{DAILY_PATH}").read_parquet(DAILY_CLOSES)
    daily_with_totals = daily.join(half_hour_totals, list(DAILY_KEY), "left").fillna(
        {"half_hours": 0}
    )
    return to_coins(
        daily_with_totals, read_symbol_map(spark, f"{location}/{SYMBOL_MAP_PATH}")
    )
