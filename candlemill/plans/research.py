"""Tables, exports and reports for research and downstream systems."""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from candlemill.execution import materialize
from candlemill.functions import exprs
from candlemill.functions.numbers import TRADING_DAYS, annualized
from candlemill.functions.times import days_before
from candlemill.operators.bars import (
    Bars,
    Symbols,
    get_all_bars,
    filter_valid_years,
    filter_symbols,
)
from candlemill.operators.correlation import pairwise_correlation
from candlemill.operators.coverage import stored_symbols
from candlemill.operators.panel import DailyPanel
from candlemill.operators.rollups import resample
from candlemill.operators.stitching import load_series
from candlemill.operators.symbols import (
    match_coins,
    normalize_symbols,
    unmapped_symbols,
)
from candlemill.operators.universe import (
    UniverseRules,
    get_member_symbols,
    build_universe_panel,
)
from candlemill.schemas import BAR_KEY, RESAMPLED_BARS
from candlemill.sources.catalog import select_instruments
from candlemill.sources.files import Folder
from candlemill.sources.json_files import (
    MILLISECONDS_FORMAT,
    write_bar_records,
    write_symbol_map,
)
from candlemill.sources.outputs import publish_parquet
from candlemill.sources.store import Store

log = logging.getLogger(__name__)


class SymbolMapReport(NamedTuple):
    """The match result for every coin, the unmapped coins, and the number of mappings written."""

    matches: DataFrame
    unmapped: DataFrame
    mappings: int


class CrossSection(NamedTuple):
    """Per-symbol statistics, pairwise correlations and recent closes for the universe members."""

    summary: DataFrame
    correlations: DataFrame
    closes: DataFrame


def read_resampled(spark: SparkSession, location: str) -> DataFrame:
    """Read the table written by ``build_resampled``. Filtering on ``width_minutes`` skips data for other widths."""
    return Folder(spark, location).read_parquet(RESAMPLED_BARS)


def build_resampled(
    history: DataFrame, location: str, widths: Collection[int] = (30,)
) -> Row | None:
    """Resample bars to the given widths in minutes, write plain Parquet to ``location``, and return a summary.

    Rows are sorted by width, symbol and time. Bars with invalid timestamps are dropped. If no bars remain, nothing
    is written and None is returned.
    """
    valid_bars = filter_valid_years(history)
    if valid_bars.isEmpty():
        log.warning("history has no bars; %s is left as it is", location)
        return None
    publish_parquet(
        resample(valid_bars, widths).orderBy("width_minutes", *BAR_KEY), location
    )
    summary_df = read_resampled(history.sparkSession, location).selectExpr(
        "count(*) AS num_rows",
        "count(DISTINCT symbol) AS symbols",
        "string(min(open_time)) AS first_time",
        "string(max(open_time)) AS last_time",
    )
    summary = summary_df.first()
    log.info("resampled to %d rows of %d symbols, from %s to %s", *summary)
    return summary


def export_json(
    store: Store,
    location: str,
    today: date,
    symbols: Symbols = None,
    lookback_days: int | None = 20,
    include_live: bool = True,
) -> None:
    """Export the stitched series for the given symbols (default: all) to a new folder of JSON records."""
    series = load_series(
        store.history.read(),
        store.live.read(),
        today,
        symbols,
        lookback_days,
        include_live,
    )
    write_bar_records(series, location)


def export_current_bars(store: Store, location: str, symbols: Symbols = None) -> None:
    """Export each symbol's current bar to a new folder of JSON records, with millisecond-precision timestamps."""
    write_bar_records(
        filter_symbols(store.live.read(), symbols).filter("tier = 'current'"),
        location,
        MILLISECONDS_FORMAT,
    )


def build_symbol_map(
    coin_lists: DataFrame, catalog: DataFrame, location: str
) -> SymbolMapReport:
    """Match a second venue's coins to the tradable symbols and write the bidirectional mapping to a JSON file."""
    matches = materialize(
        match_coins(normalize_symbols(coin_lists), select_instruments(catalog))
    )
    coin_count, mapping_count = matches.selectExpr("count(*)", "count(symbol)").first()
    write_symbol_map(matches, location)
    log.info(
        "symbol map written with %d mappings; %d coins have no symbol",
        mapping_count,
        coin_count - mapping_count,
    )
    return SymbolMapReport(matches, unmapped_symbols(matches), mapping_count)


def cross_section_report(
    history: Bars,
    live: DataFrame,
    today: date,
    size: int = 10,
    lookback_days: int = 20,
    num_recent_dates: int = 5,
) -> CrossSection:
    """Compare the most liquid symbols over the lookback window, including today's live bars.

    If there is too little history to build a universe, fall back to the first ``size`` symbols alphabetically.
    """
    yesterday = days_before(today, 1)
    rules = UniverseRules(size=size)
    members = get_member_symbols(
        build_universe_panel(history, yesterday, rules), yesterday, rules
    )
    members = members or [
        row.symbol
        for row in stored_symbols(get_all_bars(history)).orderBy("symbol").take(size)
    ]

    panel = DailyPanel.from_bars(
        load_series(get_all_bars(history), live, today, members, lookback_days)
    )
    returns = panel.returns()
    summary = returns.groupBy("symbol").agg(
        F.max(
            F.when(F.unix_date("date").isin(panel.calendar[-1:]), F.col("close"))
        ).alias("last_close"),
        *exprs(
            f"{annualized('stddev_samp(simple_return)', TRADING_DAYS)} AS ann_vol",
            "avg(dollar_volume) AS avg_daily_dv",
        ),
    )
    closes = panel.days.filter(
        F.unix_date("date").isin(panel.calendar[-num_recent_dates:])
    ).drop("dollar_volume")
    return CrossSection(summary, pairwise_correlation(returns, members), closes)
