"""Queries for liquidity, the tradable universe and the momentum strategy built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlemill.functions.times import days_before
from candlemill.operators import correlation, liquidity, panel, signals, universe
from candlemill.operators import momentum as strategy
from candlemill.operators.universe import UniverseRules
from candlemill.plans import research
from candlemill.queries.snapshot import TODAY, YESTERDAY, load_indexed_bars, minute_bars
from candlemill.queries.sql_parts import (
    BARS,
    LOG_RETURN,
    clean_bars_sql,
    panel_returns_sql,
    stitched_bars_sql,
    symbol_days_sql,
)
from candlemill.sources.dataset import Dataset

_LOOKBACK_FILTER = "date BETWEEN DATE '2024-12-20' AND DATE '2025-01-09'"
_AS_OF_YESTERDAY = "(SELECT DATE '2025-01-09' AS as_of)"
_ALL_AS_OF_DATES = f"(SELECT DISTINCT date AS as_of FROM {BARS} WHERE date IS NOT NULL)"


def _row_number_sql(order_by: str, partition_clause: str = "") -> str:
    return f"CAST(row_number() OVER ({partition_clause} ORDER BY {order_by} DESC NULLS LAST, symbol) AS INTEGER)"


def _universes_sql(size: int, as_of_dates: str = _AS_OF_YESTERDAY) -> str:
    pool_size = size * 3 // 2
    return f"""(
    WITH seen AS (
        SELECT *, dense_rank() OVER (PARTITION BY as_of ORDER BY date DESC) AS age,
            {_row_number_sql("dollar_volume", "PARTITION BY as_of, date")} AS daily_rank
        FROM {as_of_dates} JOIN {symbol_days_sql()} ON date BETWEEN as_of - 30 AND as_of),
    scored AS (SELECT * FROM seen WHERE date >= as_of - 20),
    volatile AS (
        SELECT as_of, symbol, sum(dollar_volume) AS dollar_volume FROM scored
        LEFT JOIN (SELECT as_of, symbol, age - 1 AS age, close AS earlier FROM scored) USING (as_of, symbol, age)
        GROUP BY as_of, symbol HAVING stddev_samp({LOG_RETURN}) * sqrt(365) >= 0.2),
    pool AS (SELECT * FROM volatile QUALIFY {_row_number_sql("dollar_volume", "PARTITION BY as_of")} <= {pool_size}),
    persistent AS (
        SELECT as_of, symbol FROM (SELECT *, max(age) OVER (PARTITION BY as_of) AS dates FROM seen WHERE age <= 5)
        WHERE daily_rank <= {pool_size} GROUP BY as_of, symbol, dates HAVING count(*) = dates)
    SELECT as_of, symbol, {_row_number_sql("dollar_volume", "PARTITION BY as_of")} AS place, dollar_volume
    FROM pool SEMI JOIN persistent USING (as_of, symbol) QUALIFY place <= {size})"""


def _rank_zscore_sql(partition_by: str, metric: str = "momentum") -> str:
    return f"""
    rank() OVER (PARTITION BY {partition_by} ORDER BY {metric})
        + (count(*) OVER (PARTITION BY {partition_by}, {metric}) - 1) / 2 AS {metric}_rank,
    ({metric} - avg({metric}) OVER (PARTITION BY {partition_by}))
        / nullif(stddev_samp({metric}) OVER (PARTITION BY {partition_by}), 0) AS z_score"""


_MOMENTUM = "max(close) FILTER (age = 1) / nullif(max(close) FILTER (age = 21), 0) - 1 AS momentum"


def _signals_sql(as_of_dates: str, size: int = 20) -> str:
    return f"""(
    WITH measured AS (
        SELECT as_of, symbol, {_MOMENTUM}, sum(dollar_volume) FILTER (date >= as_of - 20) / 20 AS avg_daily_dv FROM (
            SELECT *, dense_rank() OVER (PARTITION BY as_of ORDER BY date DESC) AS age
            FROM (SELECT as_of, symbol FROM {_universes_sql(size, as_of_dates)}) JOIN {symbol_days_sql()} USING (symbol)
            WHERE date BETWEEN as_of - 24 AND as_of)
        GROUP BY as_of, symbol HAVING momentum IS NOT NULL),
    sided AS (
        SELECT * EXCLUDE (n), CASE WHEN momentum_rank > n - n * 3 // 10 THEN 1
            WHEN momentum_rank <= n * 3 // 10 THEN -1 ELSE 0 END AS position
        FROM (SELECT *, {_rank_zscore_sql("as_of")}, count(*) OVER (PARTITION BY as_of) AS n FROM measured))
    SELECT *, coalesce(position * avg_daily_dv / nullif(sum(avg_daily_dv) OVER (PARTITION BY as_of, position), 0), 0)
        AS weight
    FROM sided)"""


def _correlations_sql(members: str, bars: str, condition: str) -> str:
    return f"""
WITH members AS {members},
moves AS (
    SELECT * FROM {panel_returns_sql(symbol_days_sql(f"{condition} AND symbol IN (SELECT symbol FROM members)", bars))}
    WHERE simple_return IS NOT NULL)
SELECT one.symbol AS symbol_a, other.symbol AS symbol_b, count(b.date) AS n_days,
    round_even(nullif(corr(a.simple_return, b.simple_return), 'NaN'::DOUBLE), 2) AS correlation
FROM members one JOIN members other ON one.symbol < other.symbol
LEFT JOIN moves a ON a.symbol = one.symbol LEFT JOIN moves b ON b.symbol = other.symbol AND b.date = a.date
GROUP BY 1, 2
"""


def daily_dollar_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate historical bars to dollar volume and close per symbol and day."""
    return panel.aggregate_symbol_days(minute_bars(spark, data_dir))


DAILY_DOLLAR_VOLUME_SQL = (
    f"SELECT date, symbol, dollar_volume, close FROM {symbol_days_sql()}"
)


def daily_liquidity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank symbols by dollar volume on each date."""
    return liquidity.daily_liquidity_rank(minute_bars(spark, data_dir))


DAILY_LIQUIDITY_RANK_SQL = f"""
SELECT *, {_row_number_sql("dollar_volume", "PARTITION BY date")} AS liquidity_rank FROM ({DAILY_DOLLAR_VOLUME_SQL})
"""


def avg_daily_dollar_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's mean dollar volume over the days it traded."""
    return liquidity.avg_daily_dollar_volume(minute_bars(spark, data_dir))


AVG_DAILY_DOLLAR_VOLUME_SQL = f"""
SELECT symbol, count(*) AS days, avg(dollar_volume) AS avg_daily_dv FROM {symbol_days_sql()} GROUP BY symbol
"""


def liquidity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's VWAP and its total and average daily dollar volume over the 20-day lookback."""
    return liquidity.liquidity_stats(load_indexed_bars(spark, data_dir), YESTERDAY)


LIQUIDITY_STATS_SQL = f"""
SELECT symbol, coalesce(sum(quote_volume), 0) AS dollar_volume,
    CASE WHEN sum(volume) > 0 THEN dollar_volume / sum(volume) END AS vwap, dollar_volume / 20 AS avg_daily_dv
FROM {BARS} WHERE {_LOOKBACK_FILTER} GROUP BY symbol
"""


def top_dollar_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yesterday's top ten symbols by dollar volume."""
    return liquidity.top_dollar_volume(load_indexed_bars(spark, data_dir), YESTERDAY)


TOP_DOLLAR_VOLUME_SQL = f"""
SELECT {_row_number_sql("dollar_volume")} AS place, * FROM (
    SELECT symbol, sum(quote_volume) AS dollar_volume, CAST(sum(num_trades) AS BIGINT) AS trades,
        last(close ORDER BY open_time) AS last_close
    FROM {BARS} WHERE date = DATE '2025-01-09' GROUP BY symbol)
QUALIFY place <= 10
"""


def top_taker_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten liquid symbols by taker buy ratio since the start of yesterday."""
    return liquidity.top_taker_ratio(load_indexed_bars(spark, data_dir), YESTERDAY)


TOP_TAKER_RATIO_SQL = f"""
SELECT {_row_number_sql("taker_buy_ratio")} AS place, * FROM (
    SELECT symbol, sum(taker_buy_quote_volume) / sum(quote_volume) AS taker_buy_ratio,
        sum(quote_volume) AS dollar_volume
    FROM {BARS} WHERE date >= DATE '2025-01-09' GROUP BY symbol HAVING dollar_volume > 1e6)
QUALIFY place <= 10
"""


def volatility_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag symbols that meet the minimum volatility; pegged symbols and those with too little history fail."""
    return universe.volatility_screen(load_indexed_bars(spark, data_dir), YESTERDAY)


VOLATILITY_SCREEN_SQL = f"""
SELECT symbol, stddev_samp(log_return) * sqrt(365) AS ann_vol, coalesce(ann_vol >= 0.2, false) AS passes
FROM {panel_returns_sql(symbol_days_sql(_LOOKBACK_FILTER))} GROUP BY symbol
"""


def top_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most liquid symbols that pass the volatility screen, without the rank persistence check."""
    return universe.build_universe(
        load_indexed_bars(spark, data_dir), YESTERDAY, UniverseRules(persistence_days=1)
    )


TOP_LIQUIDITY_SQL = f"""
SELECT {_row_number_sql("dollar_volume")} AS place, symbol, dollar_volume
FROM ({LIQUIDITY_STATS_SQL}) JOIN ({VOLATILITY_SCREEN_SQL}) USING (symbol) WHERE passes QUALIFY place <= 50
"""


def rank_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols that ranked among the 75 most liquid on each of the five latest dates."""
    return universe.rank_persistence(load_indexed_bars(spark, data_dir), YESTERDAY)


RANK_PERSISTENCE_SQL = f"""
WITH recent AS (
    SELECT * FROM ({DAILY_LIQUIDITY_RANK_SQL}) WHERE date BETWEEN DATE '2024-12-10' AND DATE '2025-01-09'
    QUALIFY dense_rank() OVER (ORDER BY date DESC) <= 5)
SELECT symbol, min(liquidity_rank) AS best_rank, max(liquidity_rank) AS worst_rank FROM recent
GROUP BY symbol HAVING worst_rank <= 75 AND count(*) = (SELECT count(DISTINCT date) FROM recent)
"""


def build_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most liquid tradable symbols as of yesterday."""
    return universe.build_universe(load_indexed_bars(spark, data_dir), YESTERDAY).drop(
        "place"
    )


BUILD_UNIVERSE_SQL = f"SELECT symbol, dollar_volume FROM {_universes_sql(50)}"


def universe_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each universe member's first and last stored date, numbered in symbol order."""
    return universe.universe_coverage(load_indexed_bars(spark, data_dir), YESTERDAY)


UNIVERSE_COVERAGE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY symbol) AS INTEGER) AS member_no, symbol,
    min(file_date) AS first_date, max(file_date) AS last_date
FROM minute_bars SEMI JOIN ({BUILD_UNIVERSE_SQL}) USING (symbol) GROUP BY symbol
"""


def universe_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols added and removed between the top ten of 30 days ago and the current universe."""
    past_date = days_before(TODAY, 30)
    top_ten_rules = UniverseRules(size=10)
    start_date = days_before(past_date, top_ten_rules.reach_days)
    daily_panel = panel.DailyPanel.from_bars(
        load_indexed_bars(spark, data_dir), start_date, YESTERDAY
    )
    past = universe.get_universe_as_of(daily_panel, past_date, top_ten_rules)
    current = universe.get_universe_as_of(daily_panel, YESTERDAY)
    return universe.universe_turnover(past, current)


UNIVERSE_TURNOVER_SQL = f"""
WITH past AS {_universes_sql(10, "(SELECT DATE '2024-12-11' AS as_of)")}, present AS {_universes_sql(50)}
SELECT symbol, CASE WHEN past.place IS NULL THEN 'added' ELSE 'removed' END AS change
FROM past FULL JOIN present USING (symbol) WHERE past.place IS NULL OR present.place IS NULL
"""


def universe_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time universe for every historical date."""
    return universe.universe_history(minute_bars(spark, data_dir))


UNIVERSE_HISTORY_SQL = f"SELECT * FROM {_universes_sql(50, _ALL_AS_OF_DATES)}"


def universe_exit_buffer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the universe forward daily, removing members only after five days below the cutoff."""
    return universe.universe_exit_buffer(minute_bars(spark, data_dir))


def return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the universe's daily returns over the last 20 days."""
    return correlation.return_correlation(load_indexed_bars(spark, data_dir), YESTERDAY)


RETURN_CORRELATION_SQL = _correlations_sql(
    _universes_sql(50), BARS, "date BETWEEN DATE '2024-12-21' AND DATE '2025-01-09'"
)


def _build_cross_section(spark: SparkSession, data_dir: str) -> research.CrossSection:
    dataset = Dataset(spark, data_dir)
    return research.cross_section_report(dataset.history(), dataset["live_bars"], TODAY)


_TOP_TEN = f"""(
    WITH liquid AS {_universes_sql(10)}
    SELECT symbol FROM liquid UNION ALL
    (SELECT DISTINCT symbol FROM minute_bars WHERE NOT EXISTS (SELECT 1 FROM liquid) ORDER BY symbol LIMIT 10))"""
_RECENT_SERIES = clean_bars_sql(stitched_bars_sql("2024-12-21"))
_TOP_TEN_DAYS = symbol_days_sql(f"symbol IN {_TOP_TEN}", _RECENT_SERIES)


def cross_section_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last close, volatility and liquidity of the ten most liquid symbols, including live bars."""
    return _build_cross_section(spark, data_dir).summary


CROSS_SECTION_REPORT_SQL = f"""
SELECT symbol, max(close) FILTER (is_latest) AS last_close, stddev_samp(simple_return) * sqrt(252) AS ann_vol,
    avg(dollar_volume) AS avg_daily_dv
FROM (SELECT *, date = max(date) OVER () AS is_latest FROM {panel_returns_sql(_TOP_TEN_DAYS)}) GROUP BY symbol
"""


def cross_section_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation matrix for the symbols in ``cross_section_report``."""
    return _build_cross_section(spark, data_dir).correlations


CROSS_SECTION_CORRELATIONS_SQL = _correlations_sql(_TOP_TEN, _RECENT_SERIES, "true")


def cross_section_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closes on the five latest dates for the symbols in ``cross_section_report``."""
    return _build_cross_section(spark, data_dir).closes


CROSS_SECTION_CLOSES_SQL = f"""
SELECT date, symbol, close FROM {_TOP_TEN_DAYS} QUALIFY dense_rank() OVER (ORDER BY date DESC) <= 5
"""


def momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's price return over the last 20 panel dates."""
    return strategy.compute_momentum(load_indexed_bars(spark, data_dir), YESTERDAY)


MOMENTUM_SQL = f"""
SELECT symbol, {_MOMENTUM} FROM (
    SELECT *, dense_rank() OVER (ORDER BY date DESC) AS age
    FROM {symbol_days_sql("date BETWEEN DATE '2024-12-16' AND DATE '2025-01-09'")})
GROUP BY symbol HAVING momentum IS NOT NULL
"""


def momentum_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-sectional rank and z-score of each symbol's momentum."""
    return strategy.add_rank_and_zscore(momentum(spark, data_dir), "momentum")


MOMENTUM_RANKS_SQL = f"SELECT *, {_rank_zscore_sql('true')} FROM ({MOMENTUM_SQL})"


def rank_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-sectional rank and z-score of each symbol's dollar volume over the lookback."""
    return strategy.add_rank_and_zscore(
        liquidity_stats(spark, data_dir).select("symbol", "dollar_volume"),
        "dollar_volume",
    )


RANK_ZSCORE_SQL = f"SELECT symbol, dollar_volume, {_rank_zscore_sql('true', 'dollar_volume')} FROM ({LIQUIDITY_STATS_SQL})"


def long_short_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute momentum positions and weights for the full 50-symbol universe."""
    rules = strategy.MomentumRules(universe=universe.DEFAULT_RULES)
    signal = strategy.momentum_signal(
        load_indexed_bars(spark, data_dir), YESTERDAY, rules
    )
    return signal.select("symbol", "position", "weight")


LONG_SHORT_WEIGHTS_SQL = (
    f"SELECT symbol, position, weight FROM {_signals_sql(_AS_OF_YESTERDAY, size=50)}"
)


def momentum_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute long and short momentum positions in the 20 most liquid symbols, weighted by dollar volume."""
    return strategy.momentum_signal(load_indexed_bars(spark, data_dir), YESTERDAY)


MOMENTUM_SIGNAL_SQL = f"SELECT * EXCLUDE (as_of) FROM {_signals_sql(_AS_OF_YESTERDAY)}"


def portfolio_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the momentum signal's long and short positions with gross and net exposure."""
    return strategy.portfolio_exposure(momentum_signal(spark, data_dir))


PORTFOLIO_EXPOSURE_SQL = f"""
SELECT CASE position WHEN 1 THEN 'long' ELSE 'short' END AS side,
    {_row_number_sql("position * momentum", "PARTITION BY position")} AS place, symbol, momentum, weight,
    round(sum(abs(weight)) OVER (), 3) AS gross_exposure, round(sum(weight) OVER (), 3) + 0 AS net_exposure
FROM ({MOMENTUM_SIGNAL_SQL}) WHERE position != 0
"""


def momentum_signal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date's momentum signal with its forward return, for use in a backtest."""
    return strategy.momentum_signal_history(minute_bars(spark, data_dir))


MOMENTUM_SIGNAL_HISTORY_SQL = f"""
WITH moves AS {panel_returns_sql(symbol_days_sql())}
SELECT as_of, signal.symbol, momentum, position, weight, later.simple_return AS next_return
FROM {_signals_sql(_ALL_AS_OF_DATES)} signal
LEFT JOIN moves held ON held.symbol = signal.symbol AND held.date = as_of
LEFT JOIN moves later ON later.symbol = signal.symbol AND later.step = held.step + 1
"""


def momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily return, turnover, equity and drawdown of the long-short momentum portfolio, before costs."""
    return strategy.momentum_backtest(minute_bars(spark, data_dir))


MOMENTUM_BACKTEST_SQL = f"""
WITH dates AS (SELECT as_of, row_number() OVER (ORDER BY as_of) AS step FROM {_ALL_AS_OF_DATES}),
held AS MATERIALIZED (SELECT * FROM ({MOMENTUM_SIGNAL_HISTORY_SQL}) JOIN dates USING (as_of) WHERE weight != 0),
changes AS (
    SELECT * FROM held FULL JOIN (SELECT step + 1 AS step, symbol, weight AS earlier FROM held) USING (step, symbol)),
days AS (
    SELECT dates.as_of, count(weight) AS positions, count(weight) - count(next_return) AS unpriced,
        coalesce(sum(weight * next_return), 0) AS portfolio_return,
        sum(abs(coalesce(weight, 0) - coalesce(earlier, 0))) AS turnover
    FROM dates LEFT JOIN changes USING (step) WHERE step >= (SELECT min(step) FROM held) GROUP BY 1)
SELECT *, equity / greatest(max(equity) OVER (ORDER BY as_of), 1) - 1 AS drawdown
FROM (SELECT *, product(1 + portfolio_return) OVER (ORDER BY as_of) AS equity FROM days)
"""


def open_volume_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the negated ten-day rolling correlation of open and volume, with its cross-sectional z-score."""
    return signals.open_volume_signal(Dataset(spark, data_dir)["daily_closes"])


OPEN_VOLUME_SIGNAL_SQL = """
WITH days AS (SELECT *, dense_rank() OVER (ORDER BY date) AS step FROM daily_closes),
signals AS (
    SELECT own.date, own.symbol,
        CASE WHEN count(past.step) = 10 AND min(past.open) < max(past.open) AND min(past.volume) < max(past.volume)
            THEN -corr(past.open, past.volume) END AS signal
    FROM days own LEFT JOIN (SELECT * FROM days WHERE isfinite(open) AND isfinite(volume)) past
        ON past.symbol = own.symbol AND past.step BETWEEN own.step - 9 AND own.step
    GROUP BY 1, 2)
SELECT *, (signal - avg(signal) OVER market) / nullif(stddev_samp(signal) OVER market, 0) AS z_score
FROM signals WINDOW market AS (PARTITION BY date)
"""
