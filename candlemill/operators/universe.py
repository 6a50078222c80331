"""Point-in-time universe selection: the most liquid symbols that pass volatility and rank persistence screens."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.execution import broadcast_if_small
from candlemill.functions import exprs
from candlemill.functions.numbers import CALENDAR_DAYS, annualized
from candlemill.functions.times import day_number, days_before
from candlemill.operators.bars import Bars, get_all_bars, filter_symbols
from candlemill.operators.liquidity import liquidity_sort_order
from candlemill.operators.ordering import top_per_group, rank_top_n
from candlemill.operators.panel import DailyPanel

# Extra lookback days for finding recent dates when the store has gaps.
_LOOKBACK_PADDING_DAYS = 5

_WINDOWS_SCHEMA = pa.schema(
    {
        "as_of": pa.date32(),
        "date": pa.date32(),
        "is_scored": pa.bool_(),
        "is_recent": pa.bool_(),
        "recent_dates": pa.int32(),
    }
)


@dataclass(frozen=True)
class UniverseRules:
    """Eligibility criteria for universe membership.

    Attributes:
        size: Maximum number of members.
        lookback_days: Volume and volatility are measured over the as-of date and this many preceding days.
        persistence_days: Number of most recent dates on which a member must rank in the top ``pool_size`` of
            all symbols. A value of one or less disables the check.
        min_volatility: Minimum annualized standard deviation of daily log returns, used to exclude pegged assets.
            A value of zero or less disables the screen.
    """

    size: int = 50
    lookback_days: int = 20
    persistence_days: int = 5
    min_volatility: float = 0.20

    @property
    def pool_size(self) -> int:
        """Size of the candidate pool: 1.5 times ``size``, rounded down."""
        return self.size * 3 // 2

    @property
    def reach_days(self) -> int:
        """Maximum number of days before the as-of date that can affect the result."""
        return self.lookback_days + self.persistence_days + _LOOKBACK_PADDING_DAYS

    def passes_screen(self, volatility_expr: str) -> str:
        """Build the SQL predicate for the volatility screen. Null volatility fails unless the screen is disabled."""
        return (
            "true"
            if self.min_volatility <= 0
            else f"coalesce({volatility_expr} >= {self.min_volatility}D, false)"
        )


DEFAULT_RULES = UniverseRules()


def build_universe_panel(
    bars: Bars,
    as_of: date,
    rules: UniverseRules = DEFAULT_RULES,
    at_least_days: int = 1,
) -> DailyPanel:
    """Build the daily panel needed for the ``as_of`` universe, spanning a minimum of ``at_least_days`` days."""
    return DailyPanel.from_bars(
        bars, days_before(as_of, max(rules.reach_days, at_least_days - 1)), as_of
    )


def _build_lookback_windows(
    panel: DailyPanel, as_of_days: Sequence[int], rules: UniverseRules
) -> DataFrame:
    """Map each as-of date to the panel dates in its lookback, flagged for scoring and for the persistence check."""
    rows = []
    for as_of in as_of_days:
        dates = panel.calendar_between(as_of - rules.reach_days, as_of)
        recent_dates = (
            dates[-rules.persistence_days :] if rules.persistence_days > 1 else []
        )
        for day in dates:
            flags = {
                "is_scored": day >= as_of - rules.lookback_days,
                "is_recent": day in recent_dates,
            }
            if any(flags.values()):
                rows.append(
                    {
                        "as_of": as_of,
                        "date": day,
                        **flags,
                        "recent_dates": len(recent_dates),
                    }
                )
    return panel.lookup(pa.Table.from_pylist(rows, _WINDOWS_SCHEMA))


def daily_leaders(panel: DailyPanel, rules: UniverseRules) -> DataFrame:
    """Rank all symbols by liquidity and return the top ``rules.pool_size`` for each date."""
    leaders = top_per_group(
        panel.days, ["date"], liquidity_sort_order(), rules.pool_size, "daily_rank"
    )
    return leaders.selectExpr("date", "symbol", "daily_rank")


def compute_universes(
    panel: DailyPanel, as_of_days: Sequence[int], rules: UniverseRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the members for each day number: ``as_of``, ``symbol``, ``place`` and lookback ``dollar_volume``.

    All dates are computed in one pass. Each symbol-day is joined to the as-of dates whose window contains it,
    which prevents look-ahead bias. Both ranking steps are top-k selections applied before a shuffle.
    """
    leaders = broadcast_if_small(
        daily_leaders(panel, rules), rules.pool_size * len(panel.calendar)
    )
    # Include a return only if its previous close is also within the lookback window.
    stddev_expr = f"stddev_samp(if(previous_date >= date_sub(as_of, {rules.lookback_days}), log_return, NULL))"
    candidates = (
        panel.returns()
        .join(leaders, ["date", "symbol"], "left")
        .join(_build_lookback_windows(panel, as_of_days, rules), "date")
        .groupBy("as_of", "symbol")
        .agg(
            *exprs(
                "sum(if(is_scored, dollar_volume, NULL)) AS dollar_volume",
                f"{annualized(stddev_expr, CALENDAR_DAYS)} AS ann_vol",
                "count_if(is_recent AND daily_rank IS NOT NULL) = max(recent_dates) AS persists",
            )
        )
        .filter(f"dollar_volume IS NOT NULL AND {rules.passes_screen('ann_vol')}")
    )
    pool = top_per_group(
        candidates, ["as_of"], liquidity_sort_order(), rules.pool_size, "pool_place"
    )
    members = top_per_group(
        pool.filter("persists"), ["as_of"], liquidity_sort_order(), rules.size
    )
    return members.selectExpr("as_of", "symbol", "place", "dollar_volume")


def get_universe_as_of(
    panel: DailyPanel, as_of: date, rules: UniverseRules = DEFAULT_RULES
) -> DataFrame:
    """Return the members for one date: ``place``, ``symbol`` and lookback ``dollar_volume``."""
    return compute_universes(panel, [day_number(as_of)], rules).selectExpr(
        "place", "symbol", "dollar_volume"
    )


def get_member_symbols(
    panel: DailyPanel, as_of: date, rules: UniverseRules = DEFAULT_RULES
) -> list[str]:
    """Collect the member symbols (at most ``rules.size``) into a sorted list for predicate pushdown."""
    return sorted(
        row.symbol for row in get_universe_as_of(panel, as_of, rules).collect()
    )


def build_universe(
    bars: Bars, as_of: date, rules: UniverseRules = DEFAULT_RULES
) -> DataFrame:
    """Build the universe for one date from minute bars. It may have fewer than ``rules.size`` members."""
    return get_universe_as_of(build_universe_panel(bars, as_of, rules), as_of, rules)


def universe_history(bars: Bars, rules: UniverseRules = DEFAULT_RULES) -> DataFrame:
    """Compute the point-in-time universe for every date with bars, without look-ahead or survivorship bias."""
    panel = DailyPanel.from_bars(bars)
    return compute_universes(panel, panel.calendar, rules)


def volatility_screen(
    bars: Bars, as_of: date, rules: UniverseRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each symbol's volatility over the lookback window and whether it ``passes`` the volatility screen."""
    return (
        DailyPanel.from_bars(bars, days_before(as_of, rules.lookback_days), as_of)
        .returns()
        .groupBy("symbol")
        .agg(
            *exprs(f"{annualized('stddev_samp(log_return)', CALENDAR_DAYS)} AS ann_vol")
        )
        .selectExpr("*", f"{rules.passes_screen('ann_vol')} AS passes")
    )


def rank_persistence(
    bars: Bars, as_of: date, rules: UniverseRules = DEFAULT_RULES
) -> DataFrame:
    """Return symbols in the top ``rules.pool_size`` throughout the persistence window, with best and worst rank."""
    panel = build_universe_panel(bars, as_of, rules)
    recent_dates = panel.calendar[-max(rules.persistence_days, 1) :]
    return (
        daily_leaders(panel, rules)
        .filter(F.unix_date("date").isin(recent_dates))
        .groupBy("symbol")
        .agg(
            *exprs(
                "count(*) AS dates",
                "min(daily_rank) AS best_rank",
                "max(daily_rank) AS worst_rank",
            )
        )
        .filter(f"dates = {len(recent_dates)}")
        .drop("dates")
    )


def universe_coverage(
    history: Bars, as_of: date, rules: UniverseRules = DEFAULT_RULES
) -> DataFrame:
    """Return each member's first and last stored date, with members numbered in symbol order."""
    members = get_member_symbols(
        build_universe_panel(history, as_of, rules), as_of, rules
    )
    date_ranges = (
        filter_symbols(get_all_bars(history), members)
        .groupBy("symbol")
        .agg(*exprs("min(file_date) AS first_date", "max(file_date) AS last_date"))
    )
    return rank_top_n(date_ranges, ["symbol"], rules.size).withColumnRenamed(
        "place", "member_no"
    )


def universe_turnover(
    previous_universe: DataFrame, current_universe: DataFrame
) -> DataFrame:
    """Return the symbols that were 'added' or 'removed' between two universes."""
    return (
        previous_universe.selectExpr("symbol", "'removed' AS change")
        .unionByName(current_universe.selectExpr("symbol", "'added' AS change"))
        .groupBy("symbol")
        .agg(*exprs("if(min(change) = max(change), min(change), NULL) AS change"))
        .filter("change IS NOT NULL")
    )


def _iter_daily_members(
    batches: Iterator[pa.RecordBatch], rules: UniverseRules
) -> Iterator[pa.RecordBatch]:
    """Yield each date's members from date-ordered rows of ``leaders`` and ``entrants``."""
    member_since: dict[str, int] = {}
    recent_leaders: deque[set[str]] = deque(maxlen=max(rules.persistence_days, 1))
    output_schema = pa.schema(
        {"date": pa.date32(), "symbol": pa.string(), "member_since": pa.date32()}
    )
    for daily_row in (row for batch in batches for row in batch.to_pylist()):
        recent_leaders.append(set(daily_row["leaders"]))
        for symbol in member_since.keys() - set().union(*recent_leaders):
            del member_since[symbol]
        candidates = [
            symbol for symbol in daily_row["entrants"] if symbol not in member_since
        ]
        member_since.update(
            dict.fromkeys(
                candidates[: rules.size - len(member_since)], daily_row["day_no"]
            )
        )
        columns = [
            [daily_row["day_no"]] * len(member_since),
            list(member_since),
            list(member_since.values()),
        ]
        yield pa.record_batch(columns, schema=output_schema)


def universe_exit_buffer(bars: Bars, rules: UniverseRules = DEFAULT_RULES) -> DataFrame:
    """Compute membership with an exit buffer to reduce turnover: ``date``, ``symbol`` and ``member_since``.

    A member is removed only after ranking outside the pool on ``persistence_days`` consecutive dates.
    Vacancies go to that date's highest-ranked non-members, which never displace existing members.

    Each date depends on the previous one, so the final step runs sequentially in date order. Upstream ranking
    and screening run in parallel and produce one row per date with at most ``pool_size + size`` symbols,
    regardless of input size. The sequential step only tracks current membership.
    """
    panel = DailyPanel.from_bars(bars)
    entrants = compute_universes(panel, panel.calendar, rules).selectExpr(
        "as_of AS date", "symbol", "place"
    )
    daily_rankings = (
        daily_leaders(panel, rules)
        .unionByName(entrants, allowMissingColumns=True)
        .groupBy(*exprs("unix_date(date) AS day_no"))
        .agg(
            *exprs(
                "collect_list(symbol) FILTER (WHERE daily_rank IS NOT NULL) AS leaders",
                "sort_array(collect_list(struct(place, symbol)) FILTER (WHERE place IS NOT NULL)).symbol AS entrants",
            )
        )
    )
    return (
        daily_rankings.repartition(1)
        .sortWithinPartitions("day_no")
        .mapInArrow(
            lambda batches: _iter_daily_members(batches, rules),
            "date DATE, symbol STRING, member_since DATE",
        )
    )
