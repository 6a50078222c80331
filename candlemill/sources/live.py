"""A store's live tier: feed data partitioned by day, with configurable retention."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candlemill import schemas
from candlemill.execution import empty_frame
from candlemill.functions import exprs
from candlemill.functions.times import (
    date_sort_key,
    days_before,
    in_date_range,
    period_index,
    utc_date,
)
from candlemill.operators.ordering import first_per_key
from candlemill.schemas import (
    BAR_COLUMNS,
    BAR_FIELDS,
    BAR_KEY,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    schema,
)
from candlemill.sources.files import DateWatermark
from candlemill.sources.tables import AppendLog, VersionedTable

# ``arrival`` is the feed's seq for source 'feed'. For 'fill' and 'refill' it is the request ID, and ``row_no`` is the
# position within the page. ``landed_at`` is only set for 'refill' rows, which come from late-arriving pages.
LOGGED_BARS = schema(
    symbol=STRING,
    source=STRING,
    landed_at=TIMESTAMP,
    arrival=LONG,
    row_no=INT,
    **BAR_FIELDS,
)
# Per-symbol state: the latest tick and the maximum close time across all closed ticks.
FEED_STATE = StructType([*schemas.TICKS, *schema(closed_until=TIMESTAMP)])


class RetentionLog(AppendLog):
    """A log partitioned by the UTC date of ``time_column``. Days before the cutoff are neither read nor written."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        time_column: str,
        cutoff: DateWatermark,
    ):
        super().__init__(spark, location, schema, utc_date(time_column))
        self._time, self._kept_from = time_column, cutoff

    def days(self) -> list[str]:
        """List the dates that have rows and have not expired."""
        cutoff = self._kept_from.get()
        return [
            day
            for day in super().days()
            if cutoff is None or date_sort_key(day) >= date_sort_key(cutoff)
        ]

    def append(self, df: DataFrame, is_laid_out: bool = False) -> None:
        """Append rows, dropping any that belong to an expired day."""
        super().append(
            df.filter(in_date_range(self._time, self._kept_from.get())), is_laid_out
        )

    def retire_released(self) -> None:
        """Mark the files this instance wrote for expired days for deletion, after a grace period for readers."""
        expired_partitions = (
            f"day={day}" for day in set(super().days()).difference(self.days())
        )
        self._folder.retire(
            f"{partition}/{run}"
            for partition in expired_partitions
            for run in self._folder.names(partition)
        )


class LiveTier:
    """Storage for closed bars by day, each symbol's current bar, gaps, rejected messages and backfill page bars."""

    def __init__(
        self, spark: SparkSession, location: str, seed: DataFrame | None = None
    ):
        self._today = DateWatermark(spark, f"{location}/days")
        self._kept_from = DateWatermark(spark, f"{location}/kept_from")
        self._seed = empty_frame(spark, schemas.LIVE_BARS) if seed is None else seed
        self.current = VersionedTable(spark, f"{location}/current", FEED_STATE)
        self.bars = RetentionLog(
            spark, f"{location}/bars", LOGGED_BARS, "open_time", self._kept_from
        )
        self.gaps = RetentionLog(
            spark, f"{location}/gaps", schemas.GAPS, "gap_end", self._kept_from
        )
        self.rejects = RetentionLog(
            spark,
            f"{location}/rejects",
            schemas.FEED_MESSAGES,
            "received_at",
            self._kept_from,
        )
        self.pages = RetentionLog(
            spark, f"{location}/pages", LOGGED_BARS, "open_time", self._kept_from
        )
        self._logs = self.bars, self.gaps, self.rejects, self.pages

    def today(self) -> date | None:
        """Return the intraday tier's current date, or None before the first rollover."""
        return self._today.get()

    def roll_over(self, day: date, retention_days: int | None = None) -> None:
        """Reset the intraday tier for a new day, keeping the current bars. Rolling over to an earlier day is a no-op.

        The last ``retention_days`` closed days (all of them if None) stay readable by date. Earlier days expire: a job
        deletes the files it wrote after a grace period for readers, and ``unused_paths`` lists the rest.
        """
        self._today.advance(day)
        if retention_days is not None and self._kept_from.advance(
            days_before(day, retention_days)
        ):
            for log in self._logs:
                log.retire_released()

    def is_released(self, day: date) -> bool:
        """Return whether a day's closed bars have expired."""
        return day < (self._kept_from.get() or day)

    def closed_bars(self, days: Collection[date] | None = None) -> DataFrame:
        """Deduplicate bars by symbol and minute, preferring the first closed tick, then first fill, then first refill."""
        precedence = exprs(
            "source != 'feed'", "source != 'fill'", "landed_at", "arrival", "row_no"
        )
        return first_per_key(self.bars.entries(days), BAR_KEY, precedence).drop(
            "arrival", "row_no"
        )

    def read(self, day: date | None = None) -> DataFrame:
        """Read the closed bars for ``day`` (default: today) as tier 'intraday' and the latest ticks as 'current'."""
        day = day or self.today()
        live_bars = self._seed.filter(
            f"tier = 'current' OR {in_date_range('open_time', day, day)}"
        )
        if self.current.exists():
            current_bars = self.current.read().selectExpr(
                "symbol", "'current' AS tier", "seq AS row_no", *BAR_COLUMNS
            )
            live_bars = current_bars.unionByName(
                live_bars.join(current_bars, ["symbol", "tier"], "left_anti")
            )
        if self.bars.exists():
            closed_bars = self.closed_bars(None if day is None else [day])
            row_no_expr = f"{period_index('open_time', 1)} AS row_no"
            live_bars = live_bars.unionByName(
                closed_bars.selectExpr(
                    "symbol", "'intraday' AS tier", row_no_expr, *BAR_COLUMNS
                )
            )
        return live_bars

    def holdings(self) -> DataFrame:
        """Summarize retained data through the end of today: the ``records`` count and time range by ``kind`` and symbol.

        The kinds are 'intraday', 'current', 'gap' and 'rejected'. Rejected messages have an empty symbol.
        """
        records = (
            self.closed_bars()
            .selectExpr("'intraday' AS kind", "symbol", "open_time AS time")
            .union(self.current.read().selectExpr("'current'", "symbol", "open_time"))
            .union(self.gaps.read().selectExpr("'gap'", "symbol", "gap_end"))
            .union(
                self.rejects.entries()
                .dropDuplicates(["seq"])
                .selectExpr("'rejected'", "''", "received_at")
            )
        )
        aggregations = exprs(
            "count(*) AS records", "min(time) AS oldest", "max(time) AS newest"
        )
        return (
            records.filter(in_date_range("time", last=self.today()))
            .groupBy("kind", "symbol")
            .agg(*aggregations)
        )

    def unused_paths(self) -> list[str]:
        """List paths not needed for reads or recovery: expired days, compacted appends and superseded current bars."""
        components = self.current, *self._logs, self._today, self._kept_from
        return [path for component in components for path in component.unused_paths()]
