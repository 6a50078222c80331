"""History inventory: a small metadata table of the stored days and their ``open_time`` ranges.

History is partitioned by source archive date, which may differ from a bar's open date. A time filter therefore
cannot be mapped directly to a range of partitions, so the inventory is used to identify the partitions to read.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions import exprs
from candlemill.functions.times import DAY_MINUTES, period_index, time_span


def build_day_inventory(history: DataFrame) -> DataFrame:
    """Compute the row count, min and max ``open_time``, and number of missing minutes per stored symbol-day.

    Minutes are counted exactly using bitmaps, so only one row per symbol-day and input partition is shuffled.
    """
    minute_of_day = (
        f"{period_index('open_time', 1)} - unix_date(file_date) * {DAY_MINUTES}L"
    )
    hourly_counts = (
        f"bit_count(bit_or(if(hour = {hour}, minute_bit, 0L)))" for hour in range(24)
    )
    return (
        history.selectExpr(
            "symbol", "file_date", "open_time", f"{minute_of_day} AS minute"
        )
        .selectExpr(
            "*",
            "if(minute >= 0, minute div 60, -1) AS hour",
            "shiftleft(1L, int(minute % 60)) AS minute_bit",
        )
        .groupBy("symbol", "file_date")
        .agg(
            *exprs(
                "count(*) AS num_rows",
                "min(open_time) AS first_time",
                "max(open_time) AS last_time",
                f"{DAY_MINUTES}L - ({' + '.join(hourly_counts)}) AS missing_minutes",
            )
        )
    )


def find_overlapping_days(
    inventory: DataFrame, first: int | None, last: int | None
) -> list[date]:
    """Return the dates of partitions that may contain bars opening on day numbers ``first`` through ``last``."""
    start, end = time_span(first, last)
    overlapping = inventory.filter(f"last_time >= {start} AND first_time <= {end}")
    return overlapping.selectExpr("sort_array(collect_set(file_date))").first()[0]


@dataclass(frozen=True)
class IndexedBars:
    """A table of bars with its inventory and the dates for which that inventory may be stale."""

    bars: DataFrame
    inventory: DataFrame
    changed_days: Collection[date] = ()

    def read(self) -> DataFrame:
        """Return all bars."""
        return self.bars

    def covering(self, first: int | None, last: int | None) -> DataFrame:
        """Read the date partitions containing all bars that open on day numbers ``first`` through ``last``."""
        file_dates = [
            *find_overlapping_days(self.inventory, first, last),
            *self.changed_days,
        ]
        return self.bars.filter(F.col("file_date").isin(file_dates))
