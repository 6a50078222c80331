"""Detect dead connections by alerting on symbols that have stopped receiving bars."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from candlemill.execution import cached
from candlemill.functions import exprs
from candlemill.functions.times import utc_date
from candlemill.operators.ordering import add_preceding_max
from candlemill.operators.quality import MAX_STALENESS
from candlemill.schemas import BOOLEAN, LONG, STRING, TIMESTAMP, schema
from candlemill.sources.feed import parse_messages
from candlemill.sources.tables import AppendLog, VersionedTable
from candlemill.streaming.runner import start_foreach_batch

ALERTS = schema(symbol=STRING, last_bar=TIMESTAMP, resumed_at=TIMESTAMP, age_ms=LONG)

_LATEST_BARS = schema(
    symbol=STRING, last_bar=TIMESTAMP, age_ms=LONG, is_stalled=BOOLEAN
)


def _age_ms_expr(now_micros: str | int) -> str:
    return f"({now_micros} - unix_micros(last_bar)) div 1000 AS age_ms"


class StallAlerts:
    """Opens an alert when a symbol's latest bar is older than ``max_staleness`` and closes it when a newer bar arrives.

    Staleness is measured in feed time: any message, even a malformed one, advances the clock for all symbols. Replays
    and late ticks for older bars do not close alerts, and a symbol that has never appeared in the feed has no alert.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        max_staleness: timedelta = MAX_STALENESS,
    ):
        self._location = location
        self._is_stalled = f"age_ms > {max_staleness // timedelta(milliseconds=1)}"
        self._newest = VersionedTable(spark, f"{location}/newest", _LATEST_BARS)
        self._closed = AppendLog(
            spark, f"{location}/closed", ALERTS, utc_date("resumed_at")
        )

    def start(self, messages: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Keep the alerts up to date from the feed."""
        parsed = parse_messages(messages).select(
            "seq", "received_at", "symbol", "open_time", "is_valid"
        )
        return start_foreach_batch(parsed, self._watch, self._location, interval)

    def open(self) -> DataFrame:
        """Return the alerts for currently stalled symbols, with the age of each symbol's latest bar."""
        stalled = self._newest.read().filter("is_stalled")
        return stalled.selectExpr(
            "symbol", "last_bar", "timestamp(NULL) AS resumed_at", "age_ms"
        )

    def read(self) -> DataFrame:
        """Return all open and closed alerts, without duplicates."""
        open_alerts = self.open()
        closed_alerts = self._closed.read()
        return open_alerts.join(
            closed_alerts, ["symbol", "last_bar"], "left_anti"
        ).unionByName(closed_alerts)

    def _watch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            now_micros, row_count = batch.selectExpr(
                "unix_micros(max(received_at))", "count(*)"
            ).first()
            if not row_count:
                return
            prev_bars = self._newest.read().selectExpr(
                "symbol", "last_bar AS open_time"
            )
            ticks = batch.filter("is_valid").unionByName(
                prev_bars, allowMissingColumns=True
            )
            new_bar_arrivals = (
                add_preceding_max(
                    ticks, "symbol", "seq", "open_time", "last_bar", size=row_count
                )
                .filter("open_time > last_bar")
                .selectExpr(
                    "symbol",
                    "last_bar",
                    "received_at AS resumed_at",
                    _age_ms_expr("unix_micros(received_at)"),
                )
            )
            self._closed.append(new_bar_arrivals.filter(self._is_stalled))
            latest_bars = (
                ticks.groupBy("symbol")
                .agg(*exprs("max(open_time) AS last_bar"))
                .selectExpr("*", _age_ms_expr(now_micros))
            )
            self._newest.replace(
                latest_bars.selectExpr("*", f"{self._is_stalled} AS is_stalled")
            )
