"""Standalone streaming jobs on the feed: all ticks, closed bars, current bars and a rolling buffer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from candlemill.execution import prepare_lookup
from candlemill.functions import exprs
from candlemill.functions.times import DAY_MINUTES, utc_date
from candlemill.operators.ordering import top_per_group
from candlemill.schemas import (
    BAR_FIELDS,
    BOOLEAN,
    DATE,
    FEED_MESSAGES,
    LONG,
    STRING,
    TICKS,
    schema,
)
from candlemill.sources.feed import decode_closed_ticks, decode_ticks, parse_messages
from candlemill.sources.files import Folder
from candlemill.sources.tables import VersionedTable
from candlemill.streaming.runner import start_parquet_sink, start_foreach_batch

PARSED_MESSAGES = StructType([*FEED_MESSAGES, *TICKS[1:], *schema(is_valid=BOOLEAN)])
CLOSED_TICKS = schema(seq=LONG, symbol=STRING, **BAR_FIELDS)
DATED_CLOSED_TICKS = schema(seq=LONG, symbol=STRING, date=DATE, **BAR_FIELDS)


def parse_for_storage(messages: DataFrame) -> DataFrame:
    """Parse messages, keeping the raw payload only for rejected ones, which have no other usable content."""
    return parse_messages(messages).withColumn(
        "payload", F.expr("if(is_valid, NULL, payload)")
    )


def latest_ticks(ticks: DataFrame, greatest: Sequence[str] = ()) -> DataFrame:
    """Return the latest tick per symbol by arrival order. Ticks are snapshots, so nothing is summed.

    Columns listed in ``greatest`` take their maximum over all of the symbol's ticks instead.
    """
    tick_expr = f"max_by(struct({', '.join(name for name in ticks.columns if name not in greatest)}), seq) AS tick"
    max_exprs = (f"max({name}) AS {name}" for name in greatest)
    return (
        ticks.groupBy("symbol")
        .agg(*exprs(tick_expr, *max_exprs))
        .select("tick.*", *greatest)
    )


def start_tick_stream(
    messages: DataFrame, symbols: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Write all ticks for the subscribed ``symbols``, with all rejected messages in a separate partition."""
    subscribed = prepare_lookup(
        symbols.selectExpr("symbol", "true AS is_subscribed").distinct()
    )
    filtered = (
        parse_for_storage(messages)
        .join(subscribed, "symbol", "left")
        .filter("is_subscribed OR NOT is_valid")
    )
    return start_parquet_sink(
        filtered.selectExpr(*PARSED_MESSAGES.names), "is_valid", location, interval
    )


def read_parsed_messages(spark: SparkSession, location: str) -> DataFrame:
    """Read the ``start_tick_stream`` output. Split it with ``filter_valid_ticks`` and ``filter_rejected_messages``."""
    return Folder(spark, f"{location}/table").read_parquet(PARSED_MESSAGES)


def start_closed_bar_stream(
    messages: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Append every closed tick, replays included, to a table partitioned by the UTC date of its bar."""
    closed_ticks = decode_closed_ticks(messages).selectExpr(
        "*", f"{utc_date('open_time')} AS date"
    )
    return start_parquet_sink(closed_ticks, "date", location, interval)


def read_closed_bars(spark: SparkSession, location: str) -> DataFrame:
    """Read the ``start_closed_bar_stream`` output. Filtering on ``date`` prunes partitions."""
    return Folder(spark, f"{location}/table").read_parquet(DATED_CLOSED_TICKS)


def current_bar_table(spark: SparkSession, location: str) -> VersionedTable:
    """Return the table maintained by ``start_current_bar_stream``."""
    return VersionedTable(spark, location, TICKS)


def start_current_bar_stream(
    messages: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of each symbol's most recently received tick, open or closed."""
    table = current_bar_table(messages.sparkSession, location)
    current_bars = latest_ticks(decode_ticks(messages))
    return start_foreach_batch(
        current_bars,
        lambda bars, batch_id: table.replace(bars),
        location,
        interval,
        "complete",
    )


class IntradayBuffer:
    """Rolling buffer of each symbol's last ``length`` closed ticks, by arrival order rather than bar time.

    Each micro-batch appends a partition with only its own ticks. Once there are ``merge_every`` partitions, they are
    compacted and trimmed to ``length``, so the table stays small without being rewritten for every batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        length: int = DAY_MINUTES,
        merge_every: int = 30,
    ):
        self._table = VersionedTable(
            spark, location, StructType([*CLOSED_TICKS, *schema(batch=LONG)]), "batch"
        )
        self._location = location
        self._length = length
        self._merge_every = merge_every

    def start(self, messages: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Keep the buffer up to date from the feed."""
        return start_foreach_batch(
            decode_closed_ticks(messages), self._push, self._location, interval
        )

    def read(self) -> DataFrame:
        """Return the buffer as of the last completed micro-batch. Safe to call while the stream is running."""
        return self._newest(self._table.read())

    def _newest(self, ticks: DataFrame) -> DataFrame:
        return top_per_group(
            ticks, ["symbol"], [F.desc("seq")], self._length
        ).selectExpr(*CLOSED_TICKS.names)

    def _push(self, closed_ticks: DataFrame, batch_id: int) -> None:
        version = self._table.version()
        batch_expr = f"{batch_id}L AS batch"
        last_batch_id = max(map(int, version.folders), default=-1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"The stream is at batch {batch_id} but its buffer at {last_batch_id}; was it reset?"
            )
        if batch_id == last_batch_id:
            return
        if len(version.folders) < self._merge_every:
            new_ticks = self._newest(closed_ticks).selectExpr("*", batch_expr)
            self._table.replace_where(
                new_ticks, f"batch = {batch_id}", [batch_id], version
            )
        else:
            compacted = self._newest(
                closed_ticks.unionByName(self._table.read().drop("batch"))
            )
            self._table.replace(compacted.selectExpr("*", batch_expr))
