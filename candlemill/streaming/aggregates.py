"""Streaming aggregations over the feed: resampled bars and feed coverage metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from candlemill.execution import cached
from candlemill.functions import exprs
from candlemill.functions.times import bucket_start, period_index, utc_date
from candlemill.operators.ordering import first_per_key
from candlemill.operators.rollups import resample
from candlemill.schemas import BAR_KEY, LONG, RESAMPLED_BARS, TIMESTAMP, schema
from candlemill.sources.feed import decode_closed_ticks, parse_messages
from candlemill.sources.tables import AppendLog, VersionedTable
from candlemill.streaming.runner import start_foreach_batch
from candlemill.streaming.ticks import CLOSED_TICKS

_COVERAGE_SCHEMA = schema(
    hour=TIMESTAMP, messages=LONG, rejected=LONG, symbols=LONG, closed_bars=LONG
)

# HyperLogLog sketches with 2^14 registers take a few kilobytes and have a standard error of 0.8 percent.
_SKETCH_BITS = 14
# Time span of each partition. A micro-batch rewrites only the affected partitions.
_PARTITION_MINUTES = 180


def live_resampled_table(spark: SparkSession, location: str) -> VersionedTable:
    """Return the table maintained by ``start_resampling``."""
    return VersionedTable(
        spark,
        location,
        RESAMPLED_BARS[1:],
        period_index("open_time", _PARTITION_MINUTES),
    )


def start_resampling(
    messages: DataFrame,
    location: str,
    width_minutes: int = 30,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that resamples each minute's first closed tick into bars of ``width_minutes``.

    Each batch recomputes only the affected buckets from the ticks logged for their days. Late bars therefore
    still update their bucket, and replayed bars and retried batches are not double-counted.
    """
    table = live_resampled_table(messages.sparkSession, location)
    bucket_expr = bucket_start("open_time", width_minutes)
    tick_log = AppendLog(
        messages.sparkSession,
        f"{location}/minutes",
        CLOSED_TICKS,
        utc_date(bucket_expr),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            tick_log.append(batch_df)
            bucket_keys = batch_df.selectExpr("symbol", f"{bucket_expr} AS bucket")
            bounds = bucket_keys.selectExpr(
                f"collect_set(string({utc_date('bucket')}))", "unix_micros(min(bucket))"
            )
            days, start_micros = bounds.first()
            if not days:
                return
            affected_ticks = (
                tick_log.entries(days)
                .filter(f"open_time >= timestamp_micros({start_micros})")
                .selectExpr("*", f"{bucket_expr} AS bucket")
                .join(bucket_keys.distinct(), bucket_keys.columns, "left_semi")
            )
            first_ticks = first_per_key(affected_ticks, [*BAR_KEY, "bucket"], ["seq"])
            table.upsert(resample(first_ticks, [width_minutes]), BAR_KEY)

    return start_foreach_batch(
        decode_closed_ticks(messages), process_batch, location, interval
    )


def feed_coverage(messages: DataFrame) -> DataFrame:
    """Count total and rejected messages, and estimate distinct symbols and closed bars, per UTC arrival hour."""

    def approx_distinct_if(value_expr: str, condition: str) -> str:
        return f"hll_sketch_estimate(hll_sketch_agg(if({condition}, {value_expr}, NULL), {_SKETCH_BITS}))"

    return (
        parse_messages(messages)
        .groupBy(*exprs(f"{bucket_start('received_at', 60)} AS hour"))
        .agg(
            *exprs(
                "count(*) AS messages",
                "count_if(NOT is_valid) AS rejected",
                f"{approx_distinct_if('xxhash64(symbol)', 'is_valid')} AS symbols",
                f"{approx_distinct_if('xxhash64(symbol, open_time)', 'is_valid AND is_closed')} AS closed_bars",
            )
        )
    )


def _coverage_table(spark: SparkSession, location: str) -> VersionedTable:
    return VersionedTable(spark, location, _COVERAGE_SCHEMA, utc_date("hour"))


def read_feed_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Read the ``feed_coverage`` metrics for all messages processed by ``start_feed_coverage``."""
    return _coverage_table(spark, location).read()


def start_feed_coverage(
    messages: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that tracks hourly feed coverage to help detect missing symbols and bars.

    Spark's state store retains every hour's sketches, a few kilobytes each, so late messages are always counted.
    """
    table = _coverage_table(messages.sparkSession, location)
    coverage = feed_coverage(messages)
    return start_foreach_batch(
        coverage,
        lambda batch_df, batch_id: table.upsert(batch_df, ["hour"]),
        location,
        interval,
        "update",
    )
