"""Queries that run a streaming job over all available data and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlemill.functions import exprs
from candlemill.functions.times import utc_date
from candlemill.operators.coverage import stored_symbols
from candlemill.operators.stitching import load_series
from candlemill.plans import bootstrap
from candlemill.queries.snapshot import TODAY, create_empty_store, create_seeded_store
from candlemill.queries.sql_parts import (
    BAR_SELECT_LIST,
    FIRST_CLOSED_TICKS,
    OHLCV,
    OPEN_DATE,
    TAKER_SUMS,
    TICKS,
    VWAP,
    bucket_start_sql,
    live_daily_bars_sql,
    page_bars_sql,
    upsert_provisional_sql,
)
from candlemill.schemas import LONG, STRING, TIMESTAMP, schema
from candlemill.session import new_work_dir
from candlemill.sources.dataset import Dataset
from candlemill.sources.feed import filter_valid_ticks
from candlemill.sources.tables import AppendLog
from candlemill.streaming import (
    aggregates,
    closes,
    deployment,
    gaps,
    live,
    stalls,
    ticks,
)
from candlemill.streaming.runner import await_all


def stream_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed stream and return the valid ticks for the stored symbols."""
    dataset = Dataset(spark, data_dir)
    location = new_work_dir(spark, "ticks")
    ticks.start_tick_stream(
        dataset.stream("feed_messages"),
        stored_symbols(dataset["minute_bars"]),
        location,
    ).awaitTermination()
    return filter_valid_ticks(ticks.read_parsed_messages(spark, location))


STREAM_TICKS_SQL = (
    f"SELECT * FROM {TICKS} WHERE symbol IN (SELECT symbol FROM minute_bars)"
)


def stream_current_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest tick for each symbol."""
    location = new_work_dir(spark, "current-bars")
    ticks.start_current_bar_stream(
        Dataset(spark, data_dir).stream("feed_messages"), location
    ).awaitTermination()
    return (
        ticks.current_bar_table(spark, location)
        .read()
        .selectExpr("symbol", "* EXCEPT (symbol)")
    )


STREAM_CURRENT_BAR_SQL = f"""
SELECT symbol, * EXCLUDE (symbol) FROM {TICKS} QUALIFY seq = max(seq) OVER (PARTITION BY symbol)
"""


def stream_closed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every closed bar from the feed to a table and return the table."""
    location = new_work_dir(spark, "closed-bars")
    ticks.start_closed_bar_stream(
        Dataset(spark, data_dir).stream("feed_messages"), location
    ).awaitTermination()
    return ticks.read_closed_bars(spark, location)


STREAM_CLOSED_BARS_SQL = f"SELECT seq, symbol, {OPEN_DATE} AS date, {BAR_SELECT_LIST} FROM {TICKS} WHERE is_closed"


def stream_intraday_buffer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling buffer of the last 1,440 closed bars per symbol."""
    buffer = ticks.IntradayBuffer(spark, new_work_dir(spark, "buffer"))
    buffer.start(Dataset(spark, data_dir).stream("feed_messages")).awaitTermination()
    return buffer.read()


STREAM_INTRADAY_BUFFER_SQL = f"""
SELECT seq, symbol, {BAR_SELECT_LIST} FROM {TICKS} WHERE is_closed
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY seq DESC) <= 1440
"""


def stream_gap_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect time gaps in each symbol's closed bars."""
    store = create_empty_store(spark)
    gaps.start_gap_detection(
        store, Dataset(spark, data_dir).stream("feed_messages")
    ).awaitTermination()
    return store.live.gaps.read()


STREAM_GAP_DETECT_SQL = f"""
SELECT *, (epoch_ms(gap_end) - epoch_ms(gap_start)) // 60000 AS missing_bars FROM (
    SELECT seq, symbol, max(close_time) OVER earlier + INTERVAL 1 MILLISECOND AS gap_start, open_time AS gap_end
    FROM {TICKS} WHERE is_closed
    WINDOW earlier AS (PARTITION BY symbol ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
WHERE gap_end > gap_start
"""


def stream_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's closed bars with gaps filled from backfill pages."""
    dataset = Dataset(spark, data_dir)
    store = create_empty_store(spark)
    gaps.start_gap_filling(
        store, dataset.stream("feed_messages"), dataset.stream("rest_pages")
    ).awaitTermination()
    return store.live.closed_bars().drop("landed_at")


STREAM_GAP_FILL_SQL = f"""
SELECT symbol, source, {BAR_SELECT_LIST} FROM (
    SELECT symbol, 'feed' AS source, seq AS arrival, 0 AS row_no, {BAR_SELECT_LIST} FROM {TICKS} WHERE is_closed
    UNION ALL
    SELECT page.symbol, 'fill', request_id, row_no, {BAR_SELECT_LIST} FROM {page_bars_sql("rest_pages")} page
    SEMI JOIN ({STREAM_GAP_DETECT_SQL}) gap
        ON gap.symbol = page.symbol AND open_time >= gap_start AND close_time < gap_end)
QUALIFY row_number() OVER (PARTITION BY symbol, open_time ORDER BY source, arrival, row_no) = 1
"""


def refill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap-filled closed bars after a second stream also backfills from late-arriving pages."""
    dataset = Dataset(spark, data_dir)
    store = create_empty_store(spark)
    await_all(
        gaps.start_gap_filling(
            store, dataset.stream("feed_messages"), dataset.stream("rest_pages")
        ),
        gaps.start_refills(store, dataset.stream("late_pages")),
    )
    return store.live.closed_bars()


REFILL_GAPS_SQL = f"""
WITH filled AS ({STREAM_GAP_FILL_SQL})
SELECT symbol, source, CAST(NULL AS TIMESTAMPTZ) AS landed_at, {BAR_SELECT_LIST} FROM filled
UNION ALL (
    SELECT page.symbol, 'refill', landed_at, {BAR_SELECT_LIST} FROM {page_bars_sql("late_pages")} page
    JOIN (SELECT request_id, landed_at FROM late_pages) USING (request_id)
    SEMI JOIN ({STREAM_GAP_DETECT_SQL}) gap
        ON gap.symbol = page.symbol AND open_time >= gap_start AND close_time < gap_end
    ANTI JOIN filled USING (symbol, open_time)
    QUALIFY row_number() OVER (PARTITION BY page.symbol, open_time ORDER BY landed_at, request_id, row_no) = 1)
"""


def stream_stall_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stall where a symbol's latest bar was over ten minutes old, with its recovery time if any."""
    alerts = stalls.StallAlerts(spark, new_work_dir(spark, "stalls"))
    alerts.start(Dataset(spark, data_dir).stream("feed_messages")).awaitTermination()
    return alerts.read()


STREAM_STALL_ALERTS_SQL = f"""
WITH advancing AS (
    SELECT seq, symbol, open_time, received_at FROM {TICKS} JOIN feed_messages USING (seq)
    WINDOW earlier AS (PARTITION BY symbol ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY coalesce(open_time > max(open_time) OVER earlier, true)),
waits AS (
    SELECT symbol, open_time AS last_bar, lead(received_at) OVER (PARTITION BY symbol ORDER BY seq) AS resumed_at
    FROM advancing)
SELECT *, (epoch_us(coalesce(resumed_at, (SELECT max(received_at) FROM feed_messages))) - epoch_us(last_bar)) // 1000
    AS age_ms
FROM waits WHERE age_ms > 600000
"""


def stream_live_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live tier for each stored symbol: today's gap-filled closed bars and the current bar."""
    dataset = Dataset(spark, data_dir)
    store = create_empty_store(spark)
    messages = dataset.stream("feed_messages")
    symbols = stored_symbols(dataset["minute_bars"])
    live.start_live_store(
        store, messages, dataset.stream("rest_pages"), symbols=symbols
    ).awaitTermination()
    return store.live.read().drop("row_no")


_LAST_FEED_DATE = (
    "(SELECT CAST(max(received_at) AT TIME ZONE 'UTC' AS DATE) FROM feed_messages)"
)

STREAM_LIVE_STORE_SQL = f"""
SELECT * FROM (
    SELECT symbol, 'intraday' AS tier, {BAR_SELECT_LIST} FROM ({STREAM_GAP_FILL_SQL}) WHERE {OPEN_DATE} = {_LAST_FEED_DATE}
    UNION ALL SELECT symbol, 'current', {BAR_SELECT_LIST} FROM ({STREAM_CURRENT_BAR_SQL}))
WHERE symbol IN (SELECT symbol FROM minute_bars)
"""


def stream_day_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise midnight rollovers per symbol: evicted and intraday bar counts, and the current bar's open time."""
    store = create_empty_store(spark)
    live.follow_feed(
        store, Dataset(spark, data_dir).stream("feed_messages")
    ).awaitTermination()
    combined_bars = store.live.read().unionByName(
        store.live.closed_bars(), allowMissingColumns=True
    )
    return combined_bars.groupBy("symbol").agg(
        *exprs(
            "count(source) - count_if(tier = 'intraday') AS cleared_bars",
            "count_if(tier = 'intraday') AS intraday_bars",
            "max(if(tier = 'current', open_time, NULL)) AS current_bar",
        )
    )


STREAM_DAY_ROLLOVER_SQL = f"""
SELECT symbol, count(DISTINCT open_time) FILTER (is_closed AND NOT is_today) AS cleared_bars,
    count(DISTINCT open_time) FILTER (is_closed AND is_today) AS intraday_bars, arg_max(open_time, seq) AS current_bar
FROM (SELECT *, {OPEN_DATE} = {_LAST_FEED_DATE} AS is_today FROM {TICKS}) GROUP BY symbol
"""


def stream_callbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the feed and count the rows passed to the ``on_tick`` and ``on_bar`` callbacks per symbol."""
    dataset = Dataset(spark, data_dir)
    store = create_empty_store(spark)

    def create_log(name: str, **extra_columns) -> AppendLog:
        log_schema = schema(symbol=STRING, open_time=TIMESTAMP, **extra_columns)
        return AppendLog(
            spark, f"{store.root}/{name}", log_schema, utc_date("open_time")
        )

    tick_log = create_log("seen_ticks", seq=LONG)
    bar_log = create_log("seen_bars")
    callbacks = {"on_tick": tick_log.append, "on_bar": bar_log.append}
    live.follow_feed(
        store,
        dataset.stream("feed_messages"),
        dataset.stream("rest_pages"),
        **callbacks,
    ).awaitTermination()
    events = tick_log.read().unionByName(bar_log.read(), allowMissingColumns=True)
    return events.groupBy("symbol").agg(
        *exprs("count(seq) AS ticks", "count_if(seq IS NULL) AS bars")
    )


STREAM_CALLBACKS_SQL = f"""
SELECT symbol, ticks, coalesce(bars, 0) AS bars FROM (SELECT symbol, count(*) AS ticks FROM {TICKS} GROUP BY symbol)
LEFT JOIN (SELECT symbol, count(*) AS bars FROM ({STREAM_GAP_FILL_SQL}) GROUP BY symbol) USING (symbol)
"""


def stream_provisional_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each day's provisional close directly from the feed and return the daily table."""
    dataset = Dataset(spark, data_dir)
    store = create_seeded_store(dataset)
    closes.start_provisional_closes(
        store, dataset.stream("feed_messages")
    ).awaitTermination()
    return store.daily.read()


_TIERS_AT_SNAPSHOTS = f"""(
    WITH timed AS (
        SELECT *, ({OPEN_DATE} + TIME '23:58:00') AT TIME ZONE 'UTC' AS taken_at,
            lead(received_at) OVER (PARTITION BY symbol ORDER BY seq) AS replaced_at
        FROM {TICKS} JOIN feed_messages USING (seq)),
    seen AS (SELECT * FROM timed WHERE received_at < taken_at)
    SELECT symbol, 'intraday' AS tier, seq AS row_no, taken_at, {BAR_SELECT_LIST} FROM seen WHERE is_closed
    UNION ALL
    SELECT symbol, 'current', seq, taken_at, {BAR_SELECT_LIST} FROM seen WHERE replaced_at IS NULL OR replaced_at >= taken_at)"""

STREAM_PROVISIONAL_CLOSE_SQL = upsert_provisional_sql(
    f"(SELECT * FROM {_TIERS_AT_SNAPSHOTS} WHERE taken_at <= (SELECT max(received_at) FROM feed_messages))"
)


def stream_running_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running daily bars per symbol from the feed; closed days keep their 23:58 snapshot values."""
    snapshots = closes.provisional_snapshots(create_empty_store(spark))
    snapshots.start(Dataset(spark, data_dir).stream("feed_messages")).awaitTermination()
    return snapshots.running_bars()


STREAM_RUNNING_DAILY_SQL = f"SELECT * FROM {live_daily_bars_sql(_TIERS_AT_SNAPSHOTS)}"


def stream_resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally resample the feed to 30-minute bars."""
    location = new_work_dir(spark, "live-resampled")
    aggregates.start_resampling(
        Dataset(spark, data_dir).stream("feed_messages"), location
    ).awaitTermination()
    return aggregates.live_resampled_table(spark, location).read()


STREAM_RESAMPLE_BARS_SQL = f"""
SELECT {bucket_start_sql(30)} AS open_time, symbol, {OHLCV}, {TAKER_SUMS}, {VWAP} FROM {FIRST_CLOSED_TICKS} GROUP BY 1, 2
"""


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed messages, rejects, symbols and closed bars per hour; the last two counts are approximate."""
    location = new_work_dir(spark, "feed-coverage")
    aggregates.start_feed_coverage(
        Dataset(spark, data_dir).stream("feed_messages"), location
    ).awaitTermination()
    return aggregates.read_feed_coverage(spark, location)


def stream_archive_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert an official close for each incoming archive and return the daily table."""
    dataset = Dataset(spark, data_dir)
    store = create_seeded_store(dataset)
    archives = dataset.stream("day_archives")
    closes.start_archive_closes(
        store, archives, lambda: dataset["archive_checksums"]
    ).awaitTermination()
    return store.daily.read()


def stream_with_scheduled_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline as deployed (feed, snapshots and four updates a day) and return the daily table."""
    dataset = Dataset(spark, data_dir)
    store = create_seeded_store(dataset)
    await_all(*deployment.start_with_scheduled_updates(store, dataset))
    return store.daily.read()


def bootstrap_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap an empty store from the archives and the feed, and read it as one continuous series."""
    store = create_empty_store(spark)
    bootstrap.bootstrap_store(store, Dataset(spark, data_dir), TODAY).awaitTermination()
    return load_series(store.history.read(), store.live.read(), TODAY)
