"""Detect gaps in the feed's closed bars and fill them from backfill pages."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from datetime import date
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from candlemill.execution import broadcast_if_small, cached, coalesce_by_row_count
from candlemill.functions.times import MINUTE_MILLIS, date_sort_key, utc_date
from candlemill.operators.bars import conform_schema
from candlemill.operators.ordering import first_per_key, add_preceding_max
from candlemill.schemas import BAR_COLUMNS, BAR_KEY, LONG, STRING, schema
from candlemill.sources.feed import decode_closed_ticks, decode_rest_pages
from candlemill.sources.live import LOGGED_BARS, LiveTier
from candlemill.sources.store import Store
from candlemill.streaming.runner import start_foreach_batch

Hook = Callable[[DataFrame], None]

_LATEST_CLOSES_SCHEMA = schema(symbol=STRING, close_ms=LONG)

# Each gap is split into at most 17 bins of 2 ** bits milliseconds: about an hour, or 16, 256, ... times that.
_BIN_SIZE_BITS = "int(22 + 4 * greatest(ceil((log2(unix_millis(gap_end) - unix_millis(gap_start)) - 26) / 4), 0))"
_MAX_BINS_PER_GAP = 17

_GAP_STATS_EXPRS = (
    "count(*) AS gaps",
    f"sort_array(collect_set({_BIN_SIZE_BITS})) AS bits",
    f"collect_set(array(string({utc_date('gap_start')}), string({utc_date('gap_end')}))) AS spans",
)
# Micro-batch statistics required by ``store_bars``.
BATCH_STATS_EXPRS = (
    "count(*) AS size",
    f"string({utc_date('min(if(is_page, open_time, NULL))')}) AS first_page_day",
)


def find_gaps(
    closed_ticks: DataFrame, state: DataFrame, max_rows: int | None = None
) -> DataFrame:
    """Return the missing range ``[gap_start, gap_end)`` before each closed tick, if any, with that tick's ``seq``.

    Each tick is compared with the maximum close time of the symbol's earlier arrivals, seeded with its
    ``closed_until`` in ``state``. Late and replayed bars therefore neither create nor retract gaps. ``max_rows`` is an
    optional upper bound on the number of ticks.
    """
    arrivals = closed_ticks.select(
        "seq", "symbol", "open_time", "close_time"
    ).unionByName(
        state.selectExpr("symbol", "closed_until AS close_time"),
        allowMissingColumns=True,
    )
    return (
        add_preceding_max(
            arrivals, "symbol", "seq", "close_time", "closed_until", size=max_rows
        )
        .selectExpr("*", "unix_millis(closed_until) + 1 AS start_ms")
        .where("unix_millis(open_time) > start_ms")
        .selectExpr(
            "seq",
            "symbol",
            "timestamp_millis(start_ms) AS gap_start",
            "open_time AS gap_end",
            f"(unix_millis(open_time) - start_ms) div {MINUTE_MILLIS} AS missing_bars",
        )
    )


def _max_close_time_per_symbol(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        latest = (
            pa.table(batch)
            .group_by("symbol", use_threads=False)
            .aggregate([("close_ms", "max")])
        )
        yield from latest.rename_columns(_LATEST_CLOSES_SCHEMA.names).to_batches()


def _update_close_state(
    key: tuple[str], chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a symbol's maximum close time in state and emit its value from before this micro-batch, if any."""
    prev_close_ms = list(state.get) if state.exists else []
    state.update(
        (max([*prev_close_ms, *(int(chunk["close_ms"].max()) for chunk in chunks)]),)
    )
    if prev_close_ms:
        yield pd.DataFrame({"symbol": key[0], "close_ms": prev_close_ms})


def with_closed_until(closed_ticks: DataFrame) -> DataFrame:
    """Union a stream of closed ticks with each symbol's ``closed_until`` as of the start of the micro-batch.

    The value is kept in Spark's state store, so a batch accesses only its own symbols' state and a restart needs no
    table. Each partition pre-aggregates to a maximum per symbol, which avoids skew from hot symbols.
    """
    # Both branches use all columns of this exchange, so Spark reuses it and the feed is read and parsed once.
    closed_ticks = closed_ticks.repartition("seq")
    with_close_ms = closed_ticks.selectExpr("*", "unix_millis(close_time) AS close_ms")
    by_symbol = with_close_ms.mapInArrow(
        _max_close_time_per_symbol, _LATEST_CLOSES_SCHEMA
    ).groupBy("symbol")
    prev_closes = by_symbol.applyInPandasWithState(
        _update_close_state,
        _LATEST_CLOSES_SCHEMA,
        _LATEST_CLOSES_SCHEMA[1:],
        "append",
        GroupStateTimeout.NoTimeout,
    )
    state = prev_closes.selectExpr(
        "symbol", "timestamp_millis(close_ms) AS closed_until"
    )
    # Re-alias the source columns; otherwise this branch would keep a projection that the other lacks.
    return closed_ticks.toDF(*closed_ticks.columns).unionByName(
        state, allowMissingColumns=True
    )


def _split_ticks_and_state(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return df.where("seq IS NOT NULL"), df.where("closed_until IS NOT NULL")


def _decode_page_bars(pages: DataFrame) -> DataFrame:
    """Decode pages to the ``LOGGED_BARS`` schema. The source is 'refill' if they have ``landed_at``, else 'fill'."""
    source = "refill" if "landed_at" in pages.columns else "fill"
    bars = decode_rest_pages(pages).selectExpr(
        "*", f"'{source}' AS source", "request_id AS arrival"
    )
    return conform_schema(bars, LOGGED_BARS)


def union_page_bars(df: DataFrame, *pages: DataFrame) -> DataFrame:
    """Union a stream with the bars decoded from page streams, flagged by ``is_page``.

    All streams then share one checkpoint, and every page is read and decoded once.
    """
    df = df.selectExpr("*", "false AS is_page")
    for source in pages:
        df = df.unionByName(
            _decode_page_bars(source).selectExpr("*", "true AS is_page"),
            allowMissingColumns=True,
        )
    return df


def _filter_bars_in_gaps(bars: DataFrame, gaps: DataFrame, gap_stats: Row) -> DataFrame:
    """Return the page bars that fall inside a gap. ``gap_stats`` is the result of ``_GAP_STATS_EXPRS`` on ``gaps``.

    A plain range join would compare every gap of a hot symbol with every one of its bars. Adding a time bin to the
    join key limits each bar to the gaps in its own bin, a few dozen at most because gaps do not overlap.
    """
    bars = bars.select(*LOGGED_BARS.names)
    if not gap_stats.gaps:
        return bars.limit(0)
    bin_expr = "shiftright(unix_millis({}), bits)".format
    gap_bins = gaps.selectExpr(
        "symbol", "gap_start", "gap_end", f"{_BIN_SIZE_BITS} AS bits"
    ).selectExpr(
        "*",
        f"explode(sequence({bin_expr('gap_start')}, {bin_expr('gap_end')})) AS stretch",
    )
    return (
        bars.selectExpr(
            "*", f"explode(array({', '.join(map(str, gap_stats.bits))})) AS bits"
        )
        .selectExpr("*", f"{bin_expr('open_time')} AS stretch")
        .join(
            broadcast_if_small(gap_bins, gap_stats.gaps * _MAX_BINS_PER_GAP),
            ["symbol", "bits", "stretch"],
        )
        .where("open_time >= gap_start AND close_time < gap_end")
        .select(*LOGGED_BARS.names)
    )


def _find_recorded_gap_fills(
    live: LiveTier, bars: DataFrame, days: Collection[date | str] | None
) -> DataFrame:
    recorded_gaps = live.gaps.entries(days)
    return _filter_bars_in_gaps(
        bars, recorded_gaps, recorded_gaps.selectExpr(*_GAP_STATS_EXPRS).first()
    )


def _ingest_pages(
    live: LiveTier, bars: DataFrame, first_day: str, row_count: int
) -> list[DataFrame]:
    """Store new page bars for future gaps and return any that fill previously recorded gaps.

    Pages are written before gaps are read, and gaps are written before pages are read. So when two jobs run
    concurrently, at least one of them finds each match, however they interleave.
    """
    bars = coalesce_by_row_count(bars, row_count)
    live.pages.append(bars, is_laid_out=True)
    days = [
        day
        for day in live.gaps.days()
        if date_sort_key(day) >= date_sort_key(first_day)
    ]
    return [_find_recorded_gap_fills(live, bars, days)] if days else []


def _ingest_gaps(live: LiveTier, gaps: DataFrame) -> list[DataFrame]:
    """Record new gaps and return any fills from stored pages. Files are listed only for the days the gaps span."""
    gap_stats = gaps.selectExpr(*_GAP_STATS_EXPRS).first()
    if not gap_stats.gaps:
        return []
    live.gaps.append(gaps, is_laid_out=True)
    spans = [tuple(map(date_sort_key, span)) for span in gap_stats.spans]
    days = [
        day
        for day in live.pages.days()
        if any(first <= date_sort_key(day) <= last for first, last in spans)
    ]
    return (
        [_filter_bars_in_gaps(live.pages.entries(days), gaps, gap_stats)]
        if days
        else []
    )


def _emit_bars(bars: DataFrame, on_bar: Hook) -> None:
    """Call ``on_bar`` with the closed ticks, then with the first fill for each minute that has no closed tick."""
    deduplicated = first_per_key(
        bars, BAR_KEY, ["source", "landed_at", "arrival", "row_no"]
    )
    for df in (bars.where("source = 'feed'"), deduplicated.where("source != 'feed'")):
        on_bar(df.select("symbol", "source", *BAR_COLUMNS))


def store_bars(
    live: LiveTier,
    batch: DataFrame,
    stats: Row,
    closed_ticks: DataFrame,
    state: DataFrame,
    on_bar: Hook | None = None,
) -> None:
    """Store a cached micro-batch's pages, detected gaps, closed ticks and new fills."""
    fills = []
    if stats.first_page_day is not None:
        fills += _ingest_pages(
            live, batch.where("is_page"), stats.first_page_day, stats.size
        )
    with cached(find_gaps(closed_ticks, state, stats.size)) as gaps:
        fills += _ingest_gaps(live, coalesce_by_row_count(gaps, stats.size))
        feed_bars = closed_ticks.selectExpr(
            "symbol", "'feed' AS source", "seq AS arrival", *BAR_COLUMNS
        )
        bars = reduce(
            DataFrame.unionByName,
            fills,
            conform_schema(coalesce_by_row_count(feed_bars, stats.size), LOGGED_BARS),
        )
        live.bars.append(bars, is_laid_out=True)
        if on_bar is not None:
            _emit_bars(bars, on_bar)


def start_gap_detection(
    store: Store, messages: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Record every gap in each symbol's closed bars in ``store.live.gaps``.

    This is a detection-only variant of the live job. A store used by either job rejects the other.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            store.live.gaps.append(
                find_gaps(*_split_ticks_and_state(batch), batch.count())
            )

    closed_ticks = decode_closed_ticks(messages).select(
        "seq", "symbol", "open_time", "close_time"
    )
    return start_foreach_batch(
        with_closed_until(closed_ticks),
        process_batch,
        store.live_state_folder("gap detection"),
        interval,
    )


def start_gap_filling(
    store: Store, messages: DataFrame, *pages: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``store.live.closed_bars()`` from the feed's closed bars, filling gaps from the page streams.

    A page may arrive any time before or after its gap is detected. This is a variant of the live job that ignores open
    ticks. A store used by either job rejects the other.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            store_bars(
                store.live,
                batch,
                batch.selectExpr(*BATCH_STATS_EXPRS).first(),
                *_split_ticks_and_state(batch),
            )

    stream = union_page_bars(with_closed_until(decode_closed_ticks(messages)), *pages)
    return start_foreach_batch(
        stream, process_batch, store.live_state_folder("gap filling"), interval
    )


def refill_gaps(
    store: Store, pages: DataFrame, days: Collection[date | str] | None = None
) -> None:
    """Fill recorded gaps that end on ``days`` (all by default) from a table of pages that no stream has processed."""
    store.live.bars.append(
        _find_recorded_gap_fills(store.live, _decode_page_bars(pages), days)
    )


def start_refills(
    store: Store, late_pages: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Fill gaps from an additional page stream, concurrently with the feed job or after it has stopped."""
    # Use a separate instance because each stream tracks the files it wrote itself.
    live = Store(store.spark, store.root).live

    def process_batch(bars: DataFrame, batch_id: int) -> None:
        with cached(bars):
            first_day, row_count = bars.selectExpr(
                f"string({utc_date('min(open_time)')})", "count(*)"
            ).first()
            for fills in (
                _ingest_pages(live, bars, first_day, row_count) if row_count else ()
            ):
                live.bars.append(fills)

    return start_foreach_batch(
        _decode_page_bars(late_pages),
        process_batch,
        store.state_folder("refills"),
        interval,
    )
