"""The live job: maintain a store's entire live tier and call user hooks in a single pass over the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from candlemill.execution import cached, coalesce_by_row_count, prepare_lookup
from candlemill.functions.times import utc_date
from candlemill.operators.bars import Symbols
from candlemill.operators.coverage import stored_symbols
from candlemill.operators.symbols import create_symbol_df
from candlemill.schemas import TICKS
from candlemill.sources.feed import filter_rejected_messages, filter_valid_ticks
from candlemill.sources.store import Store
from candlemill.streaming.gaps import (
    BATCH_STATS_EXPRS,
    Hook,
    store_bars,
    union_page_bars,
)
from candlemill.streaming.runner import start_foreach_batch
from candlemill.streaming.ticks import latest_ticks, parse_for_storage

# Yesterday's live bars are needed for its provisional close and for late pages until its archives have landed.
KEEP_DAYS = 1


def _parse_subscribed(messages: DataFrame, symbols: Symbols) -> DataFrame:
    """Parse messages, keeping all rejected ones and the ticks for ``symbols``. None subscribes to all symbols."""
    parsed = parse_for_storage(messages)
    if symbols is None:
        return parsed
    if not isinstance(symbols, DataFrame):
        symbols = create_symbol_df(
            messages.sparkSession, [symbols] if isinstance(symbols, str) else symbols
        )
    subscribed = prepare_lookup(
        symbols.selectExpr("symbol", "true AS is_subscribed").distinct()
    )
    return (
        parsed.join(subscribed, "symbol", "left")
        .filter("is_subscribed OR NOT is_valid")
        .drop("is_subscribed")
    )


def follow_feed(
    store: Store,
    messages: DataFrame,
    *pages: DataFrame,
    symbols: Symbols = None,
    on_tick: Hook | None = None,
    on_bar: Hook | None = None,
    keep_days: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep ``store.live`` up to date for ``symbols``, or for all symbols in the feed. History is never written.

    Closed bars are stored, gaps are filled from the ``pages`` streams, and unparsable messages are quarantined. The
    first message of a new UTC day clears the intraday tier.

    Args:
        on_tick: Called with a DataFrame of all ticks in each micro-batch, open or closed.
        on_bar: Called with DataFrames of all closed ticks and fills. Both hooks have at-least-once delivery.
        keep_days: Number of completed days to retain bars, gaps and rejects for; None retains all. Current bars and
            each symbol's last close time never expire, so a gap across midnight is still detected and filled.
    """
    live = store.live
    location = store.live_state_folder("the live job")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            today_expr = f"{utc_date('max(received_at)')} AS today"
            stats = batch.selectExpr(
                *BATCH_STATS_EXPRS, today_expr, "count_if(NOT is_valid) AS rejected"
            ).first()
            if stats.today is not None:
                live.roll_over(stats.today, keep_days)
            if stats.rejected:
                live.rejects.append(
                    coalesce_by_row_count(filter_rejected_messages(batch), stats.size),
                    is_laid_out=True,
                )
            ticks = filter_valid_ticks(batch)
            state = live.current.read()
            if on_tick is not None:
                on_tick(ticks)
            store_bars(live, batch, stats, ticks.filter("is_closed"), state, on_bar)
            # Nearly every current bar changes in every batch, so storing the close times in the same rows is free,
            # whereas the state store would require parsing the feed twice. They are updated last, so a retried
            # batch detects its gaps again unless it was fully written.
            updates = ticks.selectExpr(
                *TICKS.names, "if(is_closed, close_time, NULL) AS closed_until"
            )
            live.current.replace(
                latest_ticks(updates.unionByName(state), greatest=["closed_until"])
            )

    return start_foreach_batch(
        union_page_bars(_parse_subscribed(messages, symbols), *pages),
        process_batch,
        location,
        interval,
    )


def start_live_store(
    store: Store,
    messages: DataFrame,
    *pages: DataFrame,
    symbols: Symbols = None,
    keep_days: int | None = KEEP_DAYS,
    interval: str | None = None,
) -> StreamingQuery:
    """Start the live job for ``symbols`` (by default, those in the history inventory) and expire old days."""
    if symbols is None:
        symbols = stored_symbols(store.history.inventory())
    return follow_feed(
        store, messages, *pages, symbols=symbols, keep_days=keep_days, interval=interval
    )
