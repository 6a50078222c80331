"""Decoders for live feed messages and REST backfill pages. They support both batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame

from candlemill.execution import repartition_if_small
from candlemill.functions import optimization_barrier
from candlemill.functions.numbers import is_finite
from candlemill.functions.text import parse_json, parse_number
from candlemill.functions.times import normalize_epoch
from candlemill.operators.bars import normalize_epochs
from candlemill.schemas import (
    BAR_COLUMNS,
    BAR_DOUBLE_COLUMNS,
    BAR_FIELDS,
    DOUBLE,
    FEED_MESSAGES,
    TICKS,
    TIMESTAMP,
)
from candlemill.sources.archives import bar_column_exprs

# Maps each bar column to its JSON key in the feed. Some keys differ only by case; "x" flags a closed bar.
FEED_KEYS = {
    "open_time": "t",
    "open": "o",
    "high": "h",
    "low": "l",
    "close": "c",
    "volume": "v",
    "close_time": "T",
    "quote_volume": "q",
    "num_trades": "n",
    "taker_buy_base_volume": "V",
    "taker_buy_quote_volume": "Q",
}

# Prices and volumes may be JSON numbers or strings, so they are read as STRING. Other fields are strictly typed.
_RAW_BAR_DDL = ", ".join(
    f"{key} {'STRING' if name in BAR_DOUBLE_COLUMNS else 'BIGINT'}"
    for name, key in FEED_KEYS.items()
)
_RAW_EVENT_DDL = f"s STRING, k STRUCT<{_RAW_BAR_DDL}, x BOOLEAN>"
_RAW_MESSAGE_DDL = f"STRUCT<data STRUCT<{_RAW_EVENT_DDL}>, {_RAW_EVENT_DDL}>"

# Schema-based parsing coerces any symbol value to a string and treats a non-object envelope as missing.
# The rare messages that may be affected are parsed again as VARIANT, which preserves their JSON types.
_NEEDS_TYPE_CHECK = r"""symbol RLIKE r'\A([-+.eE\d]+\z|true\z|false\z|[\[{])' OR (is_bare AND contains(payload, '"data"'))"""
_VARIANT_EVENT = "coalesce(try_variant_get(try_parse_json(payload), '$.data'), try_parse_json(payload))"
_HAS_STRING_SYMBOL = f"if({_NEEDS_TYPE_CHECK}, schema_of_variant(try_variant_get({_VARIANT_EVENT}, '$.s')) = 'STRING', true)"


def _is_complete_expr(prefix: str = "") -> str:
    """Build a SQL predicate checking that all bar columns are non-null and all prices and volumes are finite."""
    checks = [is_finite(prefix + name) for name in BAR_DOUBLE_COLUMNS]
    checks += [
        f"{prefix}{name} IS NOT NULL"
        for name in BAR_COLUMNS
        if name not in BAR_DOUBLE_COLUMNS
    ]
    return f"coalesce({' AND '.join(checks)}, false)"


def _convert_field_expr(name: str) -> str:
    convert = {TIMESTAMP: normalize_epoch, DOUBLE: parse_number}.get(
        BAR_FIELDS[name], str
    )
    return f"{convert(name)} AS {name}"


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each message's payload, adding the tick columns and an ``is_valid`` flag.

    A tick is a running snapshot of a symbol's bar, optionally wrapped in a ``data`` envelope. Malformed
    JSON, missing keys and type mismatches mark a message as invalid but never fail the job.
    """
    passthrough_columns = messages.columns
    # Alias the bar's fields by position, because case-insensitive name resolution makes its keys ambiguous.
    return (
        repartition_if_small(messages, "seq")
        .selectExpr("*", parse_json("payload", _RAW_MESSAGE_DDL))
        .selectExpr(
            *passthrough_columns,
            "well_formed",
            "document.data IS NULL AS is_bare",
            "nvl2(document.data, document.data.s, document.s) AS symbol",
            f"inline(array(nvl2(document.data, document.data.k, document.k))) AS ({', '.join(BAR_COLUMNS)}, is_closed)",
        )
        .selectExpr(
            *passthrough_columns,
            "symbol",
            "is_closed",
            f"coalesce(well_formed AND symbol IS NOT NULL AND is_closed IS NOT NULL AND {_HAS_STRING_SYMBOL}, false)"
            " AS is_event",
            optimization_barrier(*map(_convert_field_expr, BAR_COLUMNS)),
        )
        .selectExpr(
            *passthrough_columns,
            "symbol",
            *BAR_COLUMNS,
            "is_closed",
            f"is_event AND {_is_complete_expr()} AS is_valid",
        )
    )


def filter_valid_ticks(parsed: DataFrame) -> DataFrame:
    """Return the valid ticks from parsed messages."""
    return parsed.filter("is_valid").selectExpr(*TICKS.names)


def filter_rejected_messages(parsed: DataFrame) -> DataFrame:
    """Return the messages that failed validation, with their original columns."""
    return parsed.filter("NOT is_valid").selectExpr(*FEED_MESSAGES.names)


def decode_ticks(messages: DataFrame) -> DataFrame:
    """Decode each valid message into a typed tick, open or closed. Replays are not deduplicated."""
    return filter_valid_ticks(parse_messages(messages))


def decode_closed_ticks(messages: DataFrame) -> DataFrame:
    """Decode only the ticks that close a bar. Most ticks are open, so a prefilter skips them before parsing."""
    return (
        decode_ticks(messages.filter("contains(payload, 'true')"))
        .filter("is_closed")
        .drop("is_closed")
    )


def decode_rest_pages(pages: DataFrame) -> DataFrame:
    """Decode backfill pages into closed bars with ``request_id``, ``landed_at`` (if present) and a per-page ``row_no``.

    A page containing any invalid row is dropped entirely. Bars that had not closed by the end of the
    requested range are incomplete and are filtered out.
    """
    passthrough_columns = [
        name for name in ("symbol", "landed_at", "end_ms") if name in pages.columns
    ]
    typed_bars_expr = f"transform(if(well_formed, document, NULL), cells -> struct({', '.join(bar_column_exprs('cells'))}))"
    valid_bars_expr = f"posexplode(if(forall(bars, bar -> {_is_complete_expr('bar.')}), bars, NULL)) AS (position, bar)"
    bars = (
        pages.selectExpr(
            "request_id",
            *passthrough_columns,
            parse_json("body", "ARRAY<ARRAY<STRING>>"),
        )
        .selectExpr("request_id", *passthrough_columns, f"{typed_bars_expr} AS bars")
        .selectExpr("request_id", *passthrough_columns, valid_bars_expr)
        .selectExpr(
            "request_id", "position + 1 AS row_no", *passthrough_columns, "bar.*"
        )
    )
    return (
        normalize_epochs(bars).filter("unix_millis(close_time) < end_ms").drop("end_ms")
    )
