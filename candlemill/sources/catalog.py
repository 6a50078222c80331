"""Parsing of the exchange's instrument catalog."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.text import parse_json
from candlemill.operators.symbols import QUOTE_ASSET, create_symbol_df

# Field values that identify a listing as a tradable perpetual future.
TRADABLE_CRITERIA = {
    "quoteAsset": QUOTE_ASSET,
    "status": "TRADING",
    "contractType": "PERPETUAL",
}

# Symbols that do not match have no archives and cannot be subscribed to.
_SYMBOL_PATTERN = r"\A[A-Za-z0-9]+\z"


def select_instruments(
    pages: DataFrame, override: Collection[str] | None = None
) -> DataFrame:
    """Return the tradable symbols in the latest catalog, or the symbols in ``override`` if it is non-empty."""
    if override:
        return create_symbol_df(pages.sparkSession, override)
    tradable_filters = [
        f"try_variant_get(listing, '$.{key}', 'STRING') = '{value}'"
        for key, value in TRADABLE_CRITERIA.items()
    ]
    return (
        pages.filter(
            F.col("fetched_at") == pages.selectExpr("max(fetched_at)").scalar()
        )
        .selectExpr(parse_json("body", "STRUCT<symbols ARRAY<VARIANT>>"))
        .filter("well_formed")
        .selectExpr("explode(document.symbols) AS listing")
        .filter(
            " AND ".join(
                [
                    *tradable_filters,
                    "schema_of_variant(try_variant_get(listing, '$.symbol')) = 'STRING'",
                ]
            )
        )
        .selectExpr("try_variant_get(listing, '$.symbol', 'STRING') AS symbol")
        .filter(f"symbol RLIKE r'{_SYMBOL_PATTERN}'")
        .distinct()
    )
