"""JSON exports for downstream systems: bar records and the bidirectional symbol map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import MapType

from candlemill.functions.numbers import finite_or_null
from candlemill.operators.symbols import SymbolMap
from candlemill.schemas import (
    BAR_DOUBLE_COLUMNS,
    BAR_FIELDS,
    BAR_TIMESTAMP_COLUMNS,
    STRING,
    schema,
)
from candlemill.sources.outputs import publish_text

# Series are exported with second precision, current bars with millisecond precision.
SECONDS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
MILLISECONDS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSxxx"

BAR_RECORDS = schema(
    symbol=STRING, **(BAR_FIELDS | dict.fromkeys(BAR_TIMESTAMP_COLUMNS, STRING))
)

_SYMBOL_MAP_SCHEMA = schema(
    coin_to_symbol=MapType(STRING, STRING), symbol_to_coin=MapType(STRING, STRING)
)


def write_bar_records(
    bars: DataFrame, location: str, timestamp_format: str = SECONDS_FORMAT
) -> None:
    """Write bars as JSON Lines to a new directory. NaN and infinity are not valid JSON, so they become null."""
    field_exprs = (
        f"{finite_or_null(name)} AS {name}" if name in BAR_DOUBLE_COLUMNS else name
        for name in BAR_FIELDS
    )
    writer = bars.selectExpr("symbol", *field_exprs).write.option("timeZone", "UTC")
    writer.json(location, timestampFormat=timestamp_format, ignoreNullFields=False)


def read_bar_records(spark: SparkSession, location: str) -> DataFrame:
    """Read exported records as a downstream consumer would, with timestamps as strings."""
    return spark.read.json(location, BAR_RECORDS, mode="FAILFAST")


def write_symbol_map(matches: DataFrame, location: str) -> None:
    """Write a single JSON file with a key-sorted map per direction, overwriting any existing file.

    Spark sorts the entries and formats each as a line, so the document is never built in memory.
    """

    def format_entries(
        section: int, key_column: str, value_column: str, condition: str
    ) -> DataFrame:
        mappings = matches.filter(condition)
        line_expr = (
            f"substr(pair, 2, length(pair) - 2) || if({key_column} = last_key, '', ',')"
        )
        return (
            mappings.withColumn(
                "last_key", mappings.selectExpr(f"max({key_column})").scalar()
            )
            .selectExpr("*", f"to_json(map({key_column}, {value_column})) AS pair")
            .selectExpr(
                f"{section} AS section", f"{key_column} AS key", f"{line_expr} AS line"
            )
        )

    wrapper_lines = matches.sparkSession.sql(
        """VALUES (0, '', '{"coin_to_symbol":{'), (2, '', '},"symbol_to_coin":{'), (4, '', '}}')"""
    )
    lines = format_entries(1, "coin", "symbol", "symbol IS NOT NULL").union(
        format_entries(3, "symbol", "coin", "is_reverse")
    )
    publish_text(
        lines.union(wrapper_lines).orderBy("section", "key").select("line"), location
    )


def read_symbol_map(spark: SparkSession, location: str) -> SymbolMap:
    """Read both directions of an exported symbol map."""
    document = spark.read.json(
        location, _SYMBOL_MAP_SCHEMA, multiLine=True, mode="FAILFAST"
    )
    return SymbolMap(
        by_coin=document.selectExpr("explode(coin_to_symbol) AS (coin, symbol)"),
        by_symbol=document.selectExpr("explode(symbol_to_coin) AS (symbol, coin)"),
    )
