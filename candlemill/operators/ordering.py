"""Ranking, running aggregates and rolling windows that stay parallel on skewed data.

A standard window processes each group in a single task. These helpers split groups into bounded partitions and
then correct for the partition boundaries, so the results match the standard window exactly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.execution import materialize
from candlemill.functions import exprs
from candlemill.functions.times import DAY_MINUTES, period_index

SortOrder = Sequence[Column | str]

SERIES_BLOCK_MINUTES = 28 * DAY_MINUTES
ROWS_PER_SLICE = 250_000
_MAX_SLICES = 10_000


def rank_top_n(df: DataFrame, order_by: SortOrder, limit: int) -> DataFrame:
    """Return the top ``limit`` rows with a leading ``place`` column. Only those rows enter the global window."""
    row_number = F.row_number().over(Window.orderBy(*order_by)).alias("place")
    return df.orderBy(*order_by).limit(limit).select(row_number, "*")


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    limit: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the top ``limit`` rows per group, with a 1-based row number in ``output_col``.

    Spark applies the limit before the shuffle if it is within ``windowGroupLimitThreshold``. For larger
    limits, a first pass salted by input partition ID has the same effect.
    """

    def limit_per_group(candidates: DataFrame, keys: SortOrder) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return candidates.withColumn(output_col, row_number).filter(
            f"{output_col} <= {int(limit)}"
        )

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(
            df.selectExpr("*", "spark_partition_id() AS _salt"), [*group_cols, "_salt"]
        ).drop("_salt")
    return limit_per_group(df, group_cols)


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Deduplicate on ``key_cols``, keeping the first row according to ``order_by``."""
    return top_per_group(df, key_cols, order_by, 1, "_place").drop("_place")


def add_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, for groups of any size. Group columns must not be null.

    The input is range-partitioned, so a large group spans several sorted partitions. Each row number is the
    row's position within its partition plus the group's row count in preceding partitions.
    """
    sort_keys = [*group_cols, *order_by]
    partitioned = materialize(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _serial",
        )
    )
    partition_clause = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    offsets = (
        partitioned.groupBy(*group_cols, "_slice")
        .agg(*exprs("count(*) AS _rows", "max(_serial) AS _last"))
        .selectExpr(
            *group_cols,
            "_slice",
            f"sum(_rows) OVER ({partition_clause} ORDER BY _slice) - _last AS _shift",
        )
    )
    return partitioned.join(offsets, [*group_cols, "_slice"]).selectExpr(
        *df.columns, f"_serial + _shift AS {output_col}"
    )


def apply_rolling_window(
    bars: DataFrame, lookback: int, transform: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    """Apply a rolling computation over at most ``lookback`` preceding bars to each symbol's series.

    ``bars`` must be unique on symbol and ``open_time``. ``transform(df, window_spec)`` adds its columns using
    the given SQL window specification.

    Series are partitioned into four-week blocks. Only the first ``lookback`` bars of a block depend on earlier
    blocks, so they are computed on a much shorter series of the first and last ``lookback`` bars of every block.
    """
    block_window = "PARTITION BY symbol, _block ORDER BY open_time"
    flagged = bars.selectExpr(
        "*", f"{period_index('open_time', SERIES_BLOCK_MINUTES)} AS _block"
    ).selectExpr(
        "*",
        f"lag(open_time, {lookback}) OVER ({block_window}) IS NULL AS _is_head",
        f"lead(open_time, {lookback}) OVER ({block_window}) IS NULL AS _is_tail",
    )
    interior_rows = transform(flagged, block_window).filter("NOT _is_head")
    boundary_rows = transform(
        flagged.filter("_is_head OR _is_tail"), "PARTITION BY symbol ORDER BY open_time"
    )
    return interior_rows.unionByName(boundary_rows.filter("_is_head")).drop(
        "_block", "_is_head", "_is_tail"
    )


def add_preceding_max(
    df: DataFrame,
    key_col: str,
    order_col: str,
    value_col: str,
    output_col: str,
    rows_per_slice: int = ROWS_PER_SLICE,
    size: int | None = None,
) -> DataFrame:
    """Add ``output_col`` with the maximum of ``value_col`` over the preceding rows with the same key.

    ``order_col`` must be numeric. Nulls sort first, and ties are broken by descending ``value_col``.
    Large inputs are sliced at quantiles of ``order_col``, and each slice is seeded with the maximum of the preceding
    slices. ``df`` is read several times and should be cached; pass its row count as ``size`` to skip the count.
    """
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

    def running_max_expr(partition_by: str) -> str:
        return f"max({value_col}) OVER (PARTITION BY {partition_by} ORDER BY {order_col}, {value_col} DESC {preceding_frame}) AS {output_col}"

    num_slices = min(
        math.ceil((df.count() if size is None else size) / rows_per_slice), _MAX_SLICES
    )
    probabilities = [i / num_slices for i in range(1, num_slices)]
    splits = (
        sorted(set(df.approxQuantile(order_col, probabilities, 0.25 / num_slices)))
        if probabilities
        else []
    )
    if not splits:
        return df.selectExpr("*", running_max_expr(key_col))

    bucketizer = Bucketizer(
        splits=[-math.inf, *splits, math.inf], inputCol="_at", outputCol="_slice"
    )
    sliced = bucketizer.transform(
        df.selectExpr("*", f"coalesce(double({order_col}), double('-Infinity')) AS _at")
    )
    seed_rows = (
        sliced.groupBy(key_col, "_slice")
        .agg(F.max(value_col).alias("_most"))
        .selectExpr(
            key_col,
            "_slice",
            f"max(_most) OVER (PARTITION BY {key_col} ORDER BY _slice {preceding_frame}) AS {value_col}",
        )
    )
    return (
        sliced.unionByName(seed_rows, allowMissingColumns=True)
        .selectExpr("*", running_max_expr(f"{key_col}, _slice"))
        .filter("_at IS NOT NULL")
        .drop("_at", "_slice")
    )
