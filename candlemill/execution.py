"""Helpers for checkpointing, caching, and size-based broadcasting and partitioning."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlemill.session import get_shared_dir

# Broadcast rows hold a key and a few numeric columns, so this is a few tens of megabytes.
BROADCAST_ROWS = 500_000
_ROWS_PER_FILE = 1_000_000
# Spark's minimum file split size.
_MIN_SPLIT_BYTES = 4 * 2**20


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions and unpersist on exit; lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def is_broadcastable(rows: int) -> bool:
    """Return whether a row count is within the broadcast threshold."""
    return rows <= BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if ``max_rows``, an upper bound on the row count, is within the threshold.

    Larger inputs fall back to a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return F.broadcast(rows) if is_broadcastable(max_rows) else rows


def prepare_lookup(rows: DataFrame) -> DataFrame:
    """Checkpoint and count a lookup table, and broadcast it if small to avoid shuffling the large join side."""
    rows = materialize(rows)
    return broadcast_if_small(rows, rows.count())


def underuses_cores(rows: DataFrame) -> bool:
    """Return whether a scan's estimated size yields so few splits that most cores would be idle."""
    estimated_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        estimated_bytes
        < rows.sparkSession.sparkContext.defaultParallelism * _MIN_SPLIT_BYTES // 2
    )


def repartition_if_small(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition a small batch input to parallelise expensive decoding; large inputs are never shuffled.

    A few megabytes of compressed messages or archives fit in one split but take many seconds to decode.
    """
    return (
        rows.repartition(*key)
        if not rows.isStreaming and underuses_cores(rows)
        else rows
    )


def coalesce_by_row_count(rows: DataFrame, max_rows: int) -> DataFrame:
    """Coalesce a cached DataFrame to the number of partitions needed for ``max_rows`` rows, without a shuffle."""
    return rows.coalesce(max_rows // _ROWS_PER_FILE + 1)


def slice_batches(
    batches: Iterator[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield Arrow batch slices of at most ``rows`` rows, for operations that need far more memory than their input."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema, which the optimiser prunes from unions and joins."""
    null_columns = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.sql(f"SELECT {null_columns} LIMIT 0")
