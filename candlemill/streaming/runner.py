"""Helpers for starting and awaiting streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

BatchHandler = Callable[[DataFrame, int], None]

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


def _start_query(
    writer: DataStreamWriter, location: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).start(checkpointLocation=f"{location}/checkpoint")


def start_foreach_batch(
    df: DataFrame,
    handler: BatchHandler,
    location: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``handler`` on each micro-batch. The last batch may be reprocessed after a restart."""
    session_aqe_enabled = df.sparkSession.conf.get(_AQE_ENABLED_KEY)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Spark disables adaptive query execution (AQE) for stateful streams. The batch is already planned, and the
        # handler's own queries need AQE to split skewed partitions and avoid small files.
        conf = batch.sparkSession.conf
        stream_aqe_enabled = conf.get(_AQE_ENABLED_KEY)
        conf.set(_AQE_ENABLED_KEY, session_aqe_enabled)
        try:
            handler(batch, batch_id)
        finally:
            conf.set(_AQE_ENABLED_KEY, stream_aqe_enabled)

    return _start_query(
        df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        location,
        interval,
    )


def start_parquet_sink(
    df: DataFrame, partition_col: str, location: str, interval: str | None
) -> StreamingQuery:
    """Append rows exactly once to a partitioned Parquet table at ``{location}/table``."""
    writer = df.writeStream.format("parquet").partitionBy(partition_col)
    return _start_query(
        writer.options(path=f"{location}/table", compression="zstd"), location, interval
    )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
