"""Spark session configuration and the shared working directory for jobs."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings that can be applied to a running session. They do not affect results.
RUNTIME_SETTINGS = {
    # Operators use UTC regardless of the session time zone; this is for user SQL and displayed timestamps.
    "spark.sql.session.timeZone": "UTC",
    # The default, INT96, has no min/max statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Push top-k limits below the shuffle even when k covers a full day of minute bars.
    "spark.sql.optimizer.windowGroupLimitThreshold": "10000",
    # Caches last for only one step or micro-batch, so compression costs more than it saves.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # The JVM and every Python worker retain several off-heap buffers of this size.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4000000",
    # Split skewed join partitions even if that adds a shuffle, including inside cached plans.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One micro-batch of the live job generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Streams run in cloned sessions, which share compiled code only if they share a class loader.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str = "candlemill",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the library defaults; ``settings`` extends or overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return configure(
        builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings that are not already set on the session."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="candlemill-"))
    return spark.sparkContext.getCheckpointDir()


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory without creating it."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
