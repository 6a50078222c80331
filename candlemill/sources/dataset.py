"""Reader for a directory of input tables, each stored as a ``<name>.parquet`` file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlemill import schemas
from candlemill.execution import underuses_cores
from candlemill.operators.bars import Bars
from candlemill.session import configure
from candlemill.sources.files import Folder, build_file_stream_reader
from candlemill.sources.inventories import ExternalBarTable

TABLE_SCHEMAS = {
    "minute_bars": schemas.MINUTE_BARS,
    "live_bars": schemas.LIVE_BARS,
    "daily_closes": schemas.DAILY_CLOSES,
    "day_archives": schemas.DAY_ARCHIVES,
    "archive_checksums": schemas.ARCHIVE_CHECKSUMS,
    "feed_messages": schemas.FEED_MESSAGES,
    "rest_pages": schemas.REST_PAGES,
    "late_pages": schemas.LATE_PAGES,
    "catalog_pages": schemas.CATALOG_PAGES,
    "coin_lists": schemas.COIN_LISTS,
    "store_files": schemas.STORE_FILES,
}


class Dataset:
    """Read-only access to raw collector output and to tables exported from a store.

    Args:
        files_per_batch: Maximum number of files per streaming micro-batch, so a large backlog can be processed
            incrementally. By default, a batch includes all available files.
    """

    def __init__(
        self, spark: SparkSession, folder: str, files_per_batch: int | None = None
    ):
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")
        self.files_per_batch = files_per_batch

    def __contains__(self, name: str) -> bool:
        return Folder(self.spark, self.folder).exists(f"{name}.parquet")

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table's current contents with its declared schema."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def minute_bars(self) -> ExternalBarTable:
        """Return ``minute_bars`` as an external table for building its inventory."""
        return ExternalBarTable(self.spark, f"{self.folder}/minute_bars.parquet")

    def history(self) -> Bars:
        """Return ``minute_bars`` for time-range queries, pruning days where ``history_inventory`` is up to date."""
        if "history_inventory" not in self:
            return self["minute_bars"]
        return self.minute_bars().indexed_by(f"{self.folder}/history_inventory.parquet")

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream, processing its files in arrival order.

        Row order within a micro-batch is not guaranteed. Message and archive batches with few files are repartitioned
        across the cores, since decoding is the expensive step.
        """
        reader = build_file_stream_reader(self.spark, TABLE_SCHEMAS[name])
        if self.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # The file source rejects a path to a single file, but accepts a glob that matches one.
        stream_df = reader.parquet(f"{self.folder}/{{{name}.parquet}}")
        if name in ("feed_messages", "day_archives") and (
            self.files_per_batch or underuses_cores(self[name])
        ):
            return stream_df.repartition(stream_df.columns[0])
        return stream_df
