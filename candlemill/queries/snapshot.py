"""The fixed as-of time, data loaders and store factories shared by the built-in queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlemill.functions.times import days_before
from candlemill.operators.bars import Bars
from candlemill.plans.daily import snapshot_time
from candlemill.session import new_work_dir
from candlemill.sources.dataset import Dataset
from candlemill.sources.store import Store

TODAY = date(2025, 1, 10)
YESTERDAY = days_before(TODAY, 1)
NOW = snapshot_time(TODAY)


def minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dataset's historical minute bars."""
    return Dataset(spark, data_dir)["minute_bars"]


def load_indexed_bars(spark: SparkSession, data_dir: str) -> Bars:
    """Load historical minute bars for queries on recent days, with the dataset's inventory if available."""
    return Dataset(spark, data_dir).history()


def create_empty_store(spark: SparkSession) -> Store:
    """Create an empty store in a new work directory."""
    return Store(spark, new_work_dir(spark, "store"))


def create_seeded_store(dataset: Dataset) -> Store:
    """Create a store seeded with the dataset's history, live tier and daily table."""
    return Store(dataset.spark, new_work_dir(dataset.spark, "store"), dataset)
