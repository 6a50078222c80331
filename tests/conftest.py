from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from candlemill.session import build_session
from candlemill.sources.dataset import Dataset
from candlemill.sources.store import Store
from tests.awkward import write_edge_case_dataset
from tests.building import write_dataset


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    session = build_session("candlemill-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def datasets(tmp_path_factory) -> dict[str, str]:
    """Return dataset directories by name: generated market data, a small edge-case dataset and an empty dataset."""
    return {
        "market": str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"),
        "awkward": write_edge_case_dataset(tmp_path_factory.mktemp("awkward")),
        "empty": write_dataset(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(params=["market", "awkward", "empty"])
def dataset(request) -> str:
    return request.param


@pytest.fixture
def data_dir(dataset, datasets) -> str:
    return datasets[dataset]


@pytest.fixture(scope="module")
def started_queries(request, spark, datasets):
    """Submit the module's selected queries to a thread pool up front, since a single query leaves most cores idle."""

    def run_query(query, dataset: str) -> pa.Table:
        return query(spark.newSession(), datasets[dataset]).toArrow()

    tests = [
        item
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["query"], item.callspec.params["dataset"])
        for item in tests
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {case: pool.submit(run_query, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(query, dataset, started_queries) -> pa.Table:
    """Return the result of the test's ``query`` parameter on the current dataset."""
    return started_queries.pop((query, dataset)).result()


@pytest.fixture
def dataset_of(spark, tmp_path_factory):
    """Return a factory that builds a Dataset from lists of rows. Omitted tables are empty."""
    return lambda **tables: Dataset(
        spark, write_dataset(tmp_path_factory.mktemp("dataset"), **tables)
    )


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, tmp_path / "store")


@pytest.fixture
def store_of(spark, dataset_of, tmp_path_factory):
    """Return a factory that builds a Store seeded with the given rows."""
    return lambda **tables: Store(
        spark, tmp_path_factory.mktemp("store"), dataset_of(**tables)
    )
