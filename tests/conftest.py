"""Shared fixtures: the Spark session, sample tables and generated test datasets."""

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession

from nextcover.operators.skew import BROADCAST_ROWS_CONF, HOT_KEY_ROWS_CONF
from nextcover.runtime import build_session, local_table
from nextcover.sources.store import Store
from tests import books

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.log.level": "ERROR",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny stages, which are fastest with only the C1 JIT compiler enabled.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Xmn512m",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_book(spark, tmp_path_factory) -> str:
    return books.write_book(
        tmp_path_factory.mktemp("awkward"), books.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def planted_book(spark, tmp_path_factory) -> str:
    return books.write_book(
        tmp_path_factory.mktemp("planted"), books.make_learnable_tables()
    )


@pytest.fixture(scope="session")
def empty_book(spark, tmp_path_factory) -> str:
    return books.write_book(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def table(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from rows and a schema."""
    return partial(local_table, spark)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "output"))


@pytest.fixture
def fitted_rounds(monkeypatch) -> list[int]:
    """Record the boosting rounds (``maxIter``) of every ``GBTRegressor.fit`` call during the test."""
    rounds, original_fit = [], GBTRegressor.fit
    monkeypatch.setattr(
        GBTRegressor,
        "fit",
        lambda gbt, df: rounds.append(gbt.getMaxIter()) or original_fit(gbt, df),
    )
    return rounds


@contextmanager
def treating_tables_as_huge(spark: SparkSession) -> Iterator[None]:
    """Force the large-table code paths by lowering the hot-key threshold and disabling lookup broadcasts."""
    settings = {
        HOT_KEY_ROWS_CONF: "20",
        BROADCAST_ROWS_CONF: "0",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


@pytest.fixture
def as_if_huge(spark) -> Iterator[None]:
    with treating_tables_as_huge(spark):
        yield


@pytest.fixture
def small_splits(spark) -> Callable:
    """Return a context manager: ``with small_splits(n)`` limits file input splits to ``n`` bytes."""

    @contextmanager
    def limit_split_size(n_bytes: int = 100) -> Iterator[None]:
        spark.conf.set("spark.sql.files.maxPartitionBytes", n_bytes)
        try:
            yield
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")

    return limit_split_size
