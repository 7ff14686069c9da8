"""Fixtures for the corpus operators."""

import random
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, DataFrameWriter


@pytest.fixture
def choose() -> random.Random:
    return random.Random(7)


@pytest.fixture
def staged(monkeypatch) -> Iterator[list[DataFrame]]:
    """Record every DataFrame written as Parquet during the test."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return written_dfs
