"""Tests for distributed union-find and the staging, lookup enrichment and batch slicing helpers."""

import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from nextcover.llm import workers
from nextcover.llm.components import connected_components
from nextcover.llm.frames import enrich_with_lookup, workspace
from tests.llm.corpus import find_connected_components


@pytest.mark.parametrize("links_per_task", [150, 10_000])
def test_components_match_reference_regardless_of_task_count(
    spark, table, choose, links_per_task
):
    chain_edges = [(node, node + 1) for node in range(400)]
    star_edges = [(-(2**63), 1000 + node) for node in range(300)]
    random_edges = [
        (choose.randrange(2000, 2400), choose.randrange(2400, 2800)) for _ in range(300)
    ]
    edges = chain_edges + star_edges + random_edges + random_edges[:9]
    with workspace(spark) as stage:
        result = connected_components(
            table(edges, "a long, b long"), stage, links_per_task
        ).collect()
    nodes = {node for edge in edges for node in edge}
    assert len(result) == len(nodes)
    assert find_connected_components(nodes, result) == find_connected_components(
        nodes, edges
    )
    assert len({row.component for row in result}) == len(
        set(find_connected_components(nodes, edges).values())
    )


def test_self_loops_and_null_endpoints_produce_no_components(spark, table):
    with workspace(spark) as stage:
        assert connected_components(
            table([(1, 1), (None, 2)], "a long, b long"), stage
        ).isEmpty()


def test_workspace_deletes_staged_tables_and_restores_session_config(spark):
    original_setting = spark.conf.get(
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    )
    with workspace(spark) as stage:
        staged_path = stage(spark.range(3)).inputFiles()[0].removeprefix("file://")
        assert os.path.exists(staged_path)
    assert not os.path.exists(staged_path)
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == original_setting
    )


@pytest.mark.parametrize("hot_keys", [False, True])
def test_enrich_with_lookup_preserves_arbitrary_column_names(
    table, as_if_huge, hot_keys
):
    column_names = ["k", "key", "row", "_salt", "_key", "a.b", "fact"]
    df = table(
        [(i % 2, *"uvwxyz") for i in range(60)],
        ", ".join(["k int", *(f"`{n}` string" for n in column_names[1:])]),
    )
    result_df = enrich_with_lookup(
        df, F.col("k"), table([(1, 5)], "k int, fact int"), lambda row: row, hot_keys
    )
    assert result_df.columns == column_names
    assert (
        sorted(map(tuple, result_df.collect()))
        == [(0, *"uvwxy", None)] * 30 + [(1, *"uvwxy", 5)] * 30
    )


def test_batches_are_sliced_by_byte_size_on_row_boundaries(monkeypatch):
    monkeypatch.setattr(workers, "BATCH_BYTES", 100)
    texts = ["a" * 30, "b" * 30, "c" * 500, "d", "e"]
    slices = [
        chunk.to_pylist() for (chunk,) in workers.iter_bounded_slices(pa.array(texts))
    ]
    assert slices == [texts[:2], texts[2:3], texts[3:]]
