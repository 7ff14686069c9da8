"""Exact top-k maximum inner product search."""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from nextcover.llm.cover_tree import CoverTree, DualTreeSearch, find_candidate_balls
from nextcover.llm.vector_cells import CellIndex, choose_centres, lookup_by_cell
from nextcover.operators.ordered import top_n_per_group
from nextcover.runtime import materialize, distribute_package

BLOCK_ROWS = 4096
BLOCK_PAIRS_PER_TASK = 16

_MAX_SQUARED_NORM = {"long": 2.0**62, "double": 1e300}
_VISITS_SCHEMA = (
    "block long, rows long, tree binary, floors array<double>, cells array<int>"
)
_COPARTITION_KEYS = ("cell", "part", "share")


def quantize(vector: Column, scale: int = 256) -> Column:
    """Convert each component ``x`` to the long ``floor(scale * x)``, or to null if non-finite or out of range."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_k_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int = 5,
    exclude_self: bool = True,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return up to ``k`` highest-scoring data vectors per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Queries and data share the top level of a cover tree and are indexed below it in blocks of about ``block_rows``.
    Each query block gets lower bounds on its ``k``-th scores from the most promising data block, then searches only the
    cells whose covering radii allow them to reach those bounds. Tasks emit at most their top ``k`` per query. Uniformly
    distributed high-dimensional vectors cannot be pruned, so they cost O(queries * rows).

    Scores are exact longs if both inputs hold integers, and doubles otherwise. Ties go to the smaller id. With
    ``exclude_self``, a query skips the vector with the same id. Shorter vectors are zero-padded. Rows are ignored if
    the id, the vector or a component is null, or if a component is non-finite or large enough to overflow a score.
    Valid vectors are deduplicated by id, keeping the first in array sort order.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    distribute_package()
    element_types = [
        df.select(vector_col).schema[0].dataType.elementType for df in (queries, data)
    ]
    numeric_type = (
        "long"
        if all(isinstance(element_type, IntegralType) for element_type in element_types)
        else "double"
    )
    valid_dfs = (
        _filter_valid_vectors(df, id_col, vector_col, numeric_type)
        for df in (queries, data)
    )
    plan = SearchPlan.find(*valid_dfs, k, exclude_self, block_rows)

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for query_row, *trees in _iter_tree_pairs(batches):
            pairs = DualTreeSearch(
                *trees, k, exclude_self, query_row["floors"][0].values.to_numpy()
            ).run()
            yield pa.record_batch([*pairs], ["query_id", "vec_id", "score"])

    copartitioned = _copartition_blocks(
        plan.visits, plan.data.trees, plan.data.parts, block_rows
    )
    candidates = copartitioned.mapInArrow(
        search_blocks, f"query_id long, vec_id long, score {numeric_type}"
    )
    ranked = top_n_per_group(candidates, ["query_id"], [F.desc("score"), "vec_id"], k)
    return ranked.selectExpr("query_id", "place AS rank", "vec_id", "score")


@dataclass(frozen=True)
class SearchPlan:
    """The ``data`` index and the materialized query blocks to search it with.

    ``visits`` has one row per query block, with its score lower bounds (``floors``) and its unpruned ``cells``.
    """

    data: CellIndex
    visits: DataFrame

    @classmethod
    def find(
        cls,
        queries: DataFrame,
        vectors: DataFrame,
        k: int,
        exclude_self: bool,
        block_rows: int,
    ) -> Self:
        """Index two DataFrames of ``id`` and ``vector``, and prune the (query block, cell) pairs."""
        centres = choose_centres(vectors, block_rows)
        query_index, data_index = (
            CellIndex.build(df, centres, block_rows) for df in (queries, vectors)
        )
        non_empty_cells = np.flatnonzero(data_index.rows).astype(np.int32)
        bounding_balls = centres[non_empty_cells], data_index.radii[non_empty_cells]

        def prune_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for query_row, query_tree, data_tree in _iter_tree_pairs(batches):
                search = DualTreeSearch(query_tree, data_tree, k, exclude_self)
                search.run()
                lower_bounds = search.floors()
                candidate_cells = non_empty_cells[
                    find_candidate_balls(query_tree, lower_bounds, *bounding_balls)
                ]
                block = query_row.select(["block", "rows", "tree"])
                yield block.append_column(
                    "floors", pa.array([lower_bounds])
                ).append_column("cells", pa.array([candidate_cells]))

        # Start from a well-populated cell: one with only a few outliers would give weak lower bounds, or none.
        populated_cells = np.flatnonzero(data_index.rows >= data_index.rows.mean() / 2)
        initial_cell = lookup_by_cell(
            populated_cells[(centres @ centres[populated_cells].T).argmax(axis=1)]
        ).cast("int")
        query_blocks = query_index.trees.withColumns(
            {"block": F.xxhash64("cell", "part"), "cells": F.array(initial_cell)}
        )
        query_blocks = query_blocks.selectExpr(
            "block", "rows", "tree", "cast(NULL AS array<double>) AS floors", "cells"
        )
        copartitioned = _copartition_blocks(
            query_blocks, data_index.trees, data_index.parts.clip(max=1), block_rows
        )
        return cls(
            data_index,
            materialize(copartitioned.mapInArrow(prune_cells, _VISITS_SCHEMA)),
        )

    def joined_share(self) -> float:
        """Return the fraction of (query block, data block) pairs that must still be joined after pruning."""
        cells = self.visits.selectExpr("explode(cells) AS cell")
        n_joined_pairs = cells.agg(F.sum(lookup_by_cell(self.data.parts))).first()[0]
        return (
            n_joined_pairs / (self.visits.count() * int(self.data.parts.sum()))
            if n_joined_pairs
            else 0.0
        )


def _filter_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str, numeric_type: str
) -> DataFrame:
    vectors = df.select(
        F.col(id_col).cast("long"), F.col(vector_col).cast(f"array<{numeric_type}>")
    ).toDF("id", "vector")
    squared_norm = F.expr(
        "aggregate(vector, 0D, (total, x) -> total + double(x) * double(x))"
    )
    return vectors.filter(
        F.col("id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM[numeric_type])
    )


def _copartition_blocks(
    query_blocks: DataFrame,
    data_blocks: DataFrame,
    blocks_per_cell: np.ndarray,
    block_rows: int,
) -> DataFrame:
    """Co-partition the first ``blocks_per_cell`` data blocks of each cell with the query blocks that probe them.

    Within a partition, each data block is followed by its query blocks. A data block is shuffled once, unless it has
    enough query blocks for several tasks: those are then salted by ``share``, and the data block is replicated.
    """
    probes = query_blocks.selectExpr(
        "explode(cells) AS cell", "block", "rows", "tree", "floors"
    )
    cell_load = np.zeros(len(blocks_per_cell))
    for cell, n_rows in probes.groupBy("cell").sum("rows").collect():
        cell_load[cell] = n_rows / (block_rows * BLOCK_PAIRS_PER_TASK)
    salts_per_cell = np.ceil(cell_load).astype(np.int64)

    def explode_range(counts: np.ndarray) -> Column:
        return F.explode(F.sequence(F.lit(0), lookup_by_cell(counts) - 1))

    probes = probes.filter(lookup_by_cell(blocks_per_cell) > 0).withColumn(
        "part", explode_range(blocks_per_cell)
    )
    probes = probes.withColumn("share", F.pmod("block", lookup_by_cell(salts_per_cell)))
    probed_blocks = data_blocks.filter(
        (F.col("part") < lookup_by_cell(blocks_per_cell))
        & (lookup_by_cell(salts_per_cell) > 0)
    )
    probed_blocks = probed_blocks.withColumn("share", explode_range(salts_per_cell))
    n_groups = int(salts_per_cell @ blocks_per_cell)
    parallelism = data_blocks.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        1,
        min(n_groups, parallelism),
        ceil(cell_load @ blocks_per_cell),
        ceil(n_groups / BLOCK_PAIRS_PER_TASK),
    )
    copartitioned = probed_blocks.unionByName(
        probes, allowMissingColumns=True
    ).repartition(n_partitions, *_COPARTITION_KEYS)
    return copartitioned.sortWithinPartitions(
        *_COPARTITION_KEYS, F.asc_nulls_first("block")
    )


def _iter_tree_pairs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, CoverTree, CoverTree]]:
    """Yield (query row, query tree, data tree) for each query block in the output of :func:`_copartition_blocks`."""
    data_key = data_tree = None
    for row in (
        batch.slice(index, 1) for batch in batches for index in range(len(batch))
    ):
        key = [row[name][0] for name in _COPARTITION_KEYS]
        tree = CoverTree.from_bytes(row["tree"][0].as_py())
        if not row["block"][0].is_valid:
            data_key, data_tree = key, tree
        elif key == data_key:
            yield row, tree, data_tree
