"""A distributed cover tree: one shared top level of cells, with a materialized tree for each block below it."""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextcover.llm.cover_tree import CoverTree, farthest_first_traversal
from nextcover.runtime import materialize, scratch_tables

MAX_CELLS = 1024
"""Limits driver memory and broadcast size: the driver holds only a centre and a few statistics per cell."""

SAMPLES_PER_CELL = 16
_ROUTING_BATCH_SIZE = 2048


def choose_centres(vectors: DataFrame, block_rows: int) -> np.ndarray:
    """Choose one centre per ``block_rows`` rows of ``id`` and ``vector``, by farthest-first traversal of a sample.

    The sample has ``SAMPLES_PER_CELL`` rows per centre. It only affects pruning efficiency, since cell radii are
    computed from all rows.
    """
    n_rows = vectors.count()
    if not n_rows:
        return np.zeros((1, 0))
    n_cells = min(MAX_CELLS, ceil(n_rows / block_rows))
    sample_size = n_cells * SAMPLES_PER_CELL
    id_hash = F.xxhash64("id")
    candidates = vectors.filter(
        F.pmod(id_hash, F.lit(max(1, n_rows // (4 * sample_size)))) == 0
    ).orderBy(id_hash, "vector")
    sample = candidates.limit(sample_size).toArrow()["vector"].combine_chunks()
    return (
        farthest_first_traversal(_to_padded_matrix(sample).astype(np.float64), n_cells)
        if len(sample)
        else np.zeros((1, 0))
    )


def lookup_by_cell(values: np.ndarray) -> Column:
    """Return a column that looks up each row's ``cell`` in the integer array ``values``."""
    return F.expr(
        f"array({', '.join(f'{value:d}L' for value in values.tolist())})[cell]"
    )


@dataclass(frozen=True)
class CellIndex:
    """Vectors partitioned into cells by nearest centre, with per-cell row counts (``rows``) and covering ``radii``.

    A cell too large for one block, such as that of a heavily duplicated vector, is hash-partitioned into ``parts``.
    The first part holds the row with the minimum hash, so it is never empty; the others may be.
    ``trees`` is a materialized table with the ``cell``, ``part``, ``rows`` and serialized ``tree`` of each block.
    """

    centres: np.ndarray
    rows: np.ndarray
    radii: np.ndarray
    parts: np.ndarray
    trees: DataFrame

    @classmethod
    def build(cls, vectors: DataFrame, centres: np.ndarray, block_rows: int) -> Self:
        """Index rows of ``id`` and ``vector``, deduplicating by id and keeping the first vector in array sort order."""

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _ROUTING_BATCH_SIZE):
                    chunk = batch.slice(start, _ROUTING_BATCH_SIZE)
                    cell, distance = map(
                        pa.array, _assign_nearest_centre(chunk["vector"], centres)
                    )
                    yield chunk.append_column("cell", cell).append_column(
                        "distance", distance
                    )

        deduplicated = vectors.groupBy("id").agg(F.min("vector").alias("vector"))
        vector_type = deduplicated.schema["vector"].dataType.simpleString()
        (row_counts, min_hashes), radii = np.zeros(
            (2, len(centres)), np.int64
        ), np.zeros(len(centres))
        with scratch_tables() as stage:
            assigned = stage(
                deduplicated.mapInArrow(
                    assign_cells,
                    f"id long, vector {vector_type}, cell int, distance double",
                )
            )
            id_hash = F.xxhash64("id")
            for cell, *stats in (
                assigned.groupBy("cell")
                .agg(F.count("*"), F.max("distance"), F.min(id_hash))
                .collect()
            ):
                row_counts[cell], radii[cell], min_hashes[cell] = stats
            part_counts = -(-row_counts // block_rows)
            part = F.pmod(
                id_hash.bitwiseXOR(lookup_by_cell(min_hashes)),
                lookup_by_cell(part_counts),
            )
            partitioned = assigned.select("id", "vector", "cell", part.alias("part"))
            trees = partitioned.groupBy("cell", "part").applyInArrow(
                _build_block_tree, "cell int, part long, rows long, tree binary"
            )
            return cls(centres, row_counts, radii, part_counts, materialize(trees))


def _to_padded_matrix(vectors: pa.Array, min_width: int = 0) -> np.ndarray:
    values = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    points = np.zeros((len(vectors), lengths.max(initial=min_width)), values.dtype)
    points[np.arange(points.shape[1]) < lengths[:, None]] = values
    return points


def _assign_nearest_centre(
    vectors: pa.Array, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    points = _to_padded_matrix(vectors, centres.shape[1]).astype(np.float64)
    truncated_view = points[:, : centres.shape[1]]
    cells = (np.square(centres).sum(axis=1) - 2 * truncated_view @ centres.T).argmin(
        axis=1
    )
    truncated_view -= centres[cells]
    return cells.astype(np.int32), np.linalg.norm(points, axis=1)


def _build_block_tree(rows: pa.Table) -> pa.Table:
    tree = CoverTree.build(
        rows["id"].to_numpy(), _to_padded_matrix(rows["vector"].combine_chunks())
    ).to_bytes()
    return pa.table(
        {
            "cell": rows["cell"][:1],
            "part": rows["part"][:1],
            "rows": [len(rows)],
            "tree": [tree],
        }
    )
