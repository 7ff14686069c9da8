"""Approximate nearest neighbour search by cosine similarity, using multi-probe cross-polytope LSH.

Each data vector is hashed to one bucket per table, and each query probes the buckets most likely to contain its
neighbours. Candidates that share a bucket are scored by exact cosine similarity. The number of tables needed depends on
how much closer the true neighbours are than other vectors, so it is tuned on a sample of the queries.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import batched
from math import ceil, log2
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from nextcover.llm.cross_polytope import CrossPolytopeLSH
from nextcover.llm.frames import Stage, workspace
from nextcover.llm.workers import make_batch_udf
from nextcover.operators.cleaning import union_all
from nextcover.operators.ordered import top_n_per_group
from nextcover.operators.sampling import sample_rows
from nextcover.operators.skew import LookupTable, disable_broadcast
from nextcover.runtime import local_table, materialize, distribute_package
from nextcover.settings import SEED

_PAIRS_SCHEMA = "query_id long, vec_id long, score double"
_BUCKETS_PER_PROBE = 16
_EPSILON = 1e-9
_MAX_VALUES_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class IndexSettings:
    """Configuration of the LSH index.

    Tables have about ``bucket_rows`` vectors per bucket, and a query probes ``probes`` buckets per table. Tables are
    added until the target ``recall`` is reached on a sample of at most ``sample_queries`` queries. If ``max_tables``
    is not enough, the number of probes is doubled. ``tables_per_pass`` limits how many copies of the data are shuffled
    at once, and ``tile_rows`` how many vectors per side a task compares at once; neither affects the result.
    """

    recall: float = 0.96
    sample_queries: int = 400
    bucket_rows: int = 128
    probes: int = 32
    max_tables: int = 64
    tables_per_pass: int = 2
    tile_rows: int = 1024
    seed: int = SEED

    def __post_init__(self):
        if not 0 < self.recall <= 1:
            raise ValueError("recall must be above 0 and at most 1")


@dataclass(frozen=True)
class IndexLayout:
    """Fitted index parameters: the hash functions, table and probe counts, and the recall measured on the sample."""

    hashes: CrossPolytopeLSH
    tables: int
    probes: int
    sample_recall: float


class SearchResult(NamedTuple):
    """The result ``rows`` and the index ``layout``, which is None if there was nothing to search."""

    rows: DataFrame
    layout: IndexLayout | None


def find_nearest_neighbours(
    queries: DataFrame,
    data: DataFrame,
    k: int = 5,
    exclude_self: bool = True,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    settings: IndexSettings = IndexSettings(),
) -> SearchResult:
    """Find each query's approximate ``k`` nearest neighbours, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the double-precision cosine similarity of the original vectors, with ties broken by the smaller id.
    With ``exclude_self``, a query skips the vector with its own id. A query with too few candidates probes more
    buckets, so it gets fewer than ``k`` neighbours only if no more exist.

    Every valid row is indexed. Among identical vectors only the ``k + 1`` with the smallest ids can appear in a result,
    so they represent the rest. Shorter vectors are zero-padded. A row is skipped if its id, its vector or a component
    is null, a component is not finite, or the vector is empty or all zeros. If several valid vectors share an id, the
    first in array sort order is used. Other columns are ignored. The result is empty if either side has no valid rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    distribute_package()
    spark = data.sparkSession
    ranker = _TopKRanker(k, exclude_self)
    with workspace(spark) as stage:
        query_df = stage(_filter_valid_vectors(queries, id_col, vector_col))
        data_df = stage(
            top_n_per_group(
                _filter_valid_vectors(data, id_col, vector_col),
                ["vector"],
                ["id"],
                k + 1,
            ).drop("place")
        )
        layout = _fit_layout(query_df, data_df, ranker, settings, stage)
        pairs = (
            _search_index(query_df, data_df, layout, ranker, settings, stage)
            if layout
            else local_table(spark, [], _PAIRS_SCHEMA)
        )
        ranked = top_n_per_group(pairs, ["query_id"], [F.desc("score"), "vec_id"], k)
        return SearchResult(
            materialize(
                ranked.selectExpr("query_id", "place AS rank", "vec_id", "score")
            ),
            layout,
        )


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    is_float32 = df.select(vector_col).schema[0].dataType.elementType == FloatType()
    vector = F.col(vector_col).cast("array<float>" if is_float32 else "array<double>")
    vectors = df.select(F.col(id_col).cast("long"), vector).toDF("id", "vector")
    is_valid = "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0) AND id IS NOT NULL"
    return vectors.filter(is_valid).groupBy("id").agg(F.min("vector").alias("vector"))


def _to_scaled_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Convert vectors to a zero-padded matrix.

    Each row is scaled by a power of two, which prevents overflow without changing cosine similarity.
    """
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(matrix).sum(axis=1))


def _to_unit_vectors(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    matrix = _to_scaled_matrix(vectors, dimensions)
    return matrix / _l2_norms(matrix)[:, None]


@dataclass(frozen=True)
class _TopKRanker:
    """Selects the top-k pairs per query, both within a task and across tasks."""

    k: int
    exclude_self: bool

    def rerank(
        self,
        queries: pa.Table,
        data: pa.Table,
        dimensions: int,
        min_scores: np.ndarray | float = -np.inf,
    ) -> pa.Table:
        """Return each query's top-k pairs from two small ``id``/``vector`` tables, skipping those below ``min_scores``.

        The rounding error of a matrix product depends on its shape, so it is used only to select candidates. Their
        scores are then recomputed with a fixed summation order, which makes them identical in every bucket.
        """
        query_ids = queries["id"].to_numpy()
        data_ids = data["id"].to_numpy()
        query_vecs = _to_scaled_matrix(queries["vector"], dimensions)
        data_vecs = _to_scaled_matrix(data["vector"], dimensions)
        norm_products = np.outer(_l2_norms(query_vecs), _l2_norms(data_vecs))
        approx_scores = query_vecs @ data_vecs.T / norm_products
        if self.exclude_self:
            approx_scores[query_ids[:, None] == data_ids] = -np.inf
        kth_scores = (
            np.partition(approx_scores, -self.k, axis=1)[:, [-self.k]]
            if len(data_ids) > self.k
            else -np.inf
        )
        rows, columns = np.nonzero(
            approx_scores > np.maximum(kth_scores, min_scores) - _EPSILON
        )
        chunks = np.array_split(
            np.arange(len(rows)), len(rows) * dimensions // _MAX_VALUES_PER_BATCH + 1
        )
        dot_products = np.concatenate(
            [
                (query_vecs[rows[chunk]] * data_vecs[columns[chunk]]).sum(axis=1)
                for chunk in chunks
            ]
        )
        scores = dot_products / norm_products[rows, columns] + 0.0
        order = np.lexsort((data_ids[columns], -scores, rows))
        top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < self.k]
        return pa.table(
            {
                "query_id": query_ids[rows[top_k]],
                "vec_id": data_ids[columns[top_k]],
                "score": scores[top_k],
            }
        )

    def best(self, pairs: DataFrame) -> DataFrame:
        """Return the top-k distinct pairs per query. Each task prunes the other pairs before the shuffle."""
        rank = F.dense_rank().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return (
            pairs.withColumn("place", rank)
            .filter(F.col("place") <= self.k)
            .drop("place")
            .distinct()
        )


def _fit_layout(
    queries: DataFrame,
    data: DataFrame,
    ranker: _TopKRanker,
    settings: IndexSettings,
    stage: Stage,
) -> IndexLayout | None:
    """Size the hash tables from the row count, and add tables until the query sample reaches the target recall."""
    n_rows = data.count()
    max_length = queries.union(data).agg(F.max(F.size("vector"))).first()[0]
    sample = (
        sample_rows(queries, ["id"], settings.sample_queries, settings.seed)
        .toArrow()
        .sort_by("id")
    )
    if not n_rows or not len(sample):
        return None
    dimensions = 1 << ceil(log2(max_length))
    bits = round(
        log2(max(n_rows / settings.bucket_rows, settings.probes * _BUCKETS_PER_PROBE))
    )
    lsh = CrossPolytopeLSH(dimensions, bits, settings.seed)
    ground_truth = _find_exact_neighbours(
        sample, data, dimensions, ranker, settings.tile_rows, stage
    )
    if not len(ground_truth):
        return None
    query_vecs = _to_unit_vectors(sample["vector"], dimensions)
    neighbour_vecs = _to_unit_vectors(ground_truth["vector"], dimensions)
    query_indices = np.searchsorted(
        sample["id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    probes = settings.probes
    while True:
        is_found = np.zeros(len(ground_truth), bool)
        for table in range(settings.max_tables):
            probed_buckets = lsh.probes(query_vecs, table, probes)[query_indices]
            is_found |= (
                probed_buckets == lsh.buckets(neighbour_vecs, table)[:, None]
            ).any(axis=1)
            if is_found.mean() >= settings.recall:
                return IndexLayout(lsh, table + 1, probes, float(is_found.mean()))
        probes *= 2


def _find_exact_neighbours(
    sample: pa.Table,
    data: DataFrame,
    dimensions: int,
    ranker: _TopKRanker,
    tile_rows: int,
    stage: Stage,
) -> pa.Table:
    """Return the ``vector`` of each exact top-k neighbour of each sampled ``query_id``, using a brute-force scan."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), tile_rows):
                yield from ranker.rerank(
                    sample, pa.table(batch.slice(start, tile_rows)), dimensions
                ).to_batches()

    top_k = stage(
        ranker.best(data.mapInArrow(score_batches, _PAIRS_SCHEMA)).selectExpr(
            "query_id", "vec_id AS id"
        )
    )
    return LookupTable(top_k).attach(data, ["id"], "inner", may_be_hot=False).toArrow()


def _search_index(
    queries: DataFrame,
    data: DataFrame,
    layout: IndexLayout,
    ranker: _TopKRanker,
    settings: IndexSettings,
    stage: Stage,
) -> DataFrame:
    """Probe the tables in batches, then retry queries with fewer than ``k`` neighbours using increasingly more probes.

    Each query's current ``k``-th score is a lower bound, so later passes emit only pairs that could enter its top k.
    """

    def rerank_tile(tile: pa.Table) -> pa.Table:
        is_query = tile["is_query"].to_numpy()
        min_scores = tile["floor"].to_numpy()[is_query, None]
        return ranker.rerank(
            tile.filter(is_query),
            tile.filter(~is_query),
            layout.hashes.dimensions,
            min_scores,
        )

    def get_kth_scores(pairs: DataFrame) -> DataFrame:
        stats = pairs.groupBy(F.col("query_id").alias("id")).agg(
            F.count("*").alias("n"), F.min("score").alias("floor")
        )
        return disable_broadcast(stats.filter(F.col("n") == ranker.k).drop("n"))

    def run_pass(
        pairs: DataFrame,
        query_df: DataFrame,
        layout: IndexLayout,
        tables: tuple[int, ...],
    ) -> DataFrame:
        with workspace(data.sparkSession) as stage_temp:
            queries_with_bounds = query_df.join(get_kth_scores(pairs), "id", "left")
            tiles = _build_tiles(
                queries_with_bounds,
                data,
                layout,
                tables,
                settings.tile_rows,
                stage_temp,
            )
            new_pairs = tiles.groupBy("bucket", "query_tile", "data_tile").applyInArrow(
                rerank_tile, _PAIRS_SCHEMA
            )
            return stage(ranker.best(pairs.union(new_pairs)))

    pairs = local_table(data.sparkSession, [], _PAIRS_SCHEMA)
    for tables in batched(range(layout.tables), settings.tables_per_pass):
        pairs = run_pass(pairs, queries, layout, tables)
    while layout.probes < 2**layout.hashes.bits:
        queries = stage(queries.join(get_kth_scores(pairs), "id", "anti"))
        if queries.isEmpty():
            break
        layout = replace(layout, probes=layout.probes * _BUCKETS_PER_PROBE)
        pairs = run_pass(pairs, queries, layout, (0,))
    return pairs


def _build_tiles(
    queries: DataFrame,
    data: DataFrame,
    layout: IndexLayout,
    tables: tuple[int, ...],
    tile_rows: int,
    stage: Stage,
) -> DataFrame:
    """Hash queries and data into buckets. Skewed buckets are split into a grid with each pair in exactly one tile."""
    sides = [
        side.withColumns(
            {
                "is_query": F.lit(side is queries),
                "buckets": _probe_buckets(layout.hashes, tables, probes),
            }
        )
        for side, probes in ((queries, layout.probes), (data, 1))
    ]
    hashed = stage(union_all(sides)).fillna(-np.inf, "floor")
    entries = hashed.selectExpr(
        "id", "vector", "floor", "is_query", "explode(buckets) AS bucket"
    )
    tile_counts = entries.groupBy("bucket").agg(
        F.expr(f"ceil(count_if(is_query) / {tile_rows:d}) AS query_tiles"),
        F.expr(f"ceil(count_if(NOT is_query) / {tile_rows:d}) AS data_tiles"),
    )
    skewed_buckets = LookupTable(
        stage(tile_counts.filter("greatest(query_tiles, data_tiles) > 1"))
    )
    tiled = skewed_buckets.attach(entries, ["bucket"]).fillna(
        1, ["query_tiles", "data_tiles"]
    )
    tiled = tiled.filter("least(query_tiles, data_tiles) > 0")
    for side, is_on_side in (("query", "is_query"), ("data", "NOT is_query")):
        tile_ids = f"IF({is_on_side}, array(pmod(xxhash64(id), {side}_tiles)), sequence(0L, {side}_tiles - 1))"
        tiled = tiled.withColumn(f"{side}_tile", F.explode(F.expr(tile_ids))).drop(
            f"{side}_tiles"
        )
    return tiled


def _probe_buckets(
    lsh: CrossPolytopeLSH, tables: tuple[int, ...], probes: int
) -> Column:
    """Return the ids of the buckets to probe for each row's ``vector``. Bucket ids are unique across tables."""

    def get_bucket_ids(unit_vecs: np.ndarray, table: int) -> np.ndarray:
        buckets = (
            lsh.probes(unit_vecs, table, probes)
            if probes > 1
            else lsh.buckets(unit_vecs, table)[:, None]
        )
        return buckets + (table << lsh.bits)

    def hash_batch(vectors: pa.Array) -> pa.Array:
        unit_vecs = _to_unit_vectors(vectors, lsh.dimensions)
        chunk_size = max(
            1, _MAX_VALUES_PER_BATCH // (probes * min(probes, 2 * lsh.dimensions))
        )
        chunks = (
            unit_vecs[start : start + chunk_size]
            for start in range(0, len(unit_vecs), chunk_size)
        )
        buckets = np.block(
            [[get_bucket_ids(chunk, table) for table in tables] for chunk in chunks]
        )
        return pa.FixedSizeListArray.from_arrays(
            buckets.ravel(), buckets.shape[1]
        ).cast(pa.list_(pa.int64()))

    return make_batch_udf(hash_batch, "array<long>")("vector")
