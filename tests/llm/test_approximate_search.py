"""Tests for cross-polytope LSH and approximate nearest neighbour search, checked against brute force."""

from dataclasses import replace

import numpy as np
import pytest

from nextcover.llm import jobs
from nextcover.llm.approximate_search import IndexSettings, find_nearest_neighbours
from nextcover.llm.cross_polytope import CrossPolytopeLSH, hadamard_transform
from tests.comparing import assert_ranked, collect_tuples

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def check_and_compute_recall(result_df, vectors, query_ids, k=5):
    """Validate the scores and ranks, and return recall@k against the exact nearest neighbours."""
    pdf = result_df.toPandas()
    unit_vectors = l2_normalize(vectors)
    assert pdf.groupby("query_id").vec_id.nunique().to_dict() == dict.fromkeys(
        query_ids, k
    )
    assert len(pdf) == k * len(query_ids) and (pdf.query_id != pdf.vec_id).all()
    np.testing.assert_allclose(
        pdf.score,
        (unit_vectors[pdf.query_id] * unit_vectors[pdf.vec_id]).sum(1),
        atol=1e-14,
    )
    assert_ranked(pdf, ["query_id"], tie="vec_id")
    ground_truth = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in [
            i
            for i in np.argsort(
                -(unit_vectors * unit_vectors[query_id]).sum(1), kind="stable"
            )
            if i != query_id
        ][:k]
    }
    return len(ground_truth & set(zip(pdf.query_id, pdf.vec_id, strict=True))) / len(
        ground_truth
    )


def test_hadamard_transform_matches_matrix_multiplication():
    matrix = (
        np.array(
            [
                [(-1) ** (row & column).bit_count() for column in range(16)]
                for row in range(16)
            ]
        )
        / 4
    )
    vectors = np.random.default_rng(1).normal(size=(16, 3))
    np.testing.assert_allclose(
        hadamard_transform(vectors), matrix @ vectors, atol=1e-12
    )


def test_probes_start_at_query_bucket_and_visit_each_bucket_once():
    lsh = CrossPolytopeLSH(8, 10, seed=1)
    vectors = l2_normalize(np.random.default_rng(2).normal(size=(50, 8)))
    all_probes = lsh.probes(vectors, 3, 5000)
    assert (np.sort(all_probes) == np.arange(1024)).all()
    assert (all_probes[:, 0] == lsh.buckets(vectors, 3)).all()
    assert (lsh.probes(vectors, 3, 6) == all_probes[:, :6]).all()


def test_similar_vectors_collide_more_often_than_random_pairs():
    rng = np.random.default_rng(3)
    lsh = CrossPolytopeLSH(64, 7, seed=1)
    vectors = rng.normal(size=(4000, 64))
    buckets, noisy_buckets = (
        lsh.buckets(l2_normalize(vectors + noise * rng.normal(size=vectors.shape)), 0)
        for noise in (0, 0.3)
    )
    assert (
        (buckets == noisy_buckets).mean() > 0.5
        and (buckets == np.roll(buckets, 1)).mean() < 0.02
        and len(set(buckets)) == 128
    )
    assert (lsh.buckets(l2_normalize(-vectors), 0) == (buckets + 64) % 128).all()


def test_job_meets_recall_target_on_sample_data(spark, sample_tables):
    embeddings_pdf = (
        jobs.read_table(spark, sample_tables, "embeddings").orderBy("vec_id").toPandas()
    )
    vectors = np.stack(embeddings_pdf.embedding).astype(float)
    assert (
        check_and_compute_recall(
            jobs.approximate_neighbours(spark, sample_tables),
            vectors,
            range(0, len(vectors), 50),
        )
        >= 0.9
    )


@pytest.mark.parametrize(("spread", "largest_share"), [(0.4, 0.15), (100, 0.75)])
def test_recall_generalizes_beyond_sample_and_clustered_data_reduces_search_cost(
    table, spread, largest_share
):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 48))[np.arange(6000) % 300] + spread * rng.normal(
        size=(6000, 48)
    )
    df = table(enumerate(vectors.tolist()), VECTOR_SCHEMA)
    settings = IndexSettings(sample_queries=100, bucket_rows=8, tables_per_pass=8)
    result_df, layout = find_nearest_neighbours(
        df.where("vec_id % 7 = 0"), df, settings=settings
    )
    assert check_and_compute_recall(result_df, vectors, range(0, 6000, 7)) >= 0.9
    assert layout.tables * layout.probes / 2**layout.hashes.bits < largest_share


def test_handles_duplicate_vectors_and_skewed_buckets(table, as_if_huge):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(900, 16))
    vectors[::3], vectors[1::3] = vectors[0], vectors[1] + 0.01 * vectors[1::3]
    df = table(enumerate(vectors.tolist()), VECTOR_SCHEMA)
    settings = IndexSettings(tables_per_pass=64)
    baseline_df = find_nearest_neighbours(
        df.where("vec_id % 10 = 0"), df, settings=settings
    ).rows
    tiled_df = find_nearest_neighbours(
        df.where("vec_id % 10 = 0"), df, settings=replace(settings, tile_rows=20)
    ).rows
    assert sorted(collect_tuples(tiled_df)) == sorted(collect_tuples(baseline_df))
    assert check_and_compute_recall(baseline_df, vectors, range(0, 900, 10)) >= 0.9
    assert [
        row.vec_id
        for row in baseline_df.where("query_id = 0").orderBy("rank").collect()
    ] == [3, 6, 9, 12, 15]


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(table):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1e300, 0.0]),
        (2, [3e-320]),
        (3, [-2.0, 0.0, 0.0]),
        (4, [0.0, 1.0]),
        (4, [5.0, 5.0]),
        (None, [1.0]),
    ]
    rows += [rows[0], *enumerate(invalid_vectors, 10)]
    df = table(
        [(*row, "x", 0) for row in rows], f"{VECTOR_SCHEMA}, id string, score int"
    )
    result_df = find_nearest_neighbours(df.where("vec_id = 1 OR vec_id >= 10"), df).rows
    assert sorted(collect_tuples(result_df)) == [
        (1, 1, 2, 1.0),
        (1, 2, 4, 0.0),
        (1, 3, 3, -1.0),
    ]
    with_self_df = find_nearest_neighbours(
        df.where("vec_id = 2"), df, 9, False, settings=IndexSettings(recall=0.1)
    ).rows
    assert sorted(collect_tuples(with_self_df)) == [
        (2, 1, 1, 1.0),
        (2, 2, 2, 1.0),
        (2, 3, 4, 0.0),
        (2, 4, 3, -1.0),
    ]


def test_returns_empty_result_without_queries_or_candidates(table):
    single_row_df = table([(1, [1.0])], VECTOR_SCHEMA)
    for queries_df, corpus_df in (
        (single_row_df, single_row_df),
        (single_row_df.limit(0), single_row_df),
        (single_row_df, single_row_df.limit(0)),
    ):
        result_df, layout = find_nearest_neighbours(queries_df, corpus_df)
        assert (
            result_df.isEmpty()
            and result_df.columns == ["query_id", "rank", "vec_id", "score"]
            and layout is None
        )
