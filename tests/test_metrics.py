"""Test score fusion and ranking metrics on worked examples, and check stacking against Newton's method."""

import numpy as np
import pytest

from nextcover.functions.scores import (
    min_max_scale,
    rank_by,
    reciprocal_rank_fusion,
    softmax,
)
from nextcover.models.stacking import stack_scores
from nextcover.operators import metrics
from nextcover.plans.evaluation.jobs import SCORE_COLUMNS, stack_ranker_scores
from tests.comparing import collect_column, run_sql_statement, collect_tuples

QUERY_KEY = ["query_id"]


def make_ranked_queries(table, *queries):
    """Build a DataFrame with one query per list of labels, each list given in rank order."""
    rows = [
        (query, rank, label)
        for query, labels in enumerate(queries)
        for rank, label in enumerate(labels, start=1)
    ]
    return table(rows, "query_id INT, rank INT, label INT")


def scored(table, *queries):
    rows = [
        (query, candidate, score)
        for query, scores in enumerate(queries)
        for candidate, score in enumerate(scores)
    ]
    return table(rows, "query_id INT, candidate_id INT, score DOUBLE")


def evaluate_in_row_order(df, expression):
    return collect_column(
        df.withColumn("result", expression).orderBy("query_id", "candidate_id"),
        "result",
    )


def test_ndcg_is_normalized_by_ideal_ranking(table):
    assert metrics.compute_ranking_metrics(
        make_ranked_queries(table, [1, 0, 1]), QUERY_KEY
    ).first().ndcg3 == pytest.approx(0.9197, abs=1e-4)


def test_reciprocal_rank_is_zero_beyond_k(table):
    metrics_df = metrics.compute_query_metrics(
        make_ranked_queries(table, [1], [0, 1], [0, 0, 0, 1]), QUERY_KEY
    ).orderBy("query_id")
    assert collect_tuples(metrics_df.select("mrr3", "mrr5")) == [
        (1, 1),
        (0.5, 0.5),
        (0, 0.25),
    ]


def test_query_without_positives_counts_as_miss_and_is_excluded_from_ndcg(table):
    result = metrics.compute_ranking_metrics(
        make_ranked_queries(table, [1, 0], [0, 0]), QUERY_KEY
    ).first()
    assert (result.hr1, result.ndcg3) == (0.5, 1.0)


def test_min_max_scale_handles_constant_and_null_scores(table):
    df = scored(table, [2.0, 4.0, 6.0, None], [3.0, 3.0, None])
    assert evaluate_in_row_order(df, min_max_scale("score", QUERY_KEY)) == [
        0,
        0.5,
        1,
        0,
        0,
        0,
        0,
    ]
    assert evaluate_in_row_order(
        df, min_max_scale("score", QUERY_KEY, constant=0.5)
    ) == [0, 0.5, 1, 0, 0.5, 0.5, 0]


def test_softmax_is_numerically_stable_and_applies_temperature(table):
    df = scored(table, [5000.0, 5000.0 + 2 * np.log(3), None])
    assert evaluate_in_row_order(df, softmax("score", QUERY_KEY)) == pytest.approx(
        [0.1, 0.9, None]
    )
    assert evaluate_in_row_order(
        df, softmax("score", QUERY_KEY, temperature=2)
    ) == pytest.approx([0.25, 0.75, None])


def test_rounding_preserves_ties_despite_floating_point_error(table):
    df = scored(table, [None, 0.3, 0.1 + 0.2])
    assert evaluate_in_row_order(df, rank_by("score", QUERY_KEY)) == [3, 2, 1]
    assert evaluate_in_row_order(df, rank_by("score", QUERY_KEY, decimals=9)) == [
        3,
        1,
        2,
    ]


def test_reciprocal_rank_fusion(table):
    fused_scores = collect_column(
        table([(1, 2)], "a INT, b INT"), reciprocal_rank_fusion({"a": 0.5, "b": 0.5})
    )
    assert fused_scores == pytest.approx([0.016261], abs=1e-6)


def test_objective_weights_must_sum_to_one(spark):
    with pytest.raises(ValueError, match="sum to 1"):
        metrics.weighted_objective({"hr3": 0.4, "ndcg3": 0.5})


def test_stacking_matches_newton_method_solution(spark, sample_tables):
    scores_pdf = (
        run_sql_statement("scores", sample_tables)
        .to_pandas()
        .sort_values(["query_id", "candidate_id"])
    )
    by_query = scores_pdf.groupby("query_id")[list(SCORE_COLUMNS)]
    min_scores = by_query.transform("min")
    max_scores = by_query.transform("max")
    features = (
        ((scores_pdf[list(SCORE_COLUMNS)] - min_scores) / (max_scores - min_scores))
        .fillna(0)
        .to_numpy()
    )
    is_train = (scores_pdf.fold < scores_pdf.fold.max()).to_numpy()
    x = features[is_train]
    y = scores_pdf.label.to_numpy()[is_train]
    sample_weights = 10 / (2 * np.where(y == 1, y.mean(), 1 - y.mean()))
    weights = np.zeros(3)
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = np.eye(3) + (x.T * sample_weights * p * (1 - p)) @ x
        weights -= np.linalg.solve(hessian, weights + x.T @ (sample_weights * (p - y)))

    stacked_pdf = (
        stack_ranker_scores(spark, sample_tables)
        .toPandas()
        .sort_values(["query_id", "candidate_id"])
    )
    np.testing.assert_allclose(
        stacked_pdf[["weight_a", "weight_b", "weight_transition"]].iloc[0],
        weights,
        rtol=1e-6,
    )
    np.testing.assert_allclose(
        stacked_pdf.probability,
        1 / (1 + np.exp(-features[~is_train] @ weights)),
        rtol=1e-6,
    )


def test_stacking_returns_empty_for_single_class_training_data(table):
    df = table(
        [(1, 1, 0, 0.5, False), (2, 1, 1, 0.5, True)],
        "query_id INT, candidate_id INT, label INT, s DOUBLE, is_holdout BOOLEAN",
    )
    assert stack_scores(df, QUERY_KEY, {"s": "weight"}).isEmpty()
