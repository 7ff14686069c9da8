"""Ranking metrics: hit rate, reciprocal rank, NDCG, AUC and the objectives derived from them.

Ranked inputs have a ``label`` (1 for a positive) and a 1-based ``rank`` within each query. Per-query metrics have one
row per query. Rows with label 0 do not affect them, so they can be omitted from any query that has a positive.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextcover.operators.ordered import SumBefore, over_ordered
from nextcover.runtime import materialize

HIT_RATES = ("hr1", "hr3", "hr5")
METRICS = (*HIT_RATES, "mrr3", "mrr5", "ndcg3", "ndcg5")
INTENT_HIT_RATES = ("renewal_hr1", "renewal_hr3", "cross_hr1", "cross_hr3")

# Objective weights, and the penalty for performing much better on renewals than on cross-sells.
BALANCED_OBJECTIVE = {"hr1": 0.4, "cross_hr1": 0.2, "renewal_hr1": 0.2, "ndcg3": 0.2}
SIMPLE_OBJECTIVE = {"hr3": 0.4, "ndcg3": 0.6}
RENEWAL_GAP_TOLERANCE = 0.15
RENEWAL_GAP_PENALTY = 0.3
MIN_CROSS_SELL_QUERIES = 10


def _ndcg_sql(k: int) -> str:
    ideal_dcgs = ", ".join(
        f"{gain!r}D"
        for gain in accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1))
    )
    dcg = f"sum(IF(label = 1 AND rank <= {k}, 1 / log2(rank + 1), 0))"
    return f"{dcg} / get(array({ideal_dcgs}), INT(least(count_if(label = 1), {k})) - 1)"


def compute_query_metrics(
    ranked_df: DataFrame, query_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``best_rank``, every ranking metric and any ``extra_aggs`` for each query.

    For a query with no positive, hit rates and reciprocal ranks are 0, and ``best_rank`` and NDCG are null.
    """
    return (
        ranked_df.groupBy(*query_cols)
        .agg(
            F.expr("min(rank) FILTER (WHERE label = 1) AS best_rank"),
            *[F.expr(f"{_ndcg_sql(k)} AS ndcg{k}") for k in (3, 5)],
            *extra_aggs,
        )
        .selectExpr(
            "*",
            *[f"IF(best_rank <= {k}, 1, 0) AS hr{k}" for k in (1, 3, 5)],
            *[f"IF(best_rank <= {k}, 1 / best_rank, 0) AS mrr{k}" for k in (3, 5)],
        )
    )


def compute_ranking_metrics(
    ranked_df: DataFrame, query_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_queries`` and the mean of every metric per group. NDCG excludes queries with no positive."""
    per_query_df = compute_query_metrics(ranked_df, [*by, *query_cols])
    return per_query_df.groupBy(*by).agg(
        F.expr("count(*) AS n_queries"), *[F.avg(name).alias(name) for name in METRICS]
    )


def validate_weights(weights: Mapping[str, float]) -> None:
    """Raise ``ValueError`` unless all keys are in ``METRICS`` or ``INTENT_HIT_RATES`` and the weights sum to 1."""
    if unknown := weights.keys() - {*METRICS, *INTENT_HIT_RATES}:
        raise ValueError(
            f"unknown metrics {sorted(unknown)}; choose from {(*METRICS, *INTENT_HIT_RATES)}"
        )
    if not math.isclose(sum(weights.values()), 1):
        raise ValueError(f"the weights of an objective must sum to 1: {dict(weights)}")


def weighted_objective(weights: Mapping[str, float]) -> Column:
    """Return the weighted mean of the metric columns."""
    validate_weights(weights)
    return sum(F.col(name) * weight for name, weight in weights.items())


def compute_intent_metrics(
    ranked_df: DataFrame,
    query_cols: Sequence[str],
    by: Sequence[str] = (),
    weights: Mapping[str, float] = BALANCED_OBJECTIVE,
) -> DataFrame:
    """Compute every ranking metric, the renewal and cross-sell hit rates, and both objectives.

    Requires a ``same_as_current`` column. Only queries with a positive are included. ``objective`` combines the
    metrics using ``weights``, penalises a ranker that only repeats the current product, and falls back to NDCG when
    there are too few cross-sell queries for a reliable estimate.
    """
    per_query_df = compute_query_metrics(
        ranked_df,
        [*by, *query_cols],
        F.expr("bool_or(label = 1 AND same_as_current) AS is_renewal"),
    )
    intent_aggs = [
        F.expr(
            f"coalesce(avg({metric}) FILTER (WHERE {condition}), 0) AS {intent}_{metric}"
        )
        for intent, condition in (
            ("renewal", "is_renewal"),
            ("cross", "NOT is_renewal"),
        )
        for metric in ("hr1", "hr3")
    ]
    excess_gap = F.greatest(
        F.lit(0.0), F.col("renewal_hr1") - F.col("cross_hr1") - RENEWAL_GAP_TOLERANCE
    )
    penalised_objective = weighted_objective(weights) - RENEWAL_GAP_PENALTY * excess_gap
    return (
        per_query_df.filter("best_rank IS NOT NULL")
        .groupBy(*by)
        .agg(
            F.expr("count_if(is_renewal) AS n_renewal"),
            F.expr("count_if(NOT is_renewal) AS n_cross"),
            F.expr("avg(hr1) AS hr1"),
            F.expr("avg(hr3) AS hr3"),
            *intent_aggs,
            *[
                F.avg(name).alias(name)
                for name in METRICS
                if name not in ("hr1", "hr3")
            ],
        )
        .withColumns(
            {
                "objective": F.when(
                    F.col("n_cross") > MIN_CROSS_SELL_QUERIES, penalised_objective
                ).otherwise(F.col("ndcg3")),
                "simple_objective": weighted_objective(SIMPLE_OBJECTIVE),
            }
        )
    )


def summarize_folds(fold_metrics: DataFrame) -> DataFrame:
    """Return one row per ``fold`` and ``metric``, with the cross-validation mean and standard deviation.

    The highest fold is the holdout and is excluded from both statistics. ``is_best_fold`` flags the tuning fold with
    the highest hit rate at 3.
    """
    is_tuning = "fold < max(fold) OVER (PARTITION BY metric)"
    return (
        fold_metrics.withColumn("quality", F.expr("struct(hr3, -fold)"))
        .unpivot(["fold", "n_queries", "quality"], list(METRICS), "metric", "value")
        .withColumn("is_tuning", F.expr(is_tuning))
        .selectExpr(
            "fold",
            "metric",
            "n_queries",
            "value",
            "avg(IF(is_tuning, value, NULL)) OVER (PARTITION BY metric) AS cv_mean",
            "stddev_samp(IF(is_tuning, value, NULL)) OVER (PARTITION BY metric) AS cv_stddev",
            "quality <=> max(IF(is_tuning, quality, NULL)) OVER (PARTITION BY metric) AS is_best_fold",
        )
    )


def compute_best_rank_distribution(
    ranked_df: DataFrame, query_cols: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Count queries by the rank of their first positive, with the cumulative share, mean and median."""
    partition_sql = f"PARTITION BY {', '.join(by)}"
    return (
        compute_query_metrics(ranked_df, [*by, *query_cols])
        .filter("best_rank IS NOT NULL")
        .groupBy(*by, "best_rank")
        .agg(F.expr("count(*) AS n_queries"))
        .selectExpr(
            "*",
            f"n_queries / sum(n_queries) OVER ({partition_sql}) AS share",
            f"sum(n_queries) OVER ({partition_sql} ORDER BY best_rank) / sum(n_queries) OVER ({partition_sql}) AS cumulative_share",
            f"sum(n_queries * best_rank) OVER ({partition_sql}) / sum(n_queries) OVER ({partition_sql}) AS mean_rank",
            f"percentile(best_rank, 0.5, n_queries) OVER ({partition_sql}) AS median_rank",
        )
    )


def compute_roc_auc(
    df: DataFrame, score_col: str, by: Sequence[str], copies: str | None = None
) -> DataFrame:
    """Compute the exact ROC ``auc`` per group, counting ties as one half and ignoring null scores.

    The AUC is null unless both labels are present. A running count of the negatives below each distinct score avoids
    generating positive-negative pairs. ``copies`` optionally names a frequency weight column: the number of identical
    rows that each row represents.
    """
    n_positives, n_negatives = (
        F.expr(f"sum(IF(label = {label}, {copies or 1}, 0))") for label in (1, 0)
    )
    grouped = df.filter(F.isnotnull(score_col)).groupBy(*by, score_col)
    counts_df = grouped.agg(
        n_positives.alias("positives"), n_negatives.alias("negatives")
    )
    return (
        over_ordered(
            materialize(counts_df), by, [score_col], beaten=SumBefore("negatives")
        )
        .groupBy(*by)
        .agg(
            F.expr("sum(positives) AS n_positive"),
            F.expr("sum(negatives) AS n_negative"),
            F.expr(
                "try_divide(sum(positives * (beaten + negatives / 2)), DOUBLE(sum(positives)) * sum(negatives)) AS auc"
            ),
        )
    )


def compute_precision_and_auc(
    ranked_df: DataFrame,
    score_col: str,
    query_cols: Sequence[str],
    by: Sequence[str] = (),
    k: int = 3,
) -> DataFrame:
    """Compute ``n_queries``, mean ``precision<k>`` and mean per-query AUC (``mean_auc``) for queries with a positive."""
    window_sql = (
        f"PARTITION BY {', '.join(query_cols)} ORDER BY {score_col} RANGE BETWEEN"
    )
    is_negative = f"INT(label = 0 AND {score_col} IS NOT NULL)"
    negatives_below = (
        f"sum({is_negative}) OVER ({window_sql} UNBOUNDED PRECEDING AND CURRENT ROW)"
        f" - sum({is_negative}) OVER ({window_sql} CURRENT ROW AND CURRENT ROW) / 2"
    )
    return (
        ranked_df.withColumn("beaten", F.expr(negatives_below))
        .groupBy(*by, *query_cols)
        .agg(
            F.expr("count_if(label = 1) AS n_positives"),
            F.expr(f"count_if(label = 1 AND rank <= {k:d}) / {k:d} AS precision"),
            F.expr(
                f"try_divide(avg(beaten) FILTER (WHERE label = 1 AND {score_col} IS NOT NULL), sum({is_negative})) AS auc"
            ),
        )
        .filter("n_positives > 0")
        .groupBy(*by)
        .agg(
            F.expr("count(*) AS n_queries"),
            F.expr(f"avg(precision) AS precision{k:d}"),
            F.expr("avg(auc) AS mean_auc"),
        )
    )


def compute_random_hit_rates(df: DataFrame, query_cols: Sequence[str]) -> DataFrame:
    """Return one row with ``n_queries`` and the exact expected hit rates of a random ranking of the candidates."""

    def expected_hit_rate_sql(k: int) -> str:
        miss_probability = " * ".join(
            f"IF(n > {n_drawn}, greatest(negatives - {n_drawn}, 0) / (n - {n_drawn}), 1)"
            for n_drawn in range(k)
        )
        return f"avg(1 - {miss_probability}) AS hr{k}"

    counts_df = df.groupBy(*query_cols).agg(
        F.expr("count(*) AS n"), F.expr("count_if(label = 0) AS negatives")
    )
    return counts_df.selectExpr(
        "count(*) AS n_queries", *map(expected_hit_rate_sql, (1, 3, 5))
    )
