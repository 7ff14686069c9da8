"""Diagnostics for a scored evaluation log: baselines, blend weights, error analysis, leakage and flat scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextcover.functions.scores import blend, min_max_scale, rank_by
from nextcover.operators.distributions import correlation, melt, sample_variance
from nextcover.operators.metrics import (
    HIT_RATES,
    compute_random_hit_rates,
    compute_ranking_metrics,
)
from nextcover.operators.skew import scalar_aggregate
from nextcover.runtime import materialize

FLAT_SCORE_STDDEV = 0.00001


def compare_scorers(
    df: DataFrame, query_keys: Sequence[str], scorers: Sequence[str], baseline: str
) -> DataFrame:
    """Compute hit rates for each score column and for ``'random'``, with the HR@3 lift over the ``baseline`` scorer."""
    ranked_df = melt(
        df, [*query_keys, "candidate_id", "label"], scorers, "scorer"
    ).withColumn("rank", rank_by("value", [*query_keys, "scorer"]))
    metrics_df = compute_ranking_metrics(ranked_df, query_keys, ["scorer"]).select(
        "scorer", "n_queries", *HIT_RATES
    )
    random_df = (
        compute_random_hit_rates(df, query_keys)
        .withColumn("scorer", F.lit("random"))
        .filter("n_queries > 0")
    )
    rates_df = materialize(metrics_df.unionByName(random_df))
    return rates_df.withColumn(
        "baseline",
        scalar_aggregate(rates_df.filter(F.col("scorer") == baseline), F.max("hr3")),
    ).selectExpr(
        *rates_df.columns,
        "try_divide(hr3, baseline) AS lift",
        "(hr3 - baseline) * n_queries AS extra_hits",
    )


def sweep_blend(
    df: DataFrame,
    query_keys: Sequence[str],
    model_col: str,
    other_col: str,
    percents: Sequence[int],
) -> DataFrame:
    """Compute ranking metrics per ``fold`` and ``model_percent``, the blend weight of ``model_col``.

    ``other_col`` gets the remaining weight. ``is_best`` flags each fold's highest HR@3; ties go to the lower percent.
    """
    model_weight = F.col("model_percent") / 100
    ranked_df = (
        df.withColumns(
            {
                score_col: min_max_scale(score_col, query_keys)
                for score_col in (model_col, other_col)
            }
        )
        .withColumn("model_percent", F.explode(F.lit(list(percents))))
        .withColumn(
            "rank",
            rank_by(
                blend({model_col: model_weight, other_col: 1 - model_weight}),
                [*query_keys, "model_percent"],
                decimals=9,
            ),
        )
    )
    metrics_df = compute_ranking_metrics(
        ranked_df, query_keys, ["fold", "model_percent"]
    )
    return metrics_df.withColumn(
        "is_best", rank_by("hr3", ["fold"], tie="model_percent") == 1
    )


def count_errors_by_candidate(
    ranked_df: DataFrame, query_keys: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count each candidate's purchases and top-1 predictions, misses and false positives in queries with a positive."""
    return (
        ranked_df.withColumn(
            "has_positive",
            F.expr(f"max(label) OVER (PARTITION BY {', '.join(query_keys)}) = 1"),
        )
        .filter("has_positive")
        .groupBy(*by, "candidate_id")
        .agg(
            F.expr("count_if(label = 1) AS n_actual"),
            F.expr("count_if(rank = 1) AS n_top1"),
            F.expr("count_if(label = 1 AND rank > 1) AS n_missed"),
            F.expr("count_if(label = 0 AND rank = 1) AS n_wrong_top1"),
        )
    )


def compute_leakage_metrics(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return one ``value`` per group and ``measure``: label rates by reported history, and feature-label correlations.

    A feature that nearly equals the label, or purchase history without a date, suggests target leakage.
    """
    rate_exprs = {
        "label_rate": "avg(label)",
        "label_rate_held": "avg(label) FILTER (WHERE times_held > 0)",
        "label_rate_not_held": "avg(label) FILTER (WHERE times_held = 0)",
        "renewal_share": "avg(INT(same_as_current)) FILTER (WHERE label = 1)",
        "held_without_date": "avg(INT(days_since_held IS NULL)) FILTER (WHERE times_held > 0)",
    }
    measures = {name: F.expr(sql) for name, sql in rate_exprs.items()} | {
        f"corr_{name}": correlation(
            F.col(name).cast("double"), F.col("label").cast("double")
        )
        for name in features
    }
    metrics_df = df.groupBy(*by).agg(
        *[expr.alias(name) for name, expr in measures.items()]
    )
    return metrics_df.unpivot(list(by), list(measures), "measure", "value")


def compute_feature_label_stats(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the non-null rate, mean per label and label correlation for each group and ``feature``."""
    return (
        melt(df, [*by, "label"], features, "feature")
        .groupBy(*by, "feature")
        .agg(
            F.expr("count(value) / count(*) AS known_share"),
            F.expr("avg(value) FILTER (WHERE label = 1) AS positive_mean"),
            F.expr("avg(value) FILTER (WHERE label = 0) AS negative_mean"),
            correlation(F.col("value"), F.col("label").cast("double")).alias(
                "correlation"
            ),
        )
    )


def describe_queries(
    df: DataFrame, query_keys: Sequence[str], score_col: str
) -> DataFrame:
    """Summarise each query's size, score spread and owned candidates (``'all'``, ``'some'`` or ``'none'``)."""
    return (
        df.groupBy(*query_keys)
        .agg(
            F.expr("count(*) AS n_candidates"),
            F.expr("count_if(label = 1) AS n_positives"),
            F.expr(
                "CASE WHEN min(times_held) > 0 THEN 'all' WHEN max(times_held) > 0 THEN 'some' ELSE 'none' END AS owned"
            ),
            F.sqrt(sample_variance(score_col)).alias("score_stddev"),
        )
        .withColumn(
            "is_flat",
            F.coalesce(F.col("score_stddev") < FLAT_SCORE_STDDEV, F.lit(False)),
        )
    )
