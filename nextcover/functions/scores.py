"""Column expressions that rank, normalize, fuse and explain candidate scores per query.

A query has one row per candidate product, so a window partition is never larger than the catalogue.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

RANK_SMOOTHING = 60

# Transition probability thresholds above which a recommendation is considered well supported.
HELD_STRONG_PROB = 0.15
STRONG_PROB = 0.20
MODERATE_PROB = 0.08


def rank_by(
    score_col: Column | str,
    query_cols: Sequence[str],
    decimals: int | None = None,
    tie: str = "candidate_id",
) -> Column:
    """Rank candidates from 1 by descending score, with nulls last and ties broken by ascending ``tie``.

    Floating-point sums depend on the order of their terms; rounding to ``decimals`` keeps equal scores tied.
    """
    sort_key = score_col if decimals is None else F.round(score_col, decimals)
    return F.row_number().over(
        Window.partitionBy(*query_cols).orderBy(F.desc_nulls_last(sort_key), tie)
    )


def min_max_scale(
    score_col: str, query_cols: Sequence[str], constant: float = 0.0
) -> Column:
    """Scale scores to [0, 1] per query. Nulls become 0, and if all scores are equal they become ``constant``."""
    window = Window.partitionBy(*query_cols)
    min_score = F.min(score_col).over(window)
    max_score = F.max(score_col).over(window)
    return (
        F.when(F.isnull(score_col), 0.0)
        .when(max_score == min_score, constant)
        .otherwise(F.try_divide(F.col(score_col) - min_score, max_score - min_score))
    )


def softmax(
    score_col: str, query_cols: Sequence[str], temperature: float = 1.0
) -> Column:
    """Normalize each query's scores to probabilities that sum to 1, subtracting the maximum to avoid overflow."""
    window = Window.partitionBy(*query_cols)
    weight = F.exp((F.col(score_col) - F.max(score_col).over(window)) / temperature)
    return weight / F.sum(weight).over(window)


def blend(weights: Mapping[str, Column | float]) -> Column:
    """Compute the weighted sum of score columns on the same scale, treating null scores as 0."""
    return sum(
        F.coalesce(score_col, F.lit(0.0)) * weight
        for score_col, weight in weights.items()
    )


def reciprocal_rank_fusion(
    weights: Mapping[str, Column | float], smoothing: Column | int = RANK_SMOOTHING
) -> Column:
    """Fuse rank columns as the sum of weight / (smoothing + rank), which is independent of the score scales."""
    return sum(
        weight / (F.col(rank_col) + smoothing) for rank_col, weight in weights.items()
    )


def reason_code(is_current: Column, is_held: Column, prob: Column) -> Column:
    """Return the first matching reason code, which explains a recommendation to the sales agent."""
    return (
        F.when(is_current, "renewal")
        .when(is_held & (prob > HELD_STRONG_PROB), "held_strong")
        .when(is_held, "held")
        .when(prob > STRONG_PROB, "strong")
        .when(prob > MODERATE_PROB, "moderate")
        .otherwise("diversify")
    )
