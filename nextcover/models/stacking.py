"""A logistic regression meta-model that learns a weight for each ranker from its out-of-fold scores."""

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextcover.functions.scores import blend, min_max_scale
from nextcover.runtime import materialize

LOSS_WEIGHT = 10.0


def fit_stacker(
    train_df: DataFrame, score_cols: Sequence[str], loss_weight: float = LOSS_WEIGHT
) -> dict[str, float] | None:
    """Return one coefficient per score column, or None if ``train_df`` does not contain both classes.

    The model has no intercept and uses balanced class weights. It minimises half the squared L2 norm of the
    coefficients plus ``loss_weight`` times the total log loss.
    """
    n_rows, n_positive = train_df.selectExpr("count(*)", "count_if(label = 1)").first()
    if n_positive in (0, n_rows):
        return None
    class_size = F.when(F.col("label") == 1, n_positive).otherwise(n_rows - n_positive)
    examples = train_df.select(
        "label",
        array_to_vector(F.array(*score_cols)).alias("features"),
        (n_rows / 2 / class_size).alias("weight"),
    )
    estimator = LogisticRegression(
        fitIntercept=False,
        standardization=False,
        regParam=1 / (loss_weight * n_rows),
        weightCol="weight",
        tol=1e-14,
    )
    return dict(
        zip(
            score_cols,
            estimator.fit(examples).coefficients.toArray().tolist(),
            strict=True,
        )
    )


def stack_scores(
    df: DataFrame, query_cols: Sequence[str], weight_cols: Mapping[str, str]
) -> DataFrame:
    """Fit on the rows where ``is_holdout`` is false, and return the holdout rows with a predicted ``probability``.

    ``weight_cols`` maps each score column to the output column for its coefficient. Scores are first min-max scaled
    within each query. The result is empty if the training rows do not contain both classes.
    """
    scaled_df = materialize(
        df.withColumns(
            {
                score_col: min_max_scale(score_col, query_cols)
                for score_col in weight_cols
            }
        )
    )
    coefficients = fit_stacker(scaled_df.filter("NOT is_holdout"), list(weight_cols))
    weights = coefficients or dict.fromkeys(weight_cols, 0.0)
    return scaled_df.filter(
        F.col("is_holdout") & F.lit(coefficients is not None)
    ).select(
        *query_cols,
        "candidate_id",
        "label",
        *[
            F.lit(weights[score_col]).alias(weight_col)
            for score_col, weight_col in weight_cols.items()
        ],
        (1 / (1 + F.exp(-blend(weights)))).alias("probability"),
    )
