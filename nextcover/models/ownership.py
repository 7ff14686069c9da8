"""Random forests that predict product ownership, compared across three nested feature sets."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextcover.models.forests import ForestSettings, ProductExamples, ProductForests
from nextcover.models.recommenders import (
    DEMOGRAPHIC_FEATURES,
    MIN_PROFILE_OWNERS,
    LOCATION_FEATURES,
    build_ownership_labels,
)
from nextcover.models.segments import fit_centroids, with_nearest_centroid
from nextcover.models.traits import derived_attributes
from nextcover.operators.cleaning import union_all
from nextcover.operators.encoding import Scaler
from nextcover.operators.metrics import compute_roc_auc
from nextcover.operators.sampling import mark_holdout
from nextcover.runtime import local_table, materialize

N_DEMOGRAPHIC_SEGMENTS = 5
CHANNEL_FEATURES = ("segment", "usual_broker_id", "usual_branch_id")
TENURE_FEATURES = ("mean_duration", "max_duration", "days_since_first")
FEATURE_SETS = {
    "demographic": DEMOGRAPHIC_FEATURES,
    "channel": DEMOGRAPHIC_FEATURES + CHANNEL_FEATURES,
    "tenure": DEMOGRAPHIC_FEATURES + CHANNEL_FEATURES + TENURE_FEATURES,
}

_CLASSIFIER_KEY = ["product_id", "feature_set"]
_IMPORTANCES_SCHEMA = (
    "product_id BIGINT, feature_set STRING, rank INT, feature STRING, importance DOUBLE"
)


@dataclass(frozen=True)
class OwnershipSettings(ForestSettings):
    """Forest hyperparameters, plus the minimum number of owners required to train a forest for a product."""

    min_owners: int = MIN_PROFILE_OWNERS


def compare_feature_sets(
    buyers: DataFrame, settings: OwnershipSettings
) -> tuple[DataFrame, DataFrame]:
    """Fit one class-balanced forest per product and feature set, and return the AUCs and ranked feature importances.

    ``buyers`` is a materialized table of portfolios, reconciled attributes and tenures. A 20% holdout, stratified by
    product and label, is excluded when fitting all three forests and the location and channel encodings.
    """
    features_df = materialize(
        _with_demographic_segments(buyers).select(
            "client_id", "portfolio", *FEATURE_SETS["tenure"]
        )
    )
    labelled_df = mark_holdout(
        build_ownership_labels(features_df, settings.min_owners),
        ["client_id"],
        strata=["product_id", "label"],
    )
    examples = ProductExamples.prepare(
        labelled_df, (*LOCATION_FEATURES, *CHANNEL_FEATURES)
    ).binned_once(FEATURE_SETS["tenure"])
    scores, importances = [], []
    for name, features in FEATURE_SETS.items():
        forests = ProductForests.fit(examples, features, settings)
        scores.append(
            forests.score_counts(examples).withColumn("feature_set", F.lit(name))
        )
        importances += [
            (product, name, *ranked_feature)
            for product, *ranked_feature in forests.importances()
        ]
    return _build_auc_report(union_all(scores)), local_table(
        buyers.sparkSession, importances, _IMPORTANCES_SCHEMA
    )


def _with_demographic_segments(buyers: DataFrame) -> DataFrame:
    """Add a ``segment`` column by clustering standardised demographics, imputing missing values with the mean."""
    enriched_df = buyers.withColumns(derived_attributes())
    numeric_df = enriched_df.withColumns(
        {name: F.col(name).cast("double") for name in DEMOGRAPHIC_FEATURES}
    )
    scaler = Scaler.fit(numeric_df, DEMOGRAPHIC_FEATURES)
    vectors_df = numeric_df.withColumn(
        "features",
        F.array(*(F.zeroifnull(scaler.z_score(name)) for name in DEMOGRAPHIC_FEATURES)),
    )
    return with_nearest_centroid(
        vectors_df, fit_centroids(vectors_df, N_DEMOGRAPHIC_SEGMENTS)
    ).drop("features", "distances")


def _build_auc_report(scores: DataFrame) -> DataFrame:
    grouped_aucs = compute_roc_auc(
        scores, "score", [*_CLASSIFIER_KEY, "is_test"], copies="n_clients"
    ).groupBy(*_CLASSIFIER_KEY)
    metrics_df = grouped_aucs.agg(
        F.expr("sum(n_positive + n_negative) AS n_buyers"),
        F.expr("sum(n_positive) AS n_owners"),
        F.expr("sum(IF(is_test, n_positive + n_negative, 0)) AS n_test"),
        F.expr("max(auc) FILTER (WHERE NOT is_test) AS train_auc"),
        F.expr("max(auc) FILTER (WHERE is_test) AS test_auc"),
    )
    baseline_auc_sql = "max(IF(feature_set = 'demographic', test_auc, NULL)) OVER (PARTITION BY product_id)"
    return metrics_df.withColumn("gain", F.expr(f"test_auc - {baseline_auc_sql}"))
