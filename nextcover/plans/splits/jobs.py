"""Jobs that build cross-validation folds, holdout sets and training samples."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextcover.operators import folds, sampling
from nextcover.operators.purchases import last_purchase_value
from nextcover.operators.skew import scalar_aggregate
from nextcover.plans.book import Book
from nextcover.runtime import materialize
from nextcover.settings import SEED, TRAIN_CUTOFF
from nextcover.sources.store import Store

QUERY_KEY = ("query_id",)


def temporal_folds(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: folds.FoldSettings = folds.FoldSettings()
) -> DataFrame:
    """Build expanding walk-forward folds, reserve the holdout, and exclude small or drifted folds from tuning."""
    return folds.build_temporal_folds(Book.open(spark, data_dir).purchases(), settings)


def equal_span_folds(
    spark: SparkSession, data_dir: str, *, n_folds: int = 4
) -> DataFrame:
    """Build expanding folds of equal duration and measure how many validation clients also appear in training."""
    return folds.build_equal_span_folds(Book.open(spark, data_dir).purchases(), n_folds)


def time_split_overlap(
    spark: SparkSession, data_dir: str, *, cutoff: date = TRAIN_CUTOFF
) -> DataFrame:
    """Split purchases at a fixed date and at a quantile, and report client and product overlap across each split."""
    purchases = Book.open(spark, data_dir).purchases()
    return folds.compute_split_overlap(
        purchases,
        {"fixed": cutoff, "quantile": folds.compute_quantile_cutoff(purchases)},
    )


def stratified_holdout(
    spark: SparkSession,
    data_dir: str,
    *,
    share: float = sampling.HOLDOUT_SHARE,
    seed: int = SEED
) -> DataFrame:
    """Hold out a random share of clients, stratified by last purchased product."""
    purchases = Book.open(spark, data_dir).purchase_plan()
    buyers = materialize(
        purchases.groupBy("client_id").agg(
            last_purchase_value("product_id").alias("stratum")
        )
    )
    flagged_buyers = sampling.mark_stratified_sample(
        buyers, ["client_id"], share, ["stratum"], seed=seed
    )
    return flagged_buyers.withColumnsRenamed(
        {"n_picked": "n_test", "is_picked": "is_test"}
    )


def sample_negatives(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = SEED
) -> DataFrame:
    """Downsample each query to its positives, three hard and two random negatives; write the sample, return the flags."""
    candidates = Book.open(spark, data_dir)["ranker_scores"].distinct()
    flagged = materialize(
        sampling.mark_negatives(candidates, QUERY_KEY, "transition_score", seed=seed)
    )
    Store(spark, output_dir).write_table(
        "negative_sample", flagged.filter("is_kept").select(*candidates.columns)
    )
    return flagged.select(
        *QUERY_KEY, "candidate_id", "label", "is_hard", "is_random", "is_kept"
    )


def rebalance_renewals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = SEED
) -> DataFrame:
    """Drop unrankable training queries and downsample renewals; write the weighted rows, return one row per query."""
    ranker_scores = Book.open(spark, data_dir)["ranker_scores"]
    train = materialize(
        ranker_scores.filter(
            F.col("fold") < scalar_aggregate(ranker_scores, F.max("fold"))
        ).distinct()
    )
    flagged = train.withColumn(
        "same_as_current", F.col("candidate_id") == F.col("current_product_id")
    )
    queries = materialize(sampling.rebalance_queries(flagged, QUERY_KEY, seed=seed))
    Store(spark, output_dir).write_table(
        "rebalanced_training_rows",
        sampling.filter_sampled_queries(train, queries, QUERY_KEY),
    )
    return queries
