"""Jobs that build point-in-time features from purchase history and labels from subsequent purchases."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextcover.functions.portfolios import format_portfolio
from nextcover.operators import history, labels
from nextcover.operators.profiles import AMOUNT_COLUMNS
from nextcover.plans.book import Book
from nextcover.settings import TRAIN_CUTOFF, VALIDATION_END


def sequence_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute position, diversity, affinity and renewal features for each purchase by a repeat client."""
    return history.sequence_features(Book.open(spark, data_dir).purchases())


def rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the client's rolling mean premium and sum insured for each purchase."""
    purchases = Book.open(spark, data_dir).purchases(*AMOUNT_COLUMNS.values())
    return history.with_rolling_means(purchases, AMOUNT_COLUMNS).drop(
        "product_id", "issue_date", *AMOUNT_COLUMNS.values()
    )


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lagged products and recency weights for each purchase that has a next purchase to use as a target."""
    return history.build_lag_features(Book.open(spark, data_dir).purchases())


def candidate_history(
    spark: SparkSession,
    data_dir: str,
    *,
    per_session: int = history.ANCHORS_PER_SESSION
) -> DataFrame:
    """Expand each session's first purchases to one row per candidate product, with its purchase count and recency."""
    return history.candidate_history(
        Book.open(spark, data_dir).purchases(), per_session
    )


def history_at_cutoff(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = TRAIN_CUTOFF,
    val_end: date = VALIDATION_END
) -> DataFrame:
    """Return the client's holdings as of the training cutoff for each validation purchase."""
    return history.compute_history_at_cutoff(
        Book.open(spark, data_dir).purchases(), cutoff, val_end
    )


def history_around_anchors(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = TRAIN_CUTOFF,
    val_end: date = VALIDATION_END
) -> DataFrame:
    """List the purchases just before and after each validation query, for manual review of its recommendations."""
    in_validation = (F.col("issue_date") >= cutoff) & (F.col("issue_date") < val_end)
    return history.get_purchases_around_anchors(
        Book.open(spark, data_dir).purchases(), in_validation
    )


def label_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the default labels: the client's other same-day purchases, falling back to those of the next session."""
    return labels.build_session_labels(Book.open(spark, data_dir).purchases())


def label_next_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build next-purchase labels for each strategy of handling same-day purchases."""
    return labels.build_next_purchase_labels(Book.open(spark, data_dir).purchases())


def label_any_future(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labels for each client and product from the products bought at any later time."""
    return labels.build_any_future_labels(Book.open(spark, data_dir).purchase_plan())


def prefix_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training example for each purchase after a client's first, with features from the prior purchases."""
    examples = history.prefix_examples(Book.open(spark, data_dir).purchases())
    return examples.withColumn("owned", format_portfolio("portfolio")).drop("portfolio")


def last_purchase_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one training example per repeat client: the last product as target, the earlier holdings as features."""
    purchases = Book.open(spark, data_dir).purchases(
        "final_premium", "sum_insured", "has_claim"
    )
    return history.compute_holding_totals(
        history.hold_out_last_purchase(purchases), keep=["target_product_id"]
    )
