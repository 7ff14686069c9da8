"""Jobs on the ``ranker_scores`` evaluation log. The highest fold is the holdout, and ``score_a`` is the model score."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nextcover.functions.scores import (
    blend,
    min_max_scale,
    rank_by,
    reciprocal_rank_fusion,
    softmax,
)
from nextcover.models.stacking import stack_scores
from nextcover.operators import diagnostics, distributions, metrics
from nextcover.operators.catalogue import with_product_names
from nextcover.operators.skew import join_lookup, scalar_aggregate
from nextcover.plans.book import Book
from nextcover.runtime import materialize
from nextcover.sources.store import Store

QUERY_KEY = ("query_id",)
MODEL_SCORE_COLUMN = "score_a"
SCORE_COLUMNS = (MODEL_SCORE_COLUMN, "score_b", "transition_score")
HISTORY_FEATURES = ("n_policies", "times_held", "days_since_held")


def _rank_by_model_score(book: Book, *columns: str) -> DataFrame:
    return book.scores("fold", "label", MODEL_SCORE_COLUMN, *columns).withColumn(
        "rank", rank_by(MODEL_SCORE_COLUMN, QUERY_KEY)
    )


def _is_holdout(book: Book) -> Column:
    return F.col("fold") == scalar_aggregate(book["ranker_scores"], F.max("fold"))


def blend_scores(
    spark: SparkSession, data_dir: str, *, model_weight: float = 0.3
) -> DataFrame:
    """Normalise scores within each query using min-max and softmax, and blend the model and transition scores."""
    return (
        Book.open(spark, data_dir)
        .scores(MODEL_SCORE_COLUMN, "transition_score")
        .withColumns(
            {
                "norm_a": min_max_scale(MODEL_SCORE_COLUMN, QUERY_KEY),
                "norm_transition": min_max_scale("transition_score", QUERY_KEY),
                "softmax_a": softmax(MODEL_SCORE_COLUMN, QUERY_KEY),
            }
        )
        .withColumn(
            "blended",
            blend({"norm_a": model_weight, "norm_transition": 1 - model_weight}),
        )
        .withColumn("rank", rank_by("blended", QUERY_KEY, decimals=9))
        .select(
            *QUERY_KEY,
            "candidate_id",
            "norm_a",
            "norm_transition",
            "blended",
            "rank",
            "softmax_a"
        )
    )


def fuse_ranks(
    spark: SparkSession, data_dir: str, *, weight_a: float = 0.5
) -> DataFrame:
    """Combine two rankers with different score scales using weighted reciprocal rank fusion."""
    return (
        Book.open(spark, data_dir)
        .scores("score_a", "score_b")
        .withColumns(
            {
                "rank_a": rank_by("score_a", QUERY_KEY),
                "rank_b": rank_by("score_b", QUERY_KEY),
            }
        )
        .withColumn(
            "fused",
            reciprocal_rank_fusion({"rank_a": weight_a, "rank_b": 1 - weight_a}),
        )
        .withColumn("rank", rank_by("fused", QUERY_KEY, decimals=12))
        .drop("score_a", "score_b")
    )


def stack_ranker_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a stacking model on the rankers' out-of-fold scores and apply it to the holdout."""
    book = Book.open(spark, data_dir)
    scores = book.scores("fold", "label", *SCORE_COLUMNS).withColumn(
        "is_holdout", _is_holdout(book)
    )
    weight_columns = dict(
        zip(SCORE_COLUMNS, ("weight_a", "weight_b", "weight_transition"), strict=True)
    )
    return stack_scores(scores, QUERY_KEY, weight_columns)


def sweep_blend_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a grid of model and transition blend weights per fold and flag the best."""
    scores = Book.open(spark, data_dir).scores(
        "fold", "label", MODEL_SCORE_COLUMN, "transition_score"
    )
    sweep_results = diagnostics.sweep_blend(
        scores,
        QUERY_KEY,
        MODEL_SCORE_COLUMN,
        "transition_score",
        percents=(30, 50, 70, 90),
    )
    return sweep_results.select(
        "fold", "model_percent", *metrics.HIT_RATES, "mrr5", "is_best"
    )


def ranking_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report and log hit rate, MRR and NDCG per fold, with their mean and spread across folds."""
    fold_metrics = metrics.compute_ranking_metrics(
        _rank_by_model_score(Book.open(spark, data_dir)), QUERY_KEY, ["fold"]
    )
    logged_metrics = Store(spark, output_dir).append_log(
        "logs/ranking_report", fold_metrics, score=MODEL_SCORE_COLUMN, source=data_dir
    )
    return metrics.summarize_folds(logged_metrics)


def metrics_by_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ranking quality on renewal and cross-sell queries and compute the tuning objectives."""
    intent_metrics = metrics.compute_intent_metrics(
        _rank_by_model_score(Book.open(spark, data_dir), "same_as_current"),
        QUERY_KEY,
        ["fold"],
    )
    return intent_metrics.drop("hr5", "mrr3", "mrr5", "ndcg5")


def compare_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model on the holdout with transition, popularity, always-renew and random baselines."""
    book = Book.open(spark, data_dir)
    popularity = (
        book["ranker_scores"]
        .filter(~_is_holdout(book))
        .groupBy(F.col("current_product_id").alias("candidate_id"))
        .agg(F.count_distinct("query_id").alias("popularity"))
    )
    scorer_names = {
        MODEL_SCORE_COLUMN: "model",
        "transition_score": "transition",
        "same_as_current": "always_renew",
    }
    holdout = materialize(
        book.scores("fold", "label", *scorer_names)
        .filter(_is_holdout(book))
        .withColumnsRenamed(scorer_names)
    )
    scores = join_lookup(holdout, popularity, ["candidate_id"]).fillna(0, "popularity")
    return diagnostics.compare_scorers(
        scores, QUERY_KEY, [*scorer_names.values(), "popularity"], baseline="popularity"
    )


def rank_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution and cumulative distribution of the first relevant product's rank."""
    return metrics.compute_best_rank_distribution(
        _rank_by_model_score(Book.open(spark, data_dir)), QUERY_KEY, ["fold"]
    )


def errors_by_product(
    spark: SparkSession, data_dir: str, *, catalogue_dir: str | None = None
) -> DataFrame:
    """Count top-1 predictions, actual purchases, misses and top-1 false positives per product.

    ``product_types`` is read from ``catalogue_dir``, which defaults to ``data_dir``.
    """
    errors = diagnostics.count_errors_by_candidate(
        _rank_by_model_score(Book.open(spark, data_dir)), QUERY_KEY, ["fold"]
    )
    product_types = Book.open(spark, catalogue_dir or data_dir)["product_types"]
    return with_product_names(errors, product_types, "candidate_id").select(
        "fold",
        "candidate_id",
        "product_name",
        "n_actual",
        "n_top1",
        "n_missed",
        "n_wrong_top1",
    )


def auc_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's exact ROC AUC for each product, and the macro average."""
    scores = Book.open(spark, data_dir).scores("label", MODEL_SCORE_COLUMN)
    product_auc = materialize(
        metrics.compute_roc_auc(scores, MODEL_SCORE_COLUMN, ["candidate_id"])
    )
    return product_auc.withColumn(
        "mean_auc", scalar_aggregate(product_auc, F.avg("auc"))
    )


def new_product_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision@3 and per-query AUC on the products that the client does not hold yet."""
    unowned = (
        Book.open(spark, data_dir)
        .scores("fold", "label", MODEL_SCORE_COLUMN, "times_held")
        .filter("times_held = 0")
    )
    ranked = unowned.withColumn("rank", rank_by(MODEL_SCORE_COLUMN, QUERY_KEY))
    return metrics.compute_precision_and_auc(
        ranked, MODEL_SCORE_COLUMN, QUERY_KEY, ["fold"]
    )


def leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for label leakage using feature-label correlations, renewal share and label rates by logged history."""
    features = [*HISTORY_FEATURES, "transition_score", "same_as_current"]
    scores = Book.open(spark, data_dir).scores("fold", "label", *features)
    return diagnostics.compute_leakage_metrics(scores, features, ["fold"])


def query_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag queries with flat scores, and classify queries by how many candidates the client already holds."""
    scores = Book.open(spark, data_dir).scores(
        "fold", "label", "times_held", MODEL_SCORE_COLUMN
    )
    return diagnostics.describe_queries(
        scores, [*QUERY_KEY, "fold"], MODEL_SCORE_COLUMN
    )


def describe_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each score and feature, separately for positive and negative labels."""
    columns = [*SCORE_COLUMNS, *HISTORY_FEATURES]
    return distributions.describe_columns(
        materialize(Book.open(spark, data_dir).scores("label", *columns)),
        columns,
        ["label"],
    )


def histogram_by_label(
    spark: SparkSession, data_dir: str, *, bins: int = 50
) -> DataFrame:
    """Compute score density histograms for positive and negative labels."""
    scores = materialize(Book.open(spark, data_dir).scores("label", *SCORE_COLUMNS))
    return distributions.compute_histogram(scores, SCORE_COLUMNS, ["label"], bins)
