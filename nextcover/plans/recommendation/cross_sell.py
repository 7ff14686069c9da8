"""Jobs that train cross-sell models and export recommendations of unowned products for brokers."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextcover.functions.portfolios import collect_portfolio
from nextcover.functions.scores import rank_by
from nextcover.models import recommenders
from nextcover.models.factors import FactorSettings, factor_scores
from nextcover.models.forests import ForestSettings, ProductExamples, ProductForests
from nextcover.models.ownership import OwnershipSettings, compare_feature_sets
from nextcover.models.propensity import Propensity, labelled, get_trainable_products
from nextcover.operators import metrics, recommendations
from nextcover.operators.catalogue import (
    collect_owned_product_ids,
    explode_unowned_products,
)
from nextcover.operators.clients import reconcile_clients
from nextcover.operators.folds import compute_quantile_cutoff
from nextcover.operators.profiles import TENURE_DETAIL_COLUMNS, compute_client_tenures
from nextcover.operators.purchases import PURCHASE_KEY, portfolios
from nextcover.operators.recommendations import top_products
from nextcover.operators.sampling import mark_holdout
from nextcover.operators.skew import LookupTable, scalar_aggregate, disable_broadcast
from nextcover.plans.book import Book
from nextcover.runtime import materialize
from nextcover.settings import AS_OF
from nextcover.sources.store import Store

REVIEW_SHEET_ATTRIBUTES = ("age", "gender", "owner_type", "municipality")
_CLIENT_KEY = ("client_id",)
_PRODUCT_NOT_OWNED = "NOT array_contains(portfolio, product_id)"


def _build_client_profiles(book: Book) -> DataFrame:
    """Build a profile for every client in the client master or the offer parties."""
    clients = reconcile_clients(
        book["client_master"], book["offer_parties"], AS_OF, how="full"
    )
    return recommenders.build_client_profiles(clients)


def _rank_by_score(scored: DataFrame) -> DataFrame:
    return scored.withColumn("rank", rank_by("score", _CLIENT_KEY, tie="product_id"))


def _compute_product_auc(holdout_scores: DataFrame) -> DataFrame:
    return materialize(
        metrics.compute_roc_auc(
            holdout_scores, "score", ["product_id"]
        ).withColumnRenamed("auc", "product_auc")
    )


def _select_top_k(scored: DataFrame, auc: DataFrame, k: int) -> DataFrame:
    top_k = LookupTable(auc).attach(top_products(scored, k), ["product_id"])
    return top_k.select("client_id", "rank", "product_id", "score", "product_auc")


def recommend_by_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = 5,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train per-product ownership classifiers on demographics only, and export each buyer's top-k unowned products.

    Also saves the forests and exports a review sheet of 30 randomly sampled clients for brokers.
    """
    book = Book.open(spark, data_dir)
    store = Store(spark, output_dir)
    buyers = recommenders.build_buyer_features(
        book.purchase_plan(), _build_client_profiles(book)
    )
    labelled_df = mark_holdout(
        recommenders.build_ownership_labels(buyers),
        _CLIENT_KEY,
        strata=["product_id", "label"],
    )
    examples = ProductExamples.prepare(labelled_df, recommenders.LOCATION_FEATURES)
    model = ProductForests.fit(examples, recommenders.DEMOGRAPHIC_FEATURES, settings)
    model.save(store, "profile_classifiers")

    scored = model.score_encoded(examples.rows, "is_test", "label")
    top_k = _select_top_k(
        scored.filter("label = 0"), _compute_product_auc(scored.filter("is_test")), k
    )
    recommendations_df = store.export_csv("recommendations/profile", top_k)
    review_attributes = buyers.select(
        "client_id", *REVIEW_SHEET_ATTRIBUTES, "portfolio"
    )
    store.export_csv(
        "review_sheet",
        recommendations.review_sheet(recommendations_df, review_attributes),
    )
    return recommendations_df


def compare_ownership_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: OwnershipSettings = OwnershipSettings(),
) -> DataFrame:
    """Measure how much segment, sales channel and tenure improve per-product ownership forests over demographics alone.

    The gap between ``train_auc`` and ``test_auc`` shows how much a forest overfits. Also writes each forest's ranked
    feature importances.
    """
    book = Book.open(spark, data_dir)
    store = Store(spark, output_dir)
    purchases = book.purchases(*TENURE_DETAIL_COLUMNS)
    clients = reconcile_clients(
        book["client_master"], book["offer_parties"], AS_OF, how="full"
    )
    buyers = portfolios(purchases).join(
        disable_broadcast(compute_client_tenures(purchases, AS_OF)), "client_id"
    )
    report, importances = compare_feature_sets(
        materialize(buyers.join(disable_broadcast(clients), "client_id")), settings
    )
    store.write_table("ownership_models/features", importances)
    return store.write_table("ownership_models/quality", report)


def recommend_hybrid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, k: int = 5
) -> DataFrame:
    """Blend neighbour and content-based scores and export recommendations for all clients, including cold-start ones."""
    book = Book.open(spark, data_dir)
    profiles = _build_client_profiles(book)
    buyers = recommenders.build_buyer_features(book.purchase_plan(), profiles)
    buyer_portfolios = buyers.select("client_id", "portfolio")
    model = recommenders.fit_content_model(buyers)

    clients = recommenders.materialize_for_scoring(
        book["client_master"]
        .select("client_id")
        .join(profiles, "client_id")
        .join(disable_broadcast(buyer_portfolios), "client_id", "left")
        .selectExpr(
            "client_id",
            "profile AS traits",
            "coalesce(portfolio, array()) AS portfolio",
        )
    )
    candidates = model.score(
        recommendations.with_neighbour_scores(clients, buyer_portfolios),
        "content_score",
    )
    top_k = top_products(recommendations.hybrid_scores(candidates), k)
    columns = (
        "client_id",
        "rank",
        "method",
        "product_id",
        "neighbour_score",
        "content_score",
        "score",
    )
    return Store(spark, output_dir).export_csv(
        "recommendations/hybrid", top_k.select(*columns)
    )


def recommend_by_sequence(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = 5,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train forests to predict repeat buyers' last purchase from earlier ones, and export their top-k unowned products.

    Logs hit rate@5 and mean AUC on a 20% client holdout.
    """
    book = Book.open(spark, data_dir)
    store = Store(spark, output_dir)
    purchases = book.purchases(*recommenders.PURCHASE_DETAIL_COLUMNS)
    profiles = _build_client_profiles(book)
    labelled_df = recommenders.build_last_purchase_labels(
        mark_holdout(
            recommenders.build_last_purchase_examples(purchases, profiles), _CLIENT_KEY
        )
    )
    examples = ProductExamples.prepare(
        labelled_df, recommenders.SEQUENCE_CATEGORICAL_FEATURES
    )
    model = ProductForests.fit(examples, recommenders.SEQUENCE_FEATURES, settings)

    holdout_scores = model.score_encoded(examples.rows.filter("is_test"), "label")
    auc = _compute_product_auc(holdout_scores)
    hit_rate = metrics.compute_ranking_metrics(
        _rank_by_score(holdout_scores), _CLIENT_KEY
    ).select("n_queries", "hr5")
    store.append_log(
        "logs/recommend_by_sequence",
        hit_rate.withColumn("mean_auc", scalar_aggregate(auc, F.avg("product_auc"))),
    )

    repeat_buyers = recommenders.build_history_features(purchases, profiles).filter(
        "n_history >= 2"
    )
    scored = model.score(
        recommenders.with_holding_features(
            explode_unowned_products(repeat_buyers, model.products)
        )
    )
    return store.export_csv("recommendations/sequence", _select_top_k(scored, auc, k))


def recommend_by_factors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = 3,
    settings: FactorSettings = FactorSettings(),
) -> DataFrame:
    """Fit a latent-factor model on ownership and demographics, and export each buyer's top-k unowned products.

    Trains on the first 80% of purchases by date, and logs precision@3 and AUC on the rest.
    """
    book = Book.open(spark, data_dir)
    store = Store(spark, output_dir)
    purchases = book.purchases()
    cutoff = compute_quantile_cutoff(purchases)
    train_product_id = F.when(
        F.col("issue_date") < F.lit(cutoff).cast("date"), F.col("product_id")
    )
    buyers = materialize(
        purchases.groupBy("client_id")
        .agg(
            collect_portfolio(train_product_id).alias("portfolio"),
            collect_portfolio().alias("ever_bought"),
        )
        .join(
            _build_client_profiles(book).selectExpr(
                "client_id", "demographics AS traits"
            ),
            "client_id",
        )
    )
    bought_later = F.expr("INT(array_contains(ever_bought, product_id))")
    candidates = materialize(
        factor_scores(buyers, collect_owned_product_ids(buyers), settings)
        .filter(_PRODUCT_NOT_OWNED)
        .select(
            "client_id",
            "product_id",
            F.col("factor_score").alias("score"),
            bought_later.alias("label"),
        )
    )
    test_metrics = metrics.compute_precision_and_auc(
        _rank_by_score(candidates), "score", _CLIENT_KEY
    )
    logged_metrics = store.append_log(
        "logs/recommend_by_factors", test_metrics, cutoff=cutoff
    )
    top_k = top_products(candidates.filter("label = 0"), k).select(
        "client_id", "rank", "product_id", "score"
    )
    return store.export_csv(
        "recommendations/factors",
        top_k.withColumn(
            "test_auc", scalar_aggregate(logged_metrics, F.max("mean_auc"))
        ),
    )


def recommend_ensemble(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = 3,
    settings: FactorSettings = FactorSettings(),
) -> DataFrame:
    """Combine latent-factor and next-purchase classifier scores and export the cross-sell recommendations.

    Logs each classifier's AUC on a 20% holdout of the examples.
    """
    book = Book.open(spark, data_dir)
    store = Store(spark, output_dir)
    purchases = book.purchases()
    profiles = _build_client_profiles(book)
    examples = mark_holdout(
        recommenders.build_next_purchase_examples(purchases, profiles), PURCHASE_KEY
    )
    products = get_trainable_products(examples, recommenders.MIN_NEXT_PURCHASES)
    model = Propensity.learn(examples.filter("NOT is_test"), products)
    store.append_log(
        "logs/recommend_ensemble",
        model.held_out_auc(labelled(examples.filter("is_test"), products)),
    )

    buyers = recommenders.build_buyer_features(purchases, profiles)
    top_k = top_products(
        recommenders.ensemble_scores(buyers, buyers, model, settings), k
    )
    columns = (
        "client_id",
        "rank",
        "product_id",
        "factor_score",
        "classifier_score",
        "score",
    )
    return store.export_csv("recommendations/ensemble", top_k.select(*columns))


def compare_recommenders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    forests: ForestSettings = ForestSettings(),
    factors: FactorSettings = FactorSettings(),
) -> DataFrame:
    """Backtest all cross-sell recommenders and a popularity baseline on predicting purchases of new products.

    Each trains on the first 80% of purchases by date and ranks the training-period products a client did not own.
    Returns one row per recommender and client who later bought some, but not all, of those products. Logs each
    recommender's mean precision@3, hit rate@5 and AUC.
    """
    book = Book.open(spark, data_dir)
    purchases = book.purchases(*recommenders.PURCHASE_DETAIL_COLUMNS)
    client_metrics = materialize(
        recommenders.backtest(purchases, _build_client_profiles(book), forests, factors)
    )
    agg_exprs = (
        "count(*) n_clients",
        "avg(precision3) precision3",
        "avg(INT(is_hit)) hr5",
        "avg(auc) mean_auc",
    )
    report = client_metrics.groupBy("recommender").agg(*map(F.expr, agg_exprs))
    parameters = {"forests": asdict(forests), "factors": asdict(factors)}
    Store(spark, output_dir).append_log(
        "logs/compare_recommenders", report, **parameters
    )
    return client_metrics
