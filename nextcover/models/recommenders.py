"""Training data for the cross-sell recommenders, and a backtest that compares them on one temporal split.

*Profiles* are the output of :func:`build_client_profiles`. Purchases must include the ``PURCHASE_DETAIL_COLUMNS``
wherever sequence features are built.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextcover.functions.portfolios import collect_portfolio, id_array
from nextcover.models import traits
from nextcover.models.factors import FactorModel, FactorSettings
from nextcover.models.forests import ForestSettings, ProductExamples, ProductForests
from nextcover.models.propensity import Propensity, labelled, get_trainable_products
from nextcover.operators import history, recommendations
from nextcover.operators.catalogue import (
    collect_owned_product_ids,
    explode_unowned_products,
)
from nextcover.operators.cleaning import union_all
from nextcover.operators.folds import compute_quantile_cutoff
from nextcover.operators.purchases import PURCHASE_KEY, PURCHASE_ORDER
from nextcover.operators.skew import (
    join_lookup,
    resize_partitions,
    salted_join,
    disable_broadcast,
)
from nextcover.runtime import materialize, run_concurrently

# Minimum number of positive examples required to train a product's classifier, per method.
MIN_PROFILE_OWNERS = 50
MIN_HYBRID_OWNERS = 20
MIN_LAST_PURCHASES = 15
MIN_NEXT_PURCHASES = 20

PURCHASE_DETAIL_COLUMNS = ("final_premium", "sum_insured", "has_claim")
LOCATION_FEATURES = ("municipality", "canton")
DEMOGRAPHIC_FEATURES = (
    "age",
    "gender",
    "owner_type",
    *LOCATION_FEATURES,
    "has_phone",
    "has_mail",
    "has_licence",
)
SEQUENCE_CATEGORICAL_FEATURES = (*LOCATION_FEATURES, "portfolio", "last_product_id")
_HOLDING_FEATURES = ("n_held", "premium", "cover")
_CLIENT_TOTAL_FEATURES = (
    "n_history",
    "n_products",
    "premium_all",
    "cover_all",
    "any_claim",
)
SEQUENCE_FEATURES = (
    *DEMOGRAPHIC_FEATURES,
    "portfolio",
    "last_product_id",
    *_HOLDING_FEATURES,
    *_CLIENT_TOTAL_FEATURES,
)

RECOMMENDERS = (
    "popularity",
    "neighbours",
    "hybrid",
    "profile",
    "sequence",
    "factors",
    "ensemble",
)
_CLIENT_KEY = ("client_id",)
_SCORE_DECIMALS = 9


def build_client_profiles(reconciled_clients: DataFrame) -> DataFrame:
    """Return each client's ``DEMOGRAPHIC_FEATURES`` with the ``profile`` and ``demographics`` trait arrays."""
    trait_columns = {
        "profile": traits.profile_traits(),
        "demographics": traits.demographic_traits(),
    }
    profiles = reconciled_clients.withColumns(
        trait_columns | traits.derived_attributes()
    )
    return disable_broadcast(
        materialize(profiles.select("client_id", *DEMOGRAPHIC_FEATURES, *trait_columns))
    )


def materialize_for_scoring(
    df: DataFrame, keys: Sequence[str] = _CLIENT_KEY
) -> DataFrame:
    """Materialize and repartition rows before they are exploded per product and scored."""
    return resize_partitions(materialize(df), keys, rows_per_task=2_000)


def build_buyer_features(purchases: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each buyer's profile, ``portfolio`` and number of purchases so far (``n_before``)."""
    buyers = purchases.groupBy("client_id").agg(
        collect_portfolio().alias("portfolio"), F.expr("count(*) AS n_before")
    )
    return materialize_for_scoring(buyers.join(profiles, "client_id"))


def build_ownership_labels(
    buyers: DataFrame, min_owners: int = MIN_PROFILE_OWNERS
) -> DataFrame:
    """Return one row per buyer and product, with ``label`` indicating ownership.

    Only products with at least ``min_owners`` owners and at least one non-owner are included.
    """
    examples = buyers.withColumnRenamed("portfolio", "targets").drop(
        "profile", "demographics"
    )
    return labelled(examples, get_trainable_products(examples, min_owners))


def fit_content_model(buyers: DataFrame) -> Propensity:
    """Fit the hybrid recommender's content-based classifiers, which predict ownership from ``profile`` traits."""
    examples = buyers.selectExpr("profile AS traits", "portfolio AS targets")
    products = get_trainable_products(examples, MIN_HYBRID_OWNERS)
    return Propensity.learn(examples, products)


def build_history_features(
    purchases: DataFrame, profiles: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return each buyer's profile, ``holdings`` and totals. ``passthrough_cols`` must be constant per client."""
    product_totals = purchases.groupBy(
        "client_id", *passthrough_cols, "product_id"
    ).agg(
        F.expr("count(*) AS n_held"),
        F.expr("round(coalesce(sum(final_premium), 0), 2) AS premium"),
        F.expr("round(coalesce(sum(sum_insured), 0), 2) AS cover"),
        F.expr("bool_or(has_claim) AS has_claim"),
        F.max(F.struct(*PURCHASE_ORDER)).alias("latest"),
    )
    client_totals = product_totals.groupBy("client_id", *passthrough_cols).agg(
        collect_portfolio().alias("portfolio"),
        F.map_from_entries(
            F.collect_list(F.struct("product_id", F.struct(*_HOLDING_FEATURES)))
        ).alias("holdings"),
        F.expr("max_by(product_id, latest) AS last_product_id"),
        F.expr("sum(n_held) AS n_history"),
        F.expr("count(*) AS n_products"),
        F.expr("round(sum(premium), 2) AS premium_all"),
        F.expr("round(sum(cover), 2) AS cover_all"),
        F.expr("bool_or(has_claim) AS any_claim"),
    )
    return materialize_for_scoring(
        client_totals.join(
            profiles.select("client_id", *DEMOGRAPHIC_FEATURES), "client_id"
        )
    )


def with_holding_features(df: DataFrame) -> DataFrame:
    """Replace ``holdings`` from :func:`build_history_features` with the count, premium and cover for ``product_id``."""
    holding_columns = {
        name: F.expr(f"coalesce(try_element_at(holdings, product_id).{name}, 0)")
        for name in _HOLDING_FEATURES
    }
    return df.withColumns(holding_columns).drop("holdings")


def build_last_purchase_examples(
    purchases: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return each repeat client's history features before their last purchase, with its product as ``targets``."""
    history_df = build_history_features(
        history.hold_out_last_purchase(purchases), profiles, "target_product_id"
    )
    return history_df.withColumn("targets", F.array("target_product_id")).drop(
        "target_product_id"
    )


def build_last_purchase_labels(examples: DataFrame) -> DataFrame:
    """Return one labelled row per example and product.

    Only products that are the last purchase of at least ``MIN_LAST_PURCHASES`` clients, but not of all, are included.
    """
    return with_holding_features(
        labelled(examples, get_trainable_products(examples, MIN_LAST_PURCHASES))
    )


def _with_point_in_time_traits(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "traits",
        F.concat(
            "profile", traits.ownership_traits(), traits.activity_trait("n_before")
        ),
    )


def build_next_purchase_examples(
    purchases: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return one example per purchase after a client's first, with point-in-time ``traits`` and its ``targets``."""
    prefixes = materialize(history.prefix_examples(purchases))
    enriched_df = salted_join(
        prefixes, profiles.select("client_id", "profile"), _CLIENT_KEY
    )
    examples = _with_point_in_time_traits(enriched_df).selectExpr(
        *PURCHASE_KEY, "traits", "array(target_product_id) AS targets"
    )
    return materialize_for_scoring(examples, PURCHASE_KEY)


def ensemble_scores(
    buyers: DataFrame,
    buyers_to_score: DataFrame,
    classifiers: Propensity,
    settings: FactorSettings,
) -> DataFrame:
    """Fit latent factors on the ``buyers``' ownership alone, and blend their scores with next-purchase classifiers.

    Returns one row per buyer in ``buyers_to_score`` and product they do not own.
    """
    empty_traits = F.array().cast("array<string>")
    factor_model = FactorModel.fit(buyers.withColumn("traits", empty_traits), settings)
    factor_scores = factor_model.score(
        buyers_to_score.withColumn("traits", empty_traits),
        collect_owned_product_ids(buyers),
    )
    blended_df = recommendations.ensemble_scores(
        classifiers.score(_with_point_in_time_traits(factor_scores), "classifier_score")
    )
    return blended_df.filter("NOT array_contains(portfolio, product_id)")


def backtest(
    purchases: DataFrame,
    profiles: DataFrame,
    forest_settings: ForestSettings,
    factor_settings: FactorSettings,
) -> DataFrame:
    """Fit the ``RECOMMENDERS`` on the first 80% of purchases by date, and evaluate on new products bought later."""
    is_train = F.col("issue_date") < F.lit(compute_quantile_cutoff(purchases)).cast(
        "date"
    )
    train_df = purchases.filter(is_train)
    buyers = build_buyer_features(train_df, profiles)
    products = collect_owned_product_ids(buyers)
    test_portfolios = (
        purchases.filter(~is_train)
        .groupBy("client_id")
        .agg(collect_portfolio().alias("later"))
    )
    test_clients = materialize(
        buyers.join(disable_broadcast(test_portfolios), "client_id")
        .withColumn("lacking", F.array_except(id_array(products), "portfolio"))
        .withColumn("positives", F.array_intersect("lacking", "later"))
        .filter("size(positives) BETWEEN 1 AND size(lacking) - 1")
    )

    def tag_scores(
        scores: DataFrame, recommender: str, score_col: str = "score"
    ) -> DataFrame:
        return scores.selectExpr(
            f"'{recommender}' AS recommender",
            "client_id",
            "product_id",
            f"DOUBLE({score_col}) AS score",
        )

    def fit_forests(
        labelled_df: DataFrame,
        features: Sequence[str],
        categorical_features: Sequence[str],
    ) -> ProductForests:
        examples = ProductExamples.prepare(
            labelled_df.withColumn("is_test", F.lit(False)), categorical_features
        )
        return ProductForests.fit(examples, features, forest_settings)

    def score_popularity() -> DataFrame:
        counts = train_df.groupBy("product_id").count()
        return tag_scores(
            join_lookup(
                explode_unowned_products(test_clients, products), counts, ["product_id"]
            ),
            "popularity",
            "count",
        )

    def score_neighbours_and_hybrid() -> DataFrame:
        neighbour_scores = recommendations.with_neighbour_scores(
            test_clients, buyers.select("client_id", "portfolio")
        )
        combined_scores = fit_content_model(buyers).score(
            neighbour_scores.withColumnRenamed("profile", "traits"), "content_score"
        )
        return tag_scores(neighbour_scores, "neighbours", "neighbour_score").union(
            tag_scores(recommendations.hybrid_scores(combined_scores), "hybrid")
        )

    def score_profile() -> DataFrame:
        model = fit_forests(
            build_ownership_labels(buyers), DEMOGRAPHIC_FEATURES, LOCATION_FEATURES
        )
        return tag_scores(
            model.score(explode_unowned_products(test_clients, model.products)),
            "profile",
        )

    def score_sequence() -> DataFrame:
        model = fit_forests(
            build_last_purchase_labels(
                build_last_purchase_examples(train_df, profiles)
            ),
            SEQUENCE_FEATURES,
            SEQUENCE_CATEGORICAL_FEATURES,
        )
        candidates = explode_unowned_products(
            build_history_features(train_df, disable_broadcast(test_clients)),
            model.products,
        )
        return tag_scores(model.score(with_holding_features(candidates)), "sequence")

    def score_factors() -> DataFrame:
        train_features, test_features = (
            clients.withColumnRenamed("demographics", "traits")
            for clients in (buyers, test_clients)
        )
        return tag_scores(
            FactorModel.fit(train_features, factor_settings).score(
                test_features, products
            ),
            "factors",
            "factor_score",
        )

    def score_ensemble() -> DataFrame:
        examples = build_next_purchase_examples(train_df, profiles)
        trainable_products = get_trainable_products(examples, MIN_NEXT_PURCHASES)
        classifiers = Propensity.learn(examples, trainable_products)
        return tag_scores(
            ensemble_scores(buyers, test_clients, classifiers, factor_settings),
            "ensemble",
        )

    scorers = (
        score_popularity,
        score_neighbours_and_hybrid,
        score_profile,
        score_sequence,
        score_factors,
        score_ensemble,
    )
    return evaluate_rankings(
        test_clients,
        union_all(run_concurrently(purchases.sparkSession, *scorers)),
        RECOMMENDERS,
    )


def evaluate_rankings(
    test_clients: DataFrame, scores: DataFrame, recommenders: Sequence[str]
) -> DataFrame:
    """Rank each test client's ``lacking`` products per recommender, and compute ranking metrics against ``positives``.

    Unscored candidates rank last, and ties are broken by ascending product id.
    """
    join_keys = ["client_id", "recommender"]
    sort_key = F.struct(-F.round("score", _SCORE_DECIMALS), "product_id")
    ranked_df = (
        scores.dropna()
        .groupBy(*join_keys)
        .agg(F.sort_array(F.collect_list(sort_key))["product_id"].alias("scored"))
    )
    concordant_pairs_sql = "aggregate(places, 0L, (total, place) -> total + size(ranking) - place) - n * (n - 1) / 2"
    return (
        test_clients.select(
            "client_id",
            "lacking",
            "positives",
            F.explode(F.lit(list(recommenders))).alias("recommender"),
        )
        .join(disable_broadcast(ranked_df), join_keys, "left")
        .withColumn(
            "ranking",
            F.expr(
                "array_union(array_intersect(coalesce(scored, array()), lacking), lacking)"
            ),
        )
        .withColumn(
            "places",
            F.expr("transform(positives, product -> array_position(ranking, product))"),
        )
        .withColumn("n", F.size("positives").cast("bigint"))
        .selectExpr(
            "recommender",
            "client_id",
            "n AS n_positives",
            "ranking",
            "size(filter(places, place -> place <= 3)) / 3 AS precision3",
            "array_min(places) <= 5 AS is_hit",
            f"({concordant_pairs_sql}) / (n * (size(ranking) - n)) AS auc",
        )
    )
